"""A small dataset of extract edge cases. All values are synthetic and deliberately corrupted.

The tables are skewed: a third of each table's rows share one id, manager, email or file. Many are exact duplicates.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import HEADER, csv_line, raw_record, stored_record

IDS = [
    None,
    "",
    " ",
    "7",
    "007",
    " 7",
    "+7",
    "\t7",
    "7.0",
    "E-7",
    "TBD",
    "0",
    "-1",
    "9" * 22,
    str(2**63 - 1),
    "٧",
]
NAMES = [
    *(None, "", "  ", " o'NEIL ", "anne-marie", "mary  JO", "\ttab", "\u00a0ada"),
    *("émile", "ДАРЬЯ", "😀 a", "x" * 60),
]
DATES = [
    *(
        None,
        "",
        "unknown",
        "2026-01-01",
        "2026-01-02",
        "2024-02-29",
        "2023-02-29",
        "1900-01-01",
        "1582-10-10",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        " 2020-01-01",
        "2020-1-5",
        "03/04/2020",
        "04/04/2020",
        "25.12.2019",
    ),
    *(
        "13/01/2021",
        "2019/7/4",
        "20190704",
        "2019-07-04 08:30:00",
        "01/02/2099",
        "31.02.2020",
    ),
]
RAW_VALUES = {
    "first_name": NAMES,
    "last_name": NAMES,
    "email": [
        *(
            None,
            "",
            " ",
            "a@b.c",
            "a@example",
            "aexample.com",
            "a@@example.com",
            "o'n@example.com",
            "é@example.com",
        ),
        *(
            " PADDED@EXAMPLE.COM ",
            "tab@example.com\t",
            "a..b@example.com",
            "a@exmaple.com",
            "a@example.con",
        ),
        *(
            "a@example.com.",
            "amail.example.com",
            "a@mail",
            "example.com",
            "l" * 95 + "@example.com",
        ),
    ],
    "hire_date": DATES,
    "job_title": [None, "", " clerk ", "Head, of Things", "t" * 101],
    "department": [
        None,
        "",
        " ",
        "it",
        " It ",
        "it support",
        "R&D",
        "sales/EMEA",
        "Sales",
        "SALES",
        "éducation",
    ],
    "salary": [
        *(
            None,
            "",
            " ",
            "n/a",
            "49999.99",
            "49999.995",
            "50000",
            "80000",
            "80000.01",
            "-5",
            "0",
            "1e3",
            " 12.345 ",
        ),
        *(
            "1.234,56",
            "100000000",
            "99999999.99",
            "$",
            "5.",
            ".5",
            "NaN",
            "73500",
            "73500.01",
            "1e400",
        ),
    ],
    "manager_id": [*IDS, *map(str, range(10, 30))],
    "address": [None, "", "  ", 'The "Old" Mill, \\ back', "note " * 500],
    "city": [None, " alden", "c" * 51],
    "state": [None, "", " ", "ny", "NY ", "CA", "TX", "New York"],
    "zip_code": [
        None,
        "",
        "1234",
        "01234-5678",
        " 01234",
        "99999",
        "55555",
        "01234 (old code)",
        "ABCDE",
        "12",
    ],
    "birth_date": DATES,
    "status": [
        None,
        "",
        "inactive",
        "TERMINATED",
        "Terminated",
        " terminated",
        "on leave",
    ],
}
STORED_VALUES = {
    "first_name": [None, "", " ada ", "ADA", "Adda", "Ida", "Émile", "😀da", "x" * 60],
    "last_name": [None, " ", "Lnd", "Linde", "Sato", "Ruiz", "two\nlines"],
    "full_name": [None, "", "stale", "f" * 101],
    "email": [
        None,
        "",
        "no-at",
        "a@b@c",
        *(f"pair{n}@example.com" for n in range(12)),
        " PAIR1@example.com",
    ],
    "email_domain": [None, "old.example"],
    "hire_date": [
        None,
        date(2026, 1, 1),
        date(2026, 1, 2),
        date(1900, 1, 1),
        date(1985, 5, 5),
        date(2026, 1, 30),
    ],
    "job_title": [None, "", " CLERK", "Buyer", "Senior Buyer", 'cr\rlf\r\n"q"'],
    "department": [
        None,
        "",
        " ",
        "hr",
        "R&D",
        "a/b=c%20",
        "Éducation",
        "NULL",
        "__HIVE_DEFAULT_PARTITION__",
    ],
    "salary": [
        None,
        *map(
            Decimal,
            (
                "0",
                "-5.5",
                "0.01",
                "49999.99",
                "50000",
                "80000",
                "80000.01",
                "99999999.99",
            ),
        ),
    ],
    "salary_band": [None, "NULL", "Junior", "Senior", "mid"],
    "address": [
        None,
        "",
        " padded ",
        'quote " comma , slash \\',
        "ends in \\",
        "line\nbreak",
        "#hash",
        "note " * 500,
    ],
    "state": [None, "Texas", "CA"],
    "zip_code": [None, "00001", "01234-56789"],
    "birth_date": [
        None,
        date(2030, 1, 1),
        date(1960, 1, 1),
        date(2004, 1, 1),
        date(2004, 1, 2),
        date(1582, 10, 20),
    ],
    "age": [None, -4, 22, 120],
    "tenure_years": [None, *map(Decimal, ("-0.1", "0.0", "99.9"))],
    "status": [None, "", "active", "Inactive", "Inactive", "Terminated", "Terminated"],
    "created_at": [None, datetime(2022, 3, 13, 2, 30)],
    "updated_at": [
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 12, 31, 23, 59, 59, 999_999),
    ],
}
# Includes month and year boundaries, and a time that falls in the DST gap in some time zones.
TIMESTAMPS = [
    datetime(2024, 12, 31, 12),
    datetime(2025, 1, 31, 23, 59, 59, 999_999),
    datetime(2025, 2, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 31, 23, 59, 59),
    datetime(2026, 1, 1),
]
DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (0, -0.5, -3600, 86_400, 86_400.5, 86_401, 40 * 86_400)
]
DAMAGED_LINES = [
    "",
    "   ",
    HEADER,
    "90,short",
    '91,"cut off, here',
    '92,a,b,"",,' + ",x" * 14,
    "#93,hash,\\,\t",
]


def generate_edge_case_tables(seed=11):
    """Return the rows of all six tables, keyed by table name."""
    rng = random.Random(seed)
    current_extract = _generate_extract(rng, 400)
    return {
        "employees_raw": current_extract,
        "employees_prior": current_extract[:250] + _generate_extract(rng, 100),
        "employee_csv_lines": _generate_csv_lines(rng),
        "employees_stored": _generate_stored_records(rng),
        "employee_updates": _generate_updates(rng),
        "duplicate_reviews": _generate_reviews(rng),
    }


def _corrupt_record(rng, record, edge_cases, share):
    return record | {
        column: rng.choice(values)
        for column, values in edge_cases.items()
        if rng.random() < share
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 15
    return rng.sample(rows, len(rows))


def _generate_extract(rng, count, people=250):
    def generate_record():
        employee_id = rng.choice(
            ["7", rng.choice(IDS + [str(rng.randrange(people))] * 30), "0"]
        )
        employee_id = str(rng.randrange(people)) if employee_id == "0" else employee_id
        shared_email = (
            {"email": "desk@mail.example.com"} if rng.random() < 1 / 3 else {}
        )
        return _corrupt_record(
            rng, raw_record(employee_id, **shared_email), RAW_VALUES, 0.25
        )

    return _add_duplicates(rng, [generate_record() for _ in range(count)])


def _generate_csv_lines(rng):
    def generate_body(count):
        lines = [
            csv_line(record) for record in _generate_extract(rng, count, people=40)
        ] + DAMAGED_LINES
        return rng.sample(lines, len(lines))

    redelivered_lines = [HEADER, *generate_body(20)]
    files = {
        "north.csv": redelivered_lines,
        "north (again).csv": redelivered_lines,
        "big.csv": ["", "  ", "\ufeff" + HEADER.upper(), *generate_body(90)],
        "a/b=c%20+*~[é].csv": [
            ",".join(f'"{name}"' for name in HEADER.split(",")),
            *generate_body(10),
        ],
        "_no_header": generate_body(10),
        ".header_only": [HEADER],
        "blank.csv": [" ", ""],
    }
    rows = [
        (name, 3 * index + 1, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_stored_records(rng):
    managers = {
        emp_id: rng.choice([1, rng.randrange(1, 260), emp_id // 2, None])
        for emp_id in range(1, 200)
    }
    managers |= {emp_id: emp_id - 1 for emp_id in range(200, 240)}
    managers |= {
        240: 240,
        241: 242,
        242: 241,
        243: 244,
        244: 245,
        245: 246,
        246: 243,
        247: 245,
        248: 247,
        1: None,
    }
    rows = []
    for emp_id in [*managers, *rng.choices(range(100, 200), k=25), *[None] * 12]:
        other_managers = [rng.randrange(300)] if emp_id in range(101, 200) else []
        base_fields = {
            "manager_id": rng.choice([managers.get(emp_id)] * 4 + other_managers),
            "last_name": rng.choice(
                ["Lind", f"Name{rng.randrange(400)}", f"Name{rng.randrange(400)}"]
            ),
            "salary": Decimal(rng.randrange(3_000_000, 9_000_000)) / 100,
        }
        shared_email = (
            {"email": "desk@mail.example.com"} if rng.random() < 1 / 3 else {}
        )
        rows.append(
            _corrupt_record(
                rng,
                stored_record(emp_id, **base_fields, **shared_email),
                STORED_VALUES,
                0.3,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_updates(rng):
    rows = []
    for update_id, record in enumerate(_generate_extract(rng, 300, people=60)):
        random_timestamp = datetime(2025, 1, 1) + timedelta(days=rng.random() * 365)
        changed_at = rng.choice([rng.choice(TIMESTAMPS), random_timestamp])
        envelope = {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": changed_at + rng.choice(DELAYS),
            "source_system": rng.choice(["payroll", "payroll", "Portal", ""]),
        }
        email_override = (
            {"email": rng.choice(STORED_VALUES["email"])} if rng.random() < 0.2 else {}
        )
        rows.append(envelope | record | email_override)
    return _add_duplicates(rng, rows)


def _generate_reviews(rng):
    def pick_employee_id():
        return rng.choice(["7", "007", "TBD", *map(str, rng.sample(range(300), 6))])

    return [
        (
            review_id,
            pick_employee_id(),
            pick_employee_id(),
            rng.choice([True, False, None]),
        )
        for review_id in range(120)
    ]
