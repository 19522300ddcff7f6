"""Employee table schemas, target table constraints and the input tables of a dataset folder."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rostersift.operators.constraints import TableRules
from rostersift.sources.dataset import InputTable

# Default as-of date for dataset queries, fixed so that results are reproducible.
AS_OF = date(2026, 1, 1)
TARGET_TABLE = "employees_clean"
REJECTED_TABLE = "employees_rejected"


def _build_struct_fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in field_types.items()]


# Raw record fields, in CSV column order.
RAW_FIELDS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "hire_date",
    "job_title",
    "department",
    "salary",
    "manager_id",
    "address",
    "city",
    "state",
    "zip_code",
    "birth_date",
    "status",
)
RAW_SCHEMA = StructType(_build_struct_fields(**dict.fromkeys(RAW_FIELDS, StringType())))

# Cleaned record schema, in target table column order.
CLEAN_SCHEMA = StructType(
    _build_struct_fields(
        employee_id=LongType(),
        first_name=StringType(),
        last_name=StringType(),
        full_name=StringType(),
        email=StringType(),
        email_domain=StringType(),
        hire_date=DateType(),
        job_title=StringType(),
        department=StringType(),
        salary=DecimalType(10, 2),
        salary_band=StringType(),
        manager_id=LongType(),
        address=StringType(),
        city=StringType(),
        state=StringType(),
        zip_code=StringType(),
        birth_date=DateType(),
        age=IntegerType(),
        tenure_years=DecimalType(3, 1),
        status=StringType(),
    )
)
CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.names)
STORED_SCHEMA = StructType(
    [
        *CLEAN_SCHEMA,
        *_build_struct_fields(
            created_at=TimestampNTZType(), updated_at=TimestampNTZType()
        ),
    ]
)

_ENVELOPE_FIELDS = _build_struct_fields(
    update_id=LongType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    source_system=StringType(),
)
UPDATE_SCHEMA = StructType([*_ENVELOPE_FIELDS, *RAW_SCHEMA])
LINE_SCHEMA = StructType(
    _build_struct_fields(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    )
)
REVIEW_SCHEMA = StructType(
    _build_struct_fields(
        review_id=LongType(),
        left_employee_id=StringType(),
        right_employee_id=StringType(),
        same_person=BooleanType(),
    )
)

# Target table constraints: unique keys, non-null columns, maximum lengths and defaults.
TARGET_RULES = TableRules(
    unique={"employee_id": "duplicate_id", "email": "duplicate_email"},
    not_null=(
        "employee_id",
        "first_name",
        "last_name",
        "full_name",
        "email",
        "hire_date",
    ),
    max_lengths={
        "first_name": 50,
        "last_name": 50,
        "full_name": 100,
        "email": 100,
        "email_domain": 50,
        "job_title": 100,
        "department": 50,
        "salary_band": 20,
        "city": 50,
        "state": 2,
        "zip_code": 10,
        "status": 20,
    },
    defaults={"status": "Active"},
    load_times=("created_at", "updated_at"),
)

CURRENT_EXTRACT = InputTable("employees_raw", RAW_SCHEMA)
PRIOR_EXTRACT = InputTable("employees_prior", RAW_SCHEMA)
CSV_LINES = InputTable("employee_csv_lines", LINE_SCHEMA)
STORED = InputTable("employees_stored", STORED_SCHEMA)
UPDATES = InputTable("employee_updates", UPDATE_SCHEMA)
REVIEWS = InputTable("duplicate_reviews", REVIEW_SCHEMA)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``, used as the load timestamp for that day's run."""
    return datetime.combine(day, time())
