"""Text rules, on names and addresses that are made up and damaged on purpose."""

from functools import partial

from pyspark.sql.functions import lit

from rostersift.functions import text
from tests.support import assert_column_mapping, make_df


def test_only_null_and_spaces_are_blank(spark):
    assert_column_mapping(
        spark,
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, "\u00a0": False, " a": False},
    )


def test_folded_trims_lowercases_and_converts_empty_to_null(spark):
    assert_column_mapping(
        spark,
        text.folded,
        {" Émile ": "émile", "A  B": "a  b", " ": None, "\t": "\t", None: None},
    )


def test_proper_case_splits_words_on_spaces_only(spark):
    cases = {
        "o'NEIL": "O'neil",
        "anne-marie": "Anne-marie",
        "McCoy": "Mccoy",
        " mary  JO ": "Mary  Jo",
        "\tada": "\tada",
        "ДАРЬЯ": "Дарья",
        "  ": "",
        None: None,
    }
    assert_column_mapping(spark, text.proper_case, cases)


def test_proper_label_uppercases_acronyms_only_on_full_match(spark):
    cases = {
        " hr ": "HR",
        "It": "IT",
        "it support": "It Support",
        "R&D": "R&d",
        None: None,
    }
    assert_column_mapping(
        spark, partial(text.proper_label, acronyms=["IT", "HR"]), cases
    )


def test_category_is_case_insensitive_and_trims_only_when_enabled(spark):
    to_status = partial(text.category, allowed=["Active", "Terminated"])
    assert_column_mapping(
        spark, to_status, {"TERMINATED": "Terminated", " terminated": None, None: None}
    )
    assert_column_mapping(
        spark,
        partial(to_status, default="Active"),
        {" terminated": "Active", None: "Active"},
    )
    assert_column_mapping(
        spark,
        partial(to_status, trim=True),
        {" terminated": "Terminated", "on leave": None},
    )


def test_to_email_normalizes_padded_email_that_fails_validation(spark):
    padded = " A.B@EXAMPLE.COM "
    assert_column_mapping(
        spark, text.is_email, {padded: False, padded.strip(): True, None: False}
    )
    assert_column_mapping(
        spark,
        text.to_email,
        {padded: "a.b@example.com", "a..b@example.com": "a..b@example.com"},
    )


def test_malformed_emails_become_null(spark):
    malformed = [
        "a@example",
        "aexample.com",
        "a@b.c",
        "o'neil@example.com",
        "é@example.com",
        "a@example.com\n",
        "",
    ]
    assert_column_mapping(spark, text.to_email, dict.fromkeys(malformed))


def test_email_domain_ends_at_second_at_sign(spark):
    cases = {
        "a@mail.example.com": "mail.example.com",
        "a@b@c": "b",
        "a@": "",
        "none": None,
        None: None,
    }
    assert_column_mapping(spark, text.email_domain, cases)


def test_text_pattern_replaces_ascii_only(spark):
    assert_column_mapping(
        spark, text.text_pattern, {"$61,250": "$99,999", " E-17x": " A-99a", "é٧": "é٧"}
    )


def test_concat_names_skips_nulls_and_dice_similarity_propagates_them(spark):
    names = [(1, "Ada", "Ida"), (2, "Ada", None), (3, None, None), (4, "", "")]
    df = make_df(spark, names, "n int, a string, b string")
    actual = (
        df.orderBy("n")
        .select(text.concat_names(df.a, df.b), text.dice_similarity(df.a, df.b))
        .collect()
    )
    assert actual == [("Ada Ida", 2 / 4), ("Ada", None), ("", None), (" ", 1.0)]


def test_dice_similarity_compares_full_strings_regardless_of_edit_distance(spark):
    cases = {"a" * 990: 1.0, "a" * 900 + "b" * 100: 0.5, "b" * 100_000: 0.0}
    assert_column_mapping(
        spark, lambda other: text.dice_similarity(lit("a" * 1000), other), cases
    )
