import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from halfstar.functions.dates import epoch_year
from halfstar.functions.genres import listed_genres
from halfstar.functions.text import WHITESPACE, parse_as, split_literal, trim_whitespace
from halfstar.functions.titles import clean_title, release_year, split_title
from tests.support import assert_rows, make_df


def assert_function_outputs(spark, input_type, cases, *functions):
    """Check column functions against cases of the form ``(input, *expected_outputs)``."""
    input_df = make_df(spark, [case[:1] for case in cases], f"x {input_type}")
    assert_rows(input_df.select("x", *[function("x") for function in functions]), cases)


def test_parses_title_into_name_and_first_year(spark):
    cases = [
        ("Red Ring (1995)", "Red Ring", 1995),
        ("\t Red Ring (1995)\N{NO-BREAK SPACE}", "Red Ring", 1995),
        ("Old Gear (Alte Rad) (1962)", "Old Gear (Alte Rad)", 1962),
        ("Long Run (2007-2009)", "Long Run", 2007),
        ("Open Run (2007-)", "Open Run", 2007),
        ("Roomy ( 1988 )", "Roomy", 1988),
        ("Gap  (2009)", "Gap ", 2009),
        ("Short (19-)", "Short", None),
        ("Negative (-199)", "Negative", -199),
        ("Late Start (-1999)", "Late Start", None),
        ("Two (2004 2007)", "Two", None),
        ("Huge (2147483648)", "Huge", None),
        ("Blank ()", "Blank", None),
        ("Tight(1999)", "Tight(1999)", None),
        (" No Year ", "No Year", None),
        ("", "", None),
        (None, None, None),
    ]
    assert_function_outputs(spark, "string", cases, clean_title, release_year)


def test_split_title_returns_null_without_year_suffix(spark):
    cases = [
        ("Run (2007-2009)", ("Run", "2007-2009")),
        ("Blank ()", ("Blank", "")),
        ("Run", None),
    ]
    assert_function_outputs(spark, "string", cases, split_title)


def test_epoch_year_uses_utc(spark):
    cases = [
        (946_684_799, 1999),
        (946_684_800, 2000),
        (-1, 1969),
        (0, 1970),
        (-(2**31), 1901),
        (2**31 - 1, 2038),
        (None, None),
    ]
    assert_function_outputs(spark, "bigint", cases, epoch_year)


def test_trims_all_unicode_whitespace(spark):
    information_separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITESPACE) == spaces - information_separators
    trimmed = "\N{ZERO WIDTH SPACE}a  b"
    cases = [(f"{WHITESPACE}{trimmed}{WHITESPACE}", trimmed), (WHITESPACE, "")]
    assert_function_outputs(spark, "string", cases, trim_whitespace)


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            LongType(),
            {"-007": -7, "9223372036854775807": 2**63 - 1},
            [
                "9223372036854775808",
                "+1",
                " 1",
                "1\n",
                "1.0",
                "\N{THAI DIGIT ONE}",
                "",
                "NA",
            ],
        ),
        (
            DoubleType(),
            {"3": 3.0, "-03.50": -3.5},
            ["3.", ".5", "1e3", "3d", "NaN", "3,5", None],
        ),
    ],
)
def test_parse_as_accepts_only_plain_decimal_notation(
    spark, data_type, readable, unreadable
):
    cases = [*readable.items(), *[(text, None) for text in unreadable]]
    assert_function_outputs(
        spark, "string", cases, lambda text: parse_as(text, data_type)
    )


def test_split_literal_does_not_treat_delimiter_as_regex(spark):
    split_columns = [
        split_literal(F.lit("a|b||"), "|"),
        split_literal(F.lit("a:::b::c::d"), "::", 3),
    ]
    assert_rows(
        spark.range(1).select(*split_columns),
        [(["a", "b", "", ""], ["a", ":b", "c::d"])],
    )


def test_listed_genres_are_preserved_verbatim(spark):
    cases = [
        ("Farce| farce|Farce|", ["Farce", " farce", "Farce"]),
        ("(no genres listed)|Quest", ["Quest"]),
        ("(no genres listed)", []),
        ("", []),
        (None, None),
    ]
    assert_function_outputs(spark, "string", cases, listed_genres)
