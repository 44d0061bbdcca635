"""Table-driven tests for the column expression helpers."""

from datetime import date, datetime

from pyspark.sql import functions as F

from mendwatch.functions.codes import (
    check_type,
    check_type_label,
    report_type,
    shop,
    verdict,
)
from mendwatch.functions.filters import fits
from mendwatch.functions.text import (
    format_date,
    number_text,
    parse_date,
    parse_number,
    normalize_text,
    to_single_line,
    tab_separated,
    words,
)
from mendwatch.functions.times import (
    is_effective_at,
    is_effective_on,
    to_epoch_micros,
    seconds_between,
)
from tests.plant import create_df


def assert_cases(spark, schema, expressions, cases):
    """Check `expressions` against each case: input values matching `schema`, then one expected value per expression."""
    inputs = [case[: -len(expressions)] for case in cases]
    assert [
        tuple(row)
        for row in create_df(spark, schema, inputs).select("*", *expressions).collect()
    ] == cases


def test_shop_and_check_type_are_extracted_by_position(spark):
    cases = [
        ("PR1-FN-1", "CBM-V04", "PR1", "V", "VIBRATION ANALYSIS"),
        ("ÖL1-1", "CBM-O", "ÖL1", "O", "OIL ANALYSIS"),
        ("P", "CBM-v04", "P", "v", " "),
        ("", "CBM-", "", None, " "),
        (None, None, None, None, " "),
    ]
    expressions = [shop(), check_type(), check_type_label(check_type())]
    assert_cases(spark, "equipment_code string, form_code string", expressions, cases)


def test_statuses_match_exactly_and_verdicts_are_normalized(spark):
    cases = [
        ("SNC", " alarm ", "RECHECK OK DETAIL REPORT", "ALARM"),
        ("DAMC", "Normal", "RECHECK NOT OK DETAIL REPORT", "NORMAL"),
        ("snc", "STOPPED", None, "OTHER"),
        (None, None, None, "OTHER"),
    ]
    assert_cases(
        spark, "status string, health string", [report_type(), verdict("health")], cases
    )


def test_form_filters(spark):
    cases = [
        ("MECH", "ALL", True),
        ("M\\E", "ALL", True),
        ("", "ALL", False),
        (None, "ALL", False),
        ("MECH", "all", False),
        ("MECH", "mech", False),
        ("MECH", "MEC", False),
        ("G11", "G_1", True),
        ("G1", "G_1", False),
        ("a\nb", "a%", True),
        ("M\\E", "M\\E", True),
        ("M\\E", "M\\_", True),
        ("M_", "M\\_", False),
        ("x\\", "%\\", True),
        ("", "%", False),
        ("", "", False),
        ("MECH", None, False),
    ]
    is_match = fits(F.col("value"), F.col("wanted")).eqNullSafe(True)
    assert_cases(spark, "value string, wanted string", [is_match], cases)


def test_close_date_is_inclusive_for_dates_but_not_intraday_timestamps(spark):
    yesterday = date(2023, 7, 31)
    today = date(2023, 8, 1)
    tomorrow = date(2023, 8, 2)
    cases = [
        (yesterday, today, True, False),
        (today, tomorrow, True, True),
        (today, None, True, True),
        (tomorrow, None, False, False),
        (yesterday, yesterday, False, False),
        (None, None, False, False),
    ]
    predicates = [
        is_effective_on(F.lit(today)),
        is_effective_at(datetime(2023, 8, 1, 10)),
    ]
    assert_cases(spark, "start_date date, close_date date", predicates, cases)


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    cases = [
        (datetime(2022, 3, 13, 1), datetime(2022, 3, 13, 2, 30), 5400, 5_400_000_000),
        (
            datetime(1969, 12, 31, 23, 59, 59, 1),
            datetime(1970, 1, 1, 0, 0, 1),
            1,
            1_999_999,
        ),
    ]
    durations = [
        seconds_between("a", "b"),
        to_epoch_micros(F.col("b")) - to_epoch_micros(F.col("a")),
    ]
    assert_cases(spark, "a timestamp_ntz, b timestamp_ntz", durations, cases)


def test_text_cleaning(spark):
    cases = [
        ("A\tb\r\n c ", "A b\r  c ", "a b c", ["a", "b", "c"]),
        ("जाँच 2x", "जाँच 2x", "जाँच 2x", ["जाँच", "x"]),
        (None, None, None, []),
    ]
    assert_cases(
        spark,
        "text string",
        [to_single_line("text"), normalize_text("text"), words("text")],
        cases,
    )


def test_tab_separated_preserves_delimiters_for_null_fields(spark):
    cases = [("a", "b", "a\tb"), (None, "b", "\tb"), (None, None, "\t")]
    assert_cases(
        spark, "a string, b string", [tab_separated(F.col("a"), F.col("b"))], cases
    )


def test_numbers_are_formatted_with_two_decimals(spark):
    cases = [
        (0.5, "0.50"),
        (2.675, "2.68"),
        (-0.125, "-0.13"),
        (-0.004, "0.00"),
        (1e7, "10000000.00"),
        (1e40, "1" + "0" * 40 + ".00"),
        (None, None),
    ]
    assert_cases(spark, "number double", [number_text(F.col("number"))], cases)


def test_dates_are_formatted_with_uppercase_month(spark):
    cases = [(datetime(2022, 3, 5, 23, 59), "05-MAR-2022"), (None, None)]
    assert_cases(spark, "moment timestamp_ntz", [format_date(F.col("moment"))], cases)


def test_parsers_accept_only_export_formats(spark):
    malformed_values = [
        "0.5",
        "1e2",
        " 0.50",
        "NaN",
        "5-MAR-2022",
        "05-Mar-2022",
        "31-FEB-2022",
        "05-XYZ-2022",
        "",
    ]
    cases = [("-0.50", -0.5, None), ("29-FEB-2020", None, date(2020, 2, 29))]
    cases += [(text, None, None) for text in malformed_values]
    assert_cases(
        spark,
        "text string",
        [parse_number(F.col("text")), parse_date(F.col("text"))],
        cases,
    )
