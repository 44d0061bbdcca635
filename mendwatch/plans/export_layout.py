"""Export file layout: four banner lines, a header, then one numbered tab-separated record per row."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from mendwatch.columns import DETAIL_COLUMNS, POST_READINGS, PRE_READINGS
from mendwatch.functions.codes import OK_REPORT, check_type_label
from mendwatch.functions.filters import ALL
from mendwatch.functions.text import (
    TAB,
    format_date,
    number_text,
    or_empty,
    parse_date,
    parse_number,
    tab_separated,
)
from mendwatch.plans.on_demand import FormFields

COMPANY_NAME = "Example Works Ltd."

# Users' spreadsheets expect this exact banner and header, including irregular spaces and the missing tab after "To".
VIBRATION_STANDARD = "Vibration Standard (Values in mm/sec) 0-4.4-    Normal   4.5-11.1-  Alert  >11.2- Alarm"
BANNER_FORMATS = {
    "banner1": " \t %s \t%s",
    "banner2": " \t Group\t%s\t%s",
    "banner3": " \t Department\t%s\tFrom\t%s\tTo%s",
    "banner4": " \t Section\t%s\t%s\tRun Date\t%s",
}
STAGE_HEADER = (
    "Motor/JT-1 ",
    "Driven Equipment/JT-2 ",
    "JT-3",
    "JT-4",
    "JT-5",
    "JT-6",
    "Health Condition ",
    "Checking Date ",
)
HEADER = (
    "Sno ",
    "Work Order No. ",
    "Shop ",
    "Equipment Code ",
    "Equipment Name ",
    "Element Code ",
    "Element Name ",
    *STAGE_HEADER,
    *STAGE_HEADER,
    "Work Done Detail ",
    "Action Taken Date ",
    "Man Hours ",
    "Remarks ",
)
HEADING_LINES = len(BANNER_FORMATS) + 1


def _get_export_type(name: str) -> DataType:
    if name in (*PRE_READINGS, *POST_READINGS, "man_hours"):
        return DoubleType()
    return (
        DateType() if name in ("start_time", "close_date", "end_time") else StringType()
    )


# Both stages use the same header names, so fields are identified by position.
VALUE_FIELDS = [StructField(name, _get_export_type(name)) for name in DETAIL_COLUMNS]
RECORD_SCHEMA = StructType([StructField("sno", LongType()), *VALUE_FIELDS])

# Process fields of the same type together. One expression per field would exceed the JVM method size limit in codegen.
FORMATTERS = {
    DoubleType(): lambda *names: F.array_join(
        F.transform(F.array(*names), number_text), TAB, null_replacement=""
    ),
    DateType(): lambda *names: tab_separated(
        *(format_date(F.col(name)) for name in names)
    ),
    StringType(): tab_separated,
}
PARSERS = {
    DoubleType(): parse_number,
    DateType(): parse_date,
    LongType(): lambda text: text.try_cast("long"),
    StringType(): lambda text: F.when(text != "", text),
}


def build_banner_columns(
    form: FormFields, company_name: str = COMPANY_NAME
) -> list[Column]:
    """Build the columns banner1 to banner4 from the user's form selections."""
    label = F.when(form["check_type"] == ALL, ALL).otherwise(
        check_type_label(form["check_type"])
    )
    values = {
        "banner1": (label, F.lit(company_name)),
        "banner2": (form["grp"], F.lit(OK_REPORT)),
        "banner3": (
            form["dept_code"],
            format_date(form["from_date"]),
            format_date(form["to_date"]),
        ),
        "banner4": (
            form["shop"],
            F.lit(VIBRATION_STANDARD),
            format_date(form["run_day"]),
        ),
    }
    return [
        F.format_string(fmt, *map(or_empty, values[name])).alias(name)
        for name, fmt in BANNER_FORMATS.items()
    ]


def format_heading() -> Column:
    """Concatenate the banner columns and the header into a five-line string."""
    return F.concat_ws("\n", *BANNER_FORMATS, F.lit(TAB.join(HEADER)))


def format_record() -> Column:
    """Format a report row without its serial number. Fields are unquoted, so raw free text can corrupt a record."""
    return F.concat_ws(
        TAB,
        *(
            FORMATTERS[dtype](*names)
            for dtype, names in groupby(DETAIL_COLUMNS, _get_export_type)
        ),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse raw_line, adding the typed fields of RECORD_SCHEMA and a well_formed flag marking valid records."""
    well_formed = (F.size("_fields") == len(RECORD_SCHEMA)) & F.get("_fields", 0).rlike(
        r"\A[0-9]+\z"
    )
    arrays, values = {}, {}
    for dtype, parser in PARSERS.items():
        names = [field.name for field in RECORD_SCHEMA if field.dataType == dtype]
        raw_values = F.array(
            *(F.get("_fields", RECORD_SCHEMA.names.index(name)) for name in names)
        )
        array_col = f"_{dtype.typeName()}s"
        arrays[array_col] = F.transform(raw_values, parser)
        values |= {
            name: F.get(array_col, position) for position, name in enumerate(names)
        }
        if dtype in (DoubleType(), DateType()):
            well_formed &= F.size(F.array_compact(array_col)) == F.size(
                F.array_remove(raw_values, "")
            )
    parsed = lines.withColumn("_fields", F.split("raw_line", TAB)).withColumns(arrays)
    typed_cols = (values[name].alias(name) for name in RECORD_SCHEMA.names)
    return parsed.select(*lines.columns, *typed_cols, well_formed.alias("well_formed"))
