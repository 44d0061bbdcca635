"""Declared schemas for all source tables. Timestamps are in plant local time, without a time zone."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from mendwatch.columns import POST_READINGS, PRE_READINGS


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns do not match a table's declared schema."""


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


CHECKS = StructType(
    _fields(
        StringType(), "work_order_no", "comp_code", "equipment_code", "element_code"
    )
    + _fields(StringType(), "form_code", "grp", "status")
    + _fields(TimestampNTZType(), "done_on", "start_time", "end_time", "close_date")
    + _fields(StringType(), "health1", "health2")
    + _fields(DoubleType(), *PRE_READINGS, *POST_READINGS, "man_hours")
    + _fields(StringType(), "analysis", "countermeasure", "work_done", "remarks")
)

SCHEMAS = {
    "checks": CHECKS,
    "check_changes": StructType(
        _fields(LongType(), "change_no")
        + _fields(TimestampNTZType(), "loaded_at")
        + CHECKS.fields
    ),
    "departments": StructType(
        _fields(StringType(), "code", "comp_code", "dept_code")
        + _fields(DateType(), "start_date", "close_date")
    ),
    "equipment": StructType(_fields(StringType(), "code", "comp_code", "descr")),
    "elements": StructType(
        _fields(StringType(), "equipment_code", "code", "comp_code", "descr")
    ),
    "report_requests": StructType(
        _fields(LongType(), "request_id")
        + _fields(StringType(), "user_name")
        + _fields(TimestampNTZType(), "requested_at")
        + _fields(StringType(), "comp_code", "grp", "dept_code", "shop", "check_type")
        + _fields(DateType(), "from_date", "to_date")
    ),
}


def type_names(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def require_columns(
    actual: StructType, expected: StructType, table: str, allow_extra: bool = False
) -> None:
    """Raise SchemaMismatchError listing every missing, mistyped or unexpected column. Column order is ignored."""
    actual_types = type_names(actual)
    expected_types = type_names(expected)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if not allow_extra:
        errors += [
            f"{name} is not expected"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
