"""Helpers for building small source tables from synthetic test data."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mendwatch.sources.schemas import SCHEMAS

MACHINE_CODE = "PR1-FN-1"


def format_order_no(order_id: int) -> str:
    return f"WO{order_id:010d}"


def make_check(order_id: int, **overrides) -> dict:
    """Build a check record, defaulting to an OK vibration recheck that appears in both reports."""
    return {
        "work_order_no": format_order_no(order_id),
        "comp_code": "C1",
        "equipment_code": MACHINE_CODE,
        "element_code": "E01",
        "form_code": "CBM-V01",
        "grp": "MECH",
        "status": "SNC",
        "done_on": datetime(2022, 3, 5),
        "start_time": datetime(2022, 3, 4, 8),
        "end_time": datetime(2022, 3, 5, 9),
        "close_date": datetime(2022, 3, 6, 10),
        "health1": "ALERT",
        "health2": "NORMAL",
        "man_hours": 2.0,
        **overrides,
    }


def make_change(change_no: int, order_id: int, day: int = 1, **overrides) -> dict:
    """Build a change feed record for a work order, loaded on the given day of July 2023."""
    return {
        "change_no": change_no,
        "loaded_at": datetime(2023, 7, day),
        **make_check(order_id, **overrides),
    }


def make_department_period(dept_code: str | None = "DPR", **overrides) -> dict:
    return {
        "code": "PR1",
        "comp_code": "C1",
        "dept_code": dept_code,
        "start_date": date(2015, 1, 1),
        **overrides,
    }


def make_machine(descr: str | None, **overrides) -> dict:
    return {"code": MACHINE_CODE, "comp_code": "C1", "descr": descr, **overrides}


def make_report_request(request_id: int, user_name: str, **overrides) -> dict:
    return {
        "request_id": request_id,
        "user_name": user_name,
        "requested_at": datetime(2023, 7, 9, 7),
        "comp_code": "C1",
        **dict.fromkeys(("grp", "dept_code", "shop", "check_type"), "ALL"),
        "from_date": date(2022, 1, 1),
        "to_date": date(2022, 12, 31),
        **overrides,
    }


def append_rows(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def drop_column(folder: Path | str, table_name: str, column: str) -> None:
    """Drop a column from every part file of a table to simulate a bad load."""
    for part_file in Path(folder, f"{table_name}.parquet").iterdir():
        pq.write_table(pq.read_table(part_file).drop_columns(column), part_file)


def write_plant(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables. Omitted tables are empty, except `departments`, which defaults to one row for shop PR1."""
    tables.setdefault("departments", [make_department_period()])
    for table_name in SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
