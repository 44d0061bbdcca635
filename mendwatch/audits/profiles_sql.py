"""DuckDB SQL equivalents of the column profiles."""

from mendwatch.functions.rules_sql import REPORT_TYPE
from mendwatch.sources.schemas import SCHEMAS

STATUS_COUNTS = f"""
    select status, {REPORT_TYPE} as report_type, count(*) as row_count,
        count(distinct (comp_code, work_order_no)) as work_orders
    from checks group by status
"""

TEXT_COLUMN_PROFILE = """
    with texts as (
        select 'checks' as table_name, column_name, content
        from checks unpivot include nulls (content for column_name in (
            work_order_no, comp_code, equipment_code, element_code, form_code, grp, status, health1, health2,
            analysis, countermeasure, work_done, remarks
        ))
        union all select 'equipment', 'descr', descr from equipment
        union all select 'elements', 'descr', descr from elements
    )
    select table_name, column_name,
        count(*) - count(content) as null_rows, count(*) filter (where content = '') as empty_rows,
        count(*) filter (where regexp_matches(content, '[\\t\\n]')) as tab_or_lf_rows,
        count(*) filter (where regexp_matches(content, '\\r')) as cr_rows,
        max(length(content)) as max_chars, max(strlen(content)) as max_bytes
    from texts group by all
"""


def _build_column_profile_sql(table: str) -> str:
    """Build a query that profiles column types and null counts, assuming `table` matches its declared schema."""
    return f"""
        select '{table}' as table_name, column_name,
            case column_type when 'VARCHAR' then 'string' when 'TIMESTAMP' then 'timestamp_ntz'
                else lower(column_type) end as declared_type,
            declared_type as stored_type, (select count(*) from {table}) as row_count,
            (select count(*) from {table}) - filled as null_rows
        from (describe {table})
        join (unpivot (select count(columns(*)) from {table}) on columns(*) into name column_name value filled)
            using (column_name)
    """


COLUMN_TYPES_AND_NULLS = " union all ".join(map(_build_column_profile_sql, SCHEMAS))
