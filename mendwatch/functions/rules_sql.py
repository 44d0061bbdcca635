"""Business rules as DuckDB SQL fragments.

Each *_sql module is an unoptimized SQL reference implementation of its sibling module. The
tests compare the two; no job uses the SQL.
"""

IS_RECHECK = "status in ('SNC', 'DATC', 'DAMC', 'SNAC')"
IS_NOT_OK = "status in ('DATC', 'DAMC', 'SNAC')"
IS_ALARM = "upper(trim(health1, ' ')) = 'ALARM' and equipment_code is not null and start_time is not null"
HAS_CHECKPOINT = "equipment_code is not null and element_code is not null"
CHECKPOINT_KEY = "comp_code, equipment_code, element_code"
SHOP = "substr(equipment_code, 1, 3)"
CHECK_TYPE = "nullif(substr(form_code, 5, 1), '')"
REPORT_TYPE = f"""
    case when status = 'SNC' then 'RECHECK OK DETAIL REPORT' when {IS_NOT_OK} then 'RECHECK NOT OK DETAIL REPORT' end
"""
PRE = "c1f1, c1f2, c1f3, c1f4, c1f5, c1f6"
POST = "c2f1, c2f2, c2f3, c2f4, c2f5, c2f6"

RUN_AT = "timestamp '2023-08-01 10:00:00'"
RUN_DAY = "date '2023-08-01'"

DISTINCT_RECHECKS = f"(select distinct * from checks where {IS_RECHECK})"


def is_effective(as_of: str) -> str:
    """Build the predicate that departments row `d` is effective at a date or timestamp."""
    return f"(d.start_date <= {as_of} and (d.close_date is null or d.close_date >= {as_of}))"


def owns_shop(table_alias: str) -> str:
    """Build the condition joining departments `d` on company and shop to a table with an equipment_code."""
    return f"d.comp_code = {table_alias}.comp_code and d.code = substr({table_alias}.equipment_code, 1, 3)"


def to_single_line(text: str) -> str:
    return f"regexp_replace({text}, '[\\t\\n]', ' ', 'g')"


def normalize_text(text: str) -> str:
    return f"trim(regexp_replace(lower({text}), '[ \\t\\n\\r]+', ' ', 'g'), ' ')"


def verdict(health_column: str) -> str:
    normalized = f"upper(trim({health_column}, ' '))"
    return f"case when {normalized} in ('NORMAL', 'ALERT', 'ALARM') then {normalized} else 'OTHER' end"


def fits(value: str, filter_value: str) -> str:
    return f"({value} <> '' and {value} like case when {filter_value} = 'ALL' then '%' else {filter_value} end)"


def format_date(value: str) -> str:
    return f"upper(strftime({value}, '%d-%b-%Y'))"
