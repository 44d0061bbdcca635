"""DuckDB reference SQL for formatting and parsing exports."""

from mendwatch.columns import DETAIL_COLUMNS, POST_READINGS, PRE_READINGS
from mendwatch.functions.rules_sql import format_date
from mendwatch.plans.on_demand_sql import DEFAULT_OK_REPORT, ok_reports_sql

NUMERIC_COLUMNS = (*PRE_READINGS, *POST_READINGS, "man_hours")
DATE_COLUMNS = ("start_time", "close_date", "end_time")
FIELDS = {
    name: f"fields[{position}]" for position, name in enumerate(DETAIL_COLUMNS, start=2)
}


def _format_field_sql(name: str) -> str:
    if name in NUMERIC_COLUMNS:
        return f"{name}::varchar::decimal(38, 2)::varchar"
    return format_date(name) if name in DATE_COLUMNS else name


def _parse_field_sql(name: str) -> str:
    text = FIELDS[name]
    if name in NUMERIC_COLUMNS:
        return f"case when regexp_full_match({text}, '-?[0-9]+[.][0-9][0-9]') then try_cast({text} as double) end"
    if name in DATE_COLUMNS:
        parsed_date = f"try_strptime({text}, '%d-%b-%Y')::date"
        return f"case when {format_date(parsed_date)} = {text} then {parsed_date} end"
    return f"nullif({text}, '')"


# Record order is unspecified, so any gapless numbering is valid.
EXPORT_RECORDS = f"""
    select row_number() over () as sno, line_text
    from (select concat({", chr(9), ".join(map(_format_field_sql, DETAIL_COLUMNS))}) as line_text from ({DEFAULT_OK_REPORT}))
"""

VALID_EXPORT_LINES = f"""
    with lines as (
        select unnest(regexp_split_to_array(concat(sno, chr(9), line_text), '\\r\\n|\\r|\\n')) as line
        from ({EXPORT_RECORDS})
    )
    select {", ".join(f"{_parse_field_sql(name)} as {name}" for name in DETAIL_COLUMNS)}
    from (select string_split(line, chr(9)) as fields from lines)
    where len(fields) = 27 and regexp_full_match(fields[1], '[0-9]+')
        and {" and ".join(f"({FIELDS[name]} = '' or {name} is not null)" for name in NUMERIC_COLUMNS + DATE_COLUMNS)}
"""

BANNERS_AND_RECORD_COUNTS = f"""
    with latest as (
        from report_requests
        qualify row_number() over (partition by user_name order by requested_at desc, request_id desc) = 1
    ),
    counts as (select request_id, count(*) as n from {ok_reports_sql("latest")} group by all)
    select user_name, request_id,
        concat(e' \\t ',
            case check_type when 'V' then 'VIBRATION ANALYSIS' when 'O' then 'OIL ANALYSIS'
                when 'T' then 'THERMOGRAPHY' when 'ALL' then 'ALL' else ' ' end,
            e' \\tExample Works Ltd.') as banner1,
        concat(e' \\t Group\\t', grp, e'\\tRECHECK OK DETAIL REPORT') as banner2,
        concat(e' \\t Department\\t', dept_code, e'\\tFrom\\t', {format_date("from_date")},
            e'\\tTo', {format_date("to_date")}) as banner3,
        concat(e' \\t Section\\t', shop,
            e'\\tVibration Standard (Values in mm/sec) 0-4.4-    Normal   4.5-11.1-  Alert  >11.2- Alarm',
            e'\\tRun Date\\t', {format_date("requested_at")}) as banner4,
        coalesce(n, 0) as record_count
    from latest left join counts using (request_id)
"""
