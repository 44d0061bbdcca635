"""The daily report in DuckDB SQL."""

from mendwatch.functions.rules_sql import (
    IS_RECHECK,
    POST,
    PRE,
    REPORT_TYPE,
    RUN_AT,
    is_effective,
    owns_shop,
    to_single_line,
)


def report_sql(source: str, extra_columns: str = "", run_at: str = RUN_AT) -> str:
    return f"""(
        select distinct c.comp_code, d.dept_code, done_on, grp, {REPORT_TYPE} as report_type, work_order_no,
            d.code as shop, c.equipment_code, {to_single_line("q.descr")} as equipment_name,
            element_code, {to_single_line("e.descr")} as element_name,
            {PRE}, health1, start_time, {POST}, health2, c.close_date,
            work_done, end_time, man_hours, remarks, {extra_columns}
        from {source} c
        join departments d on {owns_shop("c")}
        left join equipment q on q.comp_code = c.comp_code and q.code = c.equipment_code
        left join elements e
            on e.comp_code = c.comp_code and e.equipment_code = c.equipment_code and e.code = c.element_code
        where {IS_RECHECK} and {is_effective(run_at)}
    )"""


def with_month(report: str) -> str:
    return f"(select *, year(done_on)::int as year, month(done_on)::int as month from {report})"


HISTORY_REPORT = f"select * from {report_sql('checks')}"

PUBLISHED_REPORT = f"""
    select * from {report_sql("checks")} as published(
        "COMPANY_CODE", "DEPARTMENT", "DONE_DATE", "GROUP", "REPORT_TYPE", "WORK_ORDER_NO.", "SHOP",
        "EQUIPMENT_CODE", "EQUIPMENT_NAME", "ELEMENT_CODE", "ELEMENT_NAME",
        "PRE_MOTOR/JT-1", "PRE_DRIVEN_EQUIPMENT/JT-2", "PRE_JT-3", "PRE_JT-4", "PRE_JT-5", "PRE_JT-6",
        "PRE_HEALTH_CONDITION", "PRE_CHECKING_DATE",
        "POST_MOTOR/JT-1", "POST_DRIVEN_EQUIPMENT/JT-2", "POST_JT-3", "POST_JT-4", "POST_JT-5", "POST_JT-6",
        "POST_HEALTH_CONDITION", "POST_CHECKING_DATE",
        "WORK_DONE_DETAIL", "ACTION_TAKEN_DATE", "MAN_HOURS", "REMARKS"
    )
"""

REPORT_OF_ONE_DAY = f"{HISTORY_REPORT} where done_on::date = date '2020-04-01'"
