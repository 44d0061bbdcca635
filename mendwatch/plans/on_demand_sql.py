"""The on-demand report in DuckDB SQL."""

from mendwatch.functions.rules_sql import (
    CHECK_TYPE,
    POST,
    PRE,
    RUN_AT,
    SHOP,
    fits,
    is_effective,
    owns_shop,
    to_single_line,
)

UNAMBIGUOUS_NAME = f"case when count(*) = 1 then {to_single_line('min(descr)')} end"

DEFAULT_REQUEST = f"""(
    select 1 as request_id, {RUN_AT} as requested_at, 'C1' as comp_code,
        'ALL' as grp, 'ALL' as dept_code, 'ALL' as shop, 'ALL' as check_type,
        date '2022-01-01' as from_date, date '2022-12-31' as to_date
)"""

FILTERED_REQUEST = f"""(
    select * replace ('M%' as grp, 'DP%' as dept_code, 'P__' as shop, 'V' as check_type) from {DEFAULT_REQUEST}
)"""


def ok_reports_sql(requests_relation: str) -> str:
    return f"""(
        select r.request_id, work_order_no, {SHOP} as shop, equipment_code,
            (select {UNAMBIGUOUS_NAME} from equipment q
                where q.comp_code = c.comp_code and q.code = c.equipment_code) as equipment_name,
            element_code,
            (select {UNAMBIGUOUS_NAME} from elements e
                where e.comp_code = c.comp_code and e.equipment_code = c.equipment_code and e.code = c.element_code
            ) as element_name,
            {PRE}, health1, start_time, {POST}, health2, close_date, work_done, end_time, man_hours, remarks
        from {requests_relation} r
        join checks c on c.comp_code = r.comp_code
        where status = 'SNC' and done_on between r.from_date::timestamp and r.to_date::timestamp
            and {fits("c.grp", "r.grp")} and {fits(CHECK_TYPE, "r.check_type")}
            and exists (
                select 1 from departments d
                where {owns_shop("c")} and {is_effective("r.requested_at::date")}
                    and {fits("d.dept_code", "r.dept_code")} and {fits("d.code", "r.shop")}
            )
    )"""


DEFAULT_OK_REPORT = (
    f"select * exclude (request_id) from {ok_reports_sql(DEFAULT_REQUEST)}"
)

FILTERED_OK_REPORT = (
    f"select * exclude (request_id) from {ok_reports_sql(FILTERED_REQUEST)}"
)

ALL_REQUESTED_REPORTS = f"select * from {ok_reports_sql('report_requests')}"
