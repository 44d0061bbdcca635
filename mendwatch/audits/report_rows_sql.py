"""DuckDB reference SQL for the report audits."""

from mendwatch.plans.daily_sql import report_sql
from mendwatch.plans.on_demand_sql import DEFAULT_OK_REPORT


def _build_key_audit_sql(candidate: str, *keys: str) -> str:
    has_null_key = " or ".join(f"{key} is null" for key in keys)
    return f"""
        select '{candidate}' as candidate, count(*) as key_values, count(*) filter (where n > 1) as repeated_values,
            coalesce(max(n), 0) as most_rows, (select count(*) from report where {has_null_key}) as null_rows
        from (select count(*) as n from report group by {", ".join(keys)})
    """


KEY_AUDIT = f"""
    with report as {report_sql("checks")}
    {_build_key_audit_sql("order", "comp_code", "work_order_no")}
    union all {_build_key_audit_sql("order_department", "comp_code", "work_order_no", "dept_code")}
    union all
    {_build_key_audit_sql("order_department_names", "comp_code", "work_order_no", "dept_code", "equipment_name", "element_name")}
"""

ORDERS_WITH_SEVERAL_ROWS = f"""
    select comp_code, work_order_no, count(*) as report_rows, count(distinct [dept_code]) as owners,
        count(distinct [equipment_name]) as equipment_names, count(distinct [element_name]) as element_names,
        sum(man_hours) as reported_hours
    from {report_sql("checks")} group by all having report_rows > 1
"""

ROW_COUNT_DIFFERENCES = f"""
    with in_scope as (
        from checks
        where comp_code = 'C1' and status = 'SNC' and done_on between timestamp '2022-01-01' and timestamp '2022-12-31'
    ),
    on_demand as (select work_order_no, count(*) as n from ({DEFAULT_OK_REPORT}) group by all),
    daily as (select work_order_no, count(*) as n from {report_sql("in_scope")} group by all)
    select work_order_no, coalesce(on_demand.n, 0) as on_demand_rows, coalesce(daily.n, 0) as daily_rows,
        case when daily_rows = 0 then 'only_on_demand' when on_demand_rows = 0 then 'only_daily'
            else 'count_differs' end as finding
    from on_demand full join daily using (work_order_no)
    where on_demand_rows <> daily_rows
"""
