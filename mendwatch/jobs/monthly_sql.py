"""DuckDB SQL for the expected results of the backfill, dashboard filters and partition manifest counts."""

from mendwatch.plans.changes_sql import CURRENT_CHECKS
from mendwatch.plans.daily_sql import HISTORY_REPORT, report_sql, with_month

BACKFILLED_REPORT = f"""
    from {with_month(report_sql("checks"))} where (year = 2023 and month between 4 and 7) is not true
    union all
    from {with_month(report_sql(CURRENT_CHECKS))} where year = 2023 and month between 4 and 7
"""

ROWS_PER_STAGE_AND_MONTH = f"""
    with stored as (
        select unnest([1, 2]) as stored_in, * from {with_month(report_sql("checks"))}
        union all select 2, * from {with_month(report_sql("check_changes"))}
        union all select 3, * from {with_month(report_sql("checks"))} where year >= 2022
    )
    select stage, year, month, count(*) filter (where stored_in = stage_no) as row_count,
        count(*) filter (where stored_in = stage_no and report_type = 'RECHECK NOT OK DETAIL REPORT') as not_ok_rows,
        count(distinct (comp_code, work_order_no)) filter (where stored_in = stage_no) as work_orders
    from stored
    join (values (1, 'history'), (2, 'appended'), (3, 'replaced')) stages(stage_no, stage) on stored_in <= stage_no
    group by all
"""

DASHBOARD_ROWS = f"""
    {HISTORY_REPORT}
    where report_type = 'RECHECK NOT OK DETAIL REPORT' and comp_code = 'C1' and dept_code like 'DP%' and grp <> ''
        and done_on between timestamp '2022-10-01' and timestamp '2023-03-31'
"""
