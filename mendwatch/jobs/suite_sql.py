"""DuckDB SQL for the expected totals of the standard suite after each run."""

from mendwatch.analytics.workload_sql import HOURS_PER_DEPARTMENT
from mendwatch.audits.master_data_sql import UNREPORTED_RECHECKS
from mendwatch.plans.changes_sql import current_checks
from mendwatch.plans.daily_sql import HISTORY_REPORT


def _build_run_totals_sql(run_numbers: str, change_predicate: str) -> str:
    return f"""(
        with delivered as {current_checks(f"(from check_changes where {change_predicate})")}
        select unnest([{run_numbers}]) as run_no, output_name, comp_code,
            count(*) as lake_rows, count(*) as warehouse_rows, sum(hours) as man_hours
        from (
            with checks as (from delivered)
            select 'report' as output_name, comp_code, man_hours as hours from ({HISTORY_REPORT})
            union all select 'unreported', comp_code, null from ({UNREPORTED_RECHECKS})
            union all select 'hours', comp_code, man_hours from ({HOURS_PER_DEPARTMENT})
        )
        group by output_name, comp_code
    )"""


TOTALS_PER_RUN_AND_OUTPUT = f"""
    {_build_run_totals_sql("1", "false")} union all {_build_run_totals_sql("2, 3", "loaded_at < '2023-07-16'")} union all {_build_run_totals_sql("4", "true")}
"""
