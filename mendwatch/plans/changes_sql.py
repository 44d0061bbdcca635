"""Change feed queries in DuckDB SQL."""

from mendwatch.plans.daily_sql import report_sql

EARLIER_TIMESTAMP = "timestamp '2023-07-15 10:00:00'"


def latest_versions_sql(changes: str) -> str:
    return f"""(
        select distinct * exclude (loaded_at) from {changes}
        qualify change_no = max(change_no) over (partition by comp_code, work_order_no)
    )"""


def current_checks(changes: str) -> str:
    return f"""(
        select distinct * from checks anti join {changes} using (comp_code, work_order_no)
        union all by name
        select * from {latest_versions_sql(changes)}
    )"""


LATEST_VERSIONS = latest_versions_sql("check_changes")

CURRENT_CHECKS = current_checks("check_changes")

ADDED_AND_REMOVED_ROWS = f"""
    with earlier as {report_sql("checks")}, later as {report_sql(CURRENT_CHECKS)}
    select 'added' as delta, * from (from later except from earlier)
    union all
    select 'removed' as delta, * from (from earlier except from later)
"""

EARLIER_CHECKS = current_checks(
    f"(from check_changes where loaded_at < {EARLIER_TIMESTAMP})"
)

EARLIER_REPORT = f"select * from {report_sql(EARLIER_CHECKS, run_at=EARLIER_TIMESTAMP)}"
