"""DuckDB SQL for the expected streaming reports after the change feed is consumed."""

from mendwatch.plans.changes_sql import LATEST_VERSIONS
from mendwatch.plans.daily_sql import report_sql

ALL_VERSIONS_REPORT = f"select * from {report_sql('check_changes')}"

LATEST_VERSIONS_REPORT = f"select * from {report_sql(LATEST_VERSIONS)}"
