"""DuckDB SQL that fully recomputes the expected results of incremental runs."""

from mendwatch.plans.changes_sql import CURRENT_CHECKS
from mendwatch.plans.daily_sql import report_sql

CURRENT_REPORT = f"select * from {report_sql(CURRENT_CHECKS)}"

MERGED_CHECKS = f"select * from {CURRENT_CHECKS}"
