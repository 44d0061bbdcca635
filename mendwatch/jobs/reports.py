"""Registry of reports available to daily job outputs. Each takes work orders, master data and a run timestamp."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from mendwatch.analytics.condition import get_latest_conditions
from mendwatch.analytics.workload import compute_backlog_aging, allocate_repair_hours
from mendwatch.audits.master_data import (
    find_description_gaps,
    find_ownership_conflicts,
    find_unchecked,
    find_unowned_rechecks,
)
from mendwatch.plans.daily import recheck_report
from mendwatch.sources.tables import MasterData

Report = Callable[[DataFrame, MasterData, datetime], DataFrame]

REPORTS: dict[str, Report] = {
    "daily_recheck_report": recheck_report,
    "unreported_rechecks": lambda checks, master, run_at: find_unowned_rechecks(
        checks, master.departments, run_at
    ),
    "ownership_conflicts": lambda checks, master, run_at: find_ownership_conflicts(
        checks, master.departments, run_at.date()
    ),
    "description_gaps": lambda checks, master, _: find_description_gaps(checks, master),
    "unchecked_checkpoints": find_unchecked,
    "man_hours_by_department": lambda checks, master, run_at: allocate_repair_hours(
        checks, master.departments, run_at
    ),
    "backlog_aging": lambda checks, _, run_at: compute_backlog_aging(
        checks, run_at.date()
    ),
    "latest_checkpoint_condition": lambda checks, *_: get_latest_conditions(checks),
}
