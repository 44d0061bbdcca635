"""Daily job settings, defined in code or loaded from a JSON file."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from mendwatch.jobs.reports import REPORTS, Report
from mendwatch.jobs.runlog import Notifier
from mendwatch.operators.merges import key_values, replace_groups
from mendwatch.plans.daily import recheck_report
from mendwatch.sinks.outputs import OutputSpec
from mendwatch.storage import Location


@dataclass(frozen=True)
class ReportOutput(OutputSpec):
    """Settings for one output table of the daily job.

    `report` builds the rows; in a settings file, give a REPORTS key or a custom function. In replace mode it runs on
    all current work orders. In merge mode it runs on the new changes and the result is merged into the table.
    `newest_only` makes an incremental run report each order's latest version instead of all its versions.
    `published_headings` applies the dashboard column names; primary keys must then use those names.
    `warehouse_schema` also loads the lake table into the table of the same name in that schema;
    `verify_load` reads the warehouse table back and compares it with the lake table.
    The partition columns year and month are derived from done_on.
    """

    version_column: str | None = "change_no"
    newest_only: bool = False
    published_headings: bool = False
    warehouse_schema: str | None = None
    verify_load: bool = False
    report: Report = recheck_report


@dataclass(frozen=True)
class JobSettings:
    """Source and lake locations, and the job's outputs keyed by name.

    `count_rows` adds row counts to the run log. `sources` defines tables outside `data_dir` in the format Tables uses.
    `notify` is called with the exception when a run fails.
    """

    data_dir: str
    lake_dir: str
    outputs: Mapping[str, ReportOutput]
    count_rows: bool = False
    sources: Mapping[str, str | Mapping] = field(default_factory=dict)
    notify: Notifier | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "JobSettings":
        """Load settings from a JSON object with this class's fields. Specify functions as "module:function"."""
        config = json.loads(Location(spark, path).read_text())
        try:
            outputs = {
                name: ReportOutput(**_resolve_functions(output))
                for name, output in config.pop("outputs").items()
            }
            return cls(outputs=outputs, **_resolve_functions(config))
        except (KeyError, TypeError, ImportError, AttributeError) as error:
            raise ValueError(f"faulty settings in {path}: {error}") from error


def _resolve_functions(config: Mapping) -> dict:
    functions = {
        name: resolve_name(config[name])
        for name in ("rule", "audit", "notify")
        if config.get(name)
    }
    if report_name := config.get("report"):
        functions["report"] = (
            resolve_name(report_name) if ":" in report_name else REPORTS[report_name]
        )
    return {**config, **functions}


def refuse_empty(written: DataFrame) -> None:
    """Audit a replace-mode output, raising ValueError if it is empty.

    An empty report indicates a failed source load and must not overwrite a valid report.
    """
    if written.isEmpty():
        raise ValueError("the new report is empty")


def replace_by_key(stored: DataFrame, new: DataFrame, spec: OutputSpec) -> DataFrame:
    """Merge rule: for each primary key in `new`, replace all its stored rows with all its new rows."""
    if not spec.primary_keys:
        raise ValueError("replace_by_key needs primary keys")
    return replace_groups(stored, new, key_values(new, spec.primary_keys))
