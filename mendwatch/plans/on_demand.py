"""The on-demand report: OK rechecks filtered by the fields of a request form.

Unlike the daily report, it keeps duplicates, has no join fan-out, and evaluates ownership at day granularity.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import DETAIL_COLUMNS, SHOP
from mendwatch.defaults import RUN_DAY
from mendwatch.functions.codes import check_type, is_ok, shop
from mendwatch.functions.filters import ALL, fits
from mendwatch.functions.times import cast_to_date, is_effective_on
from mendwatch.operators.joins import broadcast_if_small
from mendwatch.plans.names import sole_name, with_names
from mendwatch.plans.ownership import ownership_periods
from mendwatch.sources.tables import MasterData, Tables
from mendwatch.storage import checkpoint_rows

# Form fields indexed by name: literals for a single form, or a struct column for a table of forms.
FormFields = Mapping[str, Column] | Column
FILTER_FIELDS = ("grp", "dept_code", "shop", "check_type")
DATE_FIELDS = ("from_date", "to_date", "run_day")
FIRST_BUCKET, LAST_BUCKET = 2000 * 12, 2050 * 12


@dataclass(frozen=True)
class ReportForm:
    """User-supplied report parameters. Both date bounds are inclusive, at midnight; see `fits` for the four filters."""

    comp_code: str
    from_date: date
    to_date: date
    run_day: date
    grp: str = ALL
    dept_code: str = ALL
    shop: str = ALL
    check_type: str = ALL

    def fields(self) -> Mapping[str, Column]:
        filters = {
            name: F.lit(getattr(self, name)).cast("string") for name in FILTER_FIELDS
        }
        return filters | {
            name: F.lit(getattr(self, name).isoformat()).cast("date")
            for name in DATE_FIELDS
        }


DEFAULT_FORM = ReportForm("C1", date(2022, 1, 1), date(2022, 12, 31), RUN_DAY)
FILTERED_FORM = replace(
    DEFAULT_FORM, grp="M%", dept_code="DP%", shop="P__", check_type="V"
)


def request_form_fields() -> Column:
    """Return the form fields of a report_requests row as a struct, using the request date as run_day."""
    return F.struct(
        *FILTER_FIELDS,
        "from_date",
        "to_date",
        cast_to_date("requested_at").alias("run_day")
    )


def done_between(start: Column, end: Column) -> Column:
    return F.col("done_on").between(
        start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
    )


def _ownership_predicate(form: FormFields) -> Column:
    owner_matches = fits(F.col("dept_code"), form["dept_code"]) & fits(
        F.col("shop"), form["shop"]
    )
    return is_effective_on(form["run_day"]) & owner_matches


def _check_predicate(form: FormFields) -> Column:
    group_and_type_match = fits(F.col("grp"), form["grp"]) & fits(
        check_type(), form["check_type"]
    )
    return done_between(form["from_date"], form["to_date"]) & group_and_type_match


def select_rechecks(
    checks_df: DataFrame, departments_df: DataFrame, form: ReportForm
) -> DataFrame:
    """Return the OK rechecks that match a form, with a shop column added."""
    fields = form.fields()
    filtered_df = checks_df.filter(
        is_ok() & (F.col("comp_code") == form.comp_code) & _check_predicate(fields)
    )
    shops_df = ownership_periods(departments_df).filter(_ownership_predicate(fields))
    return filtered_df.select("*", shop()).join(shops_df, list(SHOP), "left_semi")


def ok_report(checks_df: DataFrame, master: MasterData, form: ReportForm) -> DataFrame:
    """Build the report for a single form."""
    rechecks_df = select_rechecks(checks_df, master.departments, form)
    return with_names(rechecks_df, master.of_company(form.comp_code), sole_name).select(
        *DETAIL_COLUMNS
    )


def _month_bucket(day: Column) -> Column:
    """Return a month index, clamped to the first and last buckets to cap the number of buckets per date range."""
    return F.greatest(
        F.least(F.year(day) * 12 + F.month(day), F.lit(LAST_BUCKET)),
        F.lit(FIRST_BUCKET),
    )


def _explode_requests(requests_df: DataFrame, departments_df: DataFrame) -> DataFrame:
    """Explode each request into one row per shop and month it covers, with its `form` struct."""
    forms_df = requests_df.filter("from_date <= to_date").select(
        "request_id", "comp_code", request_form_fields().alias("form")
    )
    shops_df = forms_df.join(ownership_periods(departments_df), "comp_code").filter(
        _ownership_predicate(F.col("form"))
    )
    months = F.sequence(
        _month_bucket(F.col("form.from_date")), _month_bucket(F.col("form.to_date"))
    )
    return (
        shops_df.select("request_id", *SHOP, "form")
        .distinct()
        .withColumn("month", F.explode(months))
    )


def ok_reports(
    checks_df: DataFrame, master: MasterData, requests_df: DataFrame
) -> DataFrame:
    """Build the reports for a table of requests, keyed by request_id, in a single pass over the work orders.

    Joining on shop and month avoids comparing each work order with every request for its company.
    """
    scopes_df = checkpoint_rows(_explode_requests(requests_df, master.departments))
    scope_count, min_date, max_date = scopes_df.agg(
        F.count("*"),
        F.min("form.from_date").cast("string"),
        F.max("form.to_date").cast("string"),
    ).first()
    rechecks_df = (
        checks_df.filter(is_ok() & done_between(F.lit(min_date), F.lit(max_date)))
        .select("*", shop(), _month_bucket(F.col("done_on")).alias("month"))
        .join(broadcast_if_small(scopes_df, scope_count), [*SHOP, "month"])
        .filter(_check_predicate(F.col("form")))
    )
    return with_names(rechecks_df, master, sole_name).select(
        "request_id", *DETAIL_COLUMNS
    )


def recheck_ok_report(
    spark: SparkSession, data_dir: str, form: ReportForm = DEFAULT_FORM
) -> DataFrame:
    """Return the OK rechecks that match a form."""
    tables = Tables(spark, data_dir)
    return ok_report(tables.checks, tables.master, form)


def recheck_ok_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OK vibration rechecks for the mechanical groups in the P shops, using all four filters."""
    return recheck_ok_report(spark, data_dir, FILTERED_FORM)


def request_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reports for all stored requests."""
    tables = Tables(spark, data_dir)
    return ok_reports(tables.checks, tables.master, tables.requests)
