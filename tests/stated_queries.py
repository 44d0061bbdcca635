"""Map each deterministic query to the reference SQL that defines its expected result."""

from mendwatch.analytics import (
    causes,
    causes_sql,
    condition,
    condition_sql,
    health_time,
    health_time_sql,
    outcomes,
    outcomes_sql,
    reliability,
    reliability_sql,
    vibration,
    vibration_sql,
    workload,
    workload_sql,
)
from mendwatch.audits import (
    change_feed,
    change_feed_sql,
    master_data,
    master_data_sql,
    profiles,
    profiles_sql,
    report_rows,
    report_rows_sql,
)
from mendwatch.jobs import (
    exports,
    exports_sql,
    incremental,
    incremental_sql,
    monthly,
    monthly_sql,
    refreshes,
    refreshes_sql,
    suite,
    suite_sql,
    validation,
    validation_sql,
)
from mendwatch.plans import (
    changes,
    changes_sql,
    daily,
    daily_sql,
    listings,
    listings_sql,
    on_demand,
    on_demand_sql,
)
from mendwatch.streaming import (
    alerts,
    alerts_sql,
    counts,
    counts_sql,
    reports,
    reports_sql,
)

REFERENCE_SQL_BY_QUERY = {
    changes.report_delta: changes_sql.ADDED_AND_REMOVED_ROWS,
    changes.report_as_of: changes_sql.EARLIER_REPORT,
    daily.daily_recheck_report: daily_sql.PUBLISHED_REPORT,
    daily.report_for_day: daily_sql.REPORT_OF_ONE_DAY,
    listings.numbered_rechecks: listings_sql.NUMBERED_RECHECKS,
    listings.check_details: listings_sql.CHECK_DETAILS,
    on_demand.recheck_ok_report: on_demand_sql.DEFAULT_OK_REPORT,
    on_demand.recheck_ok_filtered: on_demand_sql.FILTERED_OK_REPORT,
    on_demand.request_reports: on_demand_sql.ALL_REQUESTED_REPORTS,
    exports.user_export_files: exports_sql.BANNERS_AND_RECORD_COUNTS,
    exports.export_read_back: exports_sql.VALID_EXPORT_LINES,
    incremental.incremental_report_runs: incremental_sql.CURRENT_REPORT,
    incremental.report_master_refresh: incremental_sql.CURRENT_REPORT,
    incremental.current_checks_merge: incremental_sql.MERGED_CHECKS,
    monthly.report_month_backfill: monthly_sql.BACKFILLED_REPORT,
    monthly.report_reader_filter: monthly_sql.DASHBOARD_ROWS,
    monthly.partition_manifests: monthly_sql.ROWS_PER_STAGE_AND_MONTH,
    suite.scheduled_report_suite: suite_sql.TOTALS_PER_RUN_AND_OUTPUT,
    refreshes.report_replace: daily_sql.PUBLISHED_REPORT,
    refreshes.report_append: refreshes_sql.APPENDED_REPORT,
    refreshes.report_append_partitioned: refreshes_sql.ROWS_PER_MONTH_AROUND_APPENDS,
    refreshes.report_upsert: refreshes_sql.UPSERTED_REPORT,
    refreshes.report_reprocess: refreshes_sql.REPROCESSED_REPORT,
    refreshes.run_metrics: refreshes_sql.ROWS_PER_STEP,
    refreshes.snapshot_manifest: refreshes_sql.ROWS_IN_MANIFEST_FILES,
    refreshes.refresh_outputs: refreshes_sql.ACTIONS_AND_ROWS_PER_OUTPUT,
    validation.validate_checks: validation_sql.QUARANTINED_CHECKS,
    alerts.stream_alarm_episodes: alerts_sql.ALARM_EPISODES,
    alerts.stream_overdue_rechecks: alerts_sql.OVERDUE_RECHECKS,
    counts.stream_daily_outcomes: counts_sql.OUTCOMES_PER_SHOP_AND_DAY,
    reports.stream_recheck_report: reports_sql.ALL_VERSIONS_REPORT,
    reports.stream_report_upsert: reports_sql.LATEST_VERSIONS_REPORT,
    change_feed.work_order_status_history: change_feed_sql.STATUS_PERIODS,
    change_feed.late_changes: change_feed_sql.LATENESS_PER_LOAD_DAY,
    change_feed.correction_profile: change_feed_sql.CHANGES_PER_COLUMN,
    master_data.section_validity: master_data_sql.PERIOD_VALIDITY,
    master_data.unreported_rechecks: master_data_sql.UNREPORTED_RECHECKS,
    master_data.owner_at_done_date: master_data_sql.HISTORICAL_AND_CURRENT_OWNERS,
    master_data.ownership_conflicts: master_data_sql.OWNERSHIP_CONFLICTS,
    master_data.description_gaps: master_data_sql.DESCRIPTION_GAPS,
    master_data.mistyped_machine_codes: master_data_sql.MACHINE_CODE_SUGGESTIONS,
    master_data.unchecked_checkpoints: master_data_sql.UNCHECKED_CHECKPOINTS,
    profiles.status_counts: profiles_sql.STATUS_COUNTS,
    profiles.text_column_profile: profiles_sql.TEXT_COLUMN_PROFILE,
    profiles.source_schema_audit: profiles_sql.COLUMN_TYPES_AND_NULLS,
    report_rows.merge_key_audit: report_rows_sql.KEY_AUDIT,
    report_rows.report_fanout: report_rows_sql.ORDERS_WITH_SEVERAL_ROWS,
    report_rows.generation_reconciliation: report_rows_sql.ROW_COUNT_DIFFERENCES,
    causes.rework_chains: causes_sql.REWORK_CHAINS,
    causes.rework_cost: causes_sql.REWORK_PER_ORIGINAL,
    causes.joint_alarm_groups: causes_sql.CO_ALARM_GROUPS,
    condition.latest_checkpoint_condition: condition_sql.LATEST_CONDITIONS,
    condition.health_outlook: condition_sql.HEALTH_FORECAST,
    health_time.machine_health_time: health_time_sql.SECONDS_PER_HEALTH_AND_MONTH,
    outcomes.outcome_rollup: outcomes_sql.OUTCOME_ROLLUP,
    outcomes.daily_outcome_trend: outcomes_sql.OUTCOME_TREND,
    outcomes.health_transitions: outcomes_sql.HEALTH_TRANSITIONS,
    outcomes.worst_machines: outcomes_sql.WORST_MACHINES,
    outcomes.countermeasure_success: outcomes_sql.COUNTERMEASURE_SUCCESS,
    reliability.repeat_faults: reliability_sql.REPEAT_FAULTS,
    reliability.not_ok_streaks: reliability_sql.NOT_OK_STREAKS,
    reliability.time_between_alarms: reliability_sql.ALARM_GAPS,
    reliability.repair_survival: reliability_sql.REPAIR_SURVIVAL,
    vibration.vibration_band_audit: vibration_sql.VERDICTS_PER_BAND,
    vibration.reading_changes: vibration_sql.READINGS_BEFORE_AND_AFTER,
    vibration.doubtful_passes: vibration_sql.SUSPECT_PASSES,
    vibration.reading_spikes: vibration_sql.READING_SPIKES,
    vibration.vibration_trend: vibration_sql.VIBRATION_TRENDS,
    workload.man_hours_by_department: workload_sql.HOURS_PER_DEPARTMENT,
    workload.repair_turnaround: workload_sql.WAIT_PERCENTILES,
    workload.open_backlog: workload_sql.DAILY_BACKLOG,
    workload.backlog_aging: workload_sql.WAITING_ORDERS_BY_AGE,
}
