"""DuckDB SQL for machine time in each health state, using an as-of join for every checkpoint at every event time."""

from mendwatch.functions.rules_sql import HAS_CHECKPOINT, CHECKPOINT_KEY

SECONDS_PER_HEALTH_AND_MONTH = f"""
    with given as (
        select {CHECKPOINT_KEY}, date_trunc('second', unnest([start_time, close_date])) as since,
            list_position(['NORMAL', 'ALERT', 'ALARM'], upper(trim(unnest([health1, health2]), ' '))) as state
        from checks where {HAS_CHECKPOINT}
    ),
    verdicts as (
        select {CHECKPOINT_KEY}, since, max(state) as state from given where since is not null and state > 0 group by all
    ),
    moments as (
        from (select distinct comp_code, equipment_code, since from verdicts)
        join (select distinct {CHECKPOINT_KEY} from verdicts) using (comp_code, equipment_code)
    ),
    spells as (
        select comp_code, equipment_code, since, max(state) as state,
            lead(since) over (partition by comp_code, equipment_code order by since) as till
        from moments asof join verdicts using ({CHECKPOINT_KEY}, since)
        group by comp_code, equipment_code, since
    ),
    pieces as (
        select *, date_diff('second', greatest(since, opens), least(till, opens + interval 1 month)) as length
        from spells, generate_series(timestamp '2020-01-01', timestamp '2023-06-01', interval 1 month) months(opens)
    )
    select comp_code, equipment_code, opens::date as health_month,
        sum(if(state = 1, length, 0))::bigint as normal_seconds, sum(if(state = 2, length, 0))::bigint as alert_seconds,
        sum(if(state = 3, length, 0))::bigint as alarm_seconds
    from pieces where length > 0 group by all
"""
