"""DuckDB SQL for the reliability analyses."""

from mendwatch.functions.rules_sql import (
    HAS_CHECKPOINT,
    CHECK_TYPE,
    CHECKPOINT_KEY,
    IS_ALARM,
    IS_NOT_OK,
    IS_RECHECK,
)

REPEAT_FAULTS = f"""
    with passes as (
        select distinct {CHECKPOINT_KEY}, work_order_no, close_date from checks
        where status = 'SNC' and start_time <= close_date
    )
    select p.*, f.work_order_no as next_work_order_no, f.start_time as next_start_time
    from passes p join checks f using ({CHECKPOINT_KEY})
    where f.start_time > p.close_date and f.start_time <= p.close_date + interval 720 hours
    qualify row_number() over (
        partition by {CHECKPOINT_KEY}, p.work_order_no, p.close_date order by f.start_time, f.work_order_no
    ) = 1
"""

NOT_OK_STREAKS = f"""
    with visits as (
        select {CHECKPOINT_KEY}, close_date, bool_or({IS_NOT_OK}) as failed
        from checks where {IS_RECHECK} and {HAS_CHECKPOINT} and close_date is not null group by all
    ),
    islands as (
        select *, lead(close_date) over in_time as next_visit,
            row_number() over in_time - row_number() over (partition by {CHECKPOINT_KEY}, failed order by close_date) island
        from visits window in_time as (partition by {CHECKPOINT_KEY} order by close_date)
    )
    select {CHECKPOINT_KEY}, min(close_date) as first_failure, max(close_date) as last_failure, count(*) as visits,
        last(next_visit order by close_date) as recovered_at
    from islands where failed group by {CHECKPOINT_KEY}, island having count(*) >= 3
"""

ALARM_GAPS = f"""
    with gaps as (
        select *, alarm_day - lag(alarm_day) over (partition by comp_code, equipment_code order by alarm_day) as gap
        from (select distinct comp_code, equipment_code, start_time::date as alarm_day from checks where {IS_ALARM})
    )
    select comp_code, equipment_code, count(*) as alarm_days, max(alarm_day) as last_alarm_day,
        avg(gap) as mean_gap_days, min(gap) as min_gap_days, max(gap) as max_gap_days
    from gaps group by all having alarm_days >= 2
"""

REPAIR_SURVIVAL = f"""
    with passed as (
        select distinct {CHECKPOINT_KEY}, {CHECK_TYPE} as check_type, close_date from checks
        where status = 'SNC' and {HAS_CHECKPOINT} and check_type in ('V', 'O', 'T') and close_date < date '2023-07-01'
    ),
    spells as (
        select check_type, f.start_time is not null as failed,
            coalesce(f.start_time::date, date '2023-07-01') - p.close_date::date as lasted
        from passed p
        asof left join (select distinct {CHECKPOINT_KEY}, start_time from checks where start_time < date '2023-07-01') f
            on f.comp_code = p.comp_code and f.equipment_code = p.equipment_code and f.element_code = p.element_code
            and p.close_date < f.start_time
    ),
    lengths as (
        select check_type, lasted, count(*) as n, count(*) filter (where failed) as lost from spells group by all
    ),
    life_table as (
        select *, unnest([7, 30, 90, 180, 365]) as horizon_days,
            (select sum(n) from lengths longer where longer.check_type = l.check_type and longer.lasted >= l.lasted)
                as at_risk
        from lengths l
    )
    select check_type, horizon_days, sum(n)::bigint as spells,
        coalesce(sum(lost) filter (where lasted <= horizon_days), 0)::bigint as failures,
        coalesce(product(1 - lost / at_risk) filter (where lasted <= horizon_days), 1) as survival
    from life_table group by all
"""
