"""DuckDB SQL equivalents of the vibration analytics."""

from mendwatch.functions.rules_sql import (
    HAS_CHECKPOINT,
    CHECK_TYPE,
    CHECKPOINT_KEY,
    DISTINCT_RECHECKS,
    POST,
    PRE,
    RUN_DAY,
    SHOP,
    verdict,
)

VERDICTS_PER_BAND = f"""
    with stages as (
        select comp_code, unnest(['pre', 'post']) as stage, unnest([greatest({PRE}), greatest({POST})]) as peak,
            unnest([health1, health2]) as health
        from {DISTINCT_RECHECKS} where {CHECK_TYPE} = 'V'
    )
    select comp_code, stage,
        case when peak between 0 and 4.4 then 'NORMAL' when peak between 4.5 and 11.1 then 'ALERT'
            when peak > 11.2 then 'ALARM' else 'UNBANDED' end as band,
        {verdict("health")} as verdict, count(*) as rechecks
    from stages where peak is not null group by all
"""

READINGS_BEFORE_AND_AFTER = f"""
    with pairs as (
        select comp_code, {SHOP} as shop, {CHECK_TYPE} as check_type, unnest([1, 2, 3, 4, 5, 6]) as joint_no,
            unnest([{PRE}]) as earlier, unnest([{POST}]) as later
        from {DISTINCT_RECHECKS} where shop is not null and check_type is not null
    )
    select comp_code, shop, check_type, joint_no, count(*) as pairs, avg(earlier) as mean_before,
        avg(later) as mean_after, count(*) filter (where later < earlier) as lowered,
        count(*) filter (where later > earlier) as raised
    from pairs where earlier >= 0 and later >= 0 group by all
"""

SUSPECT_PASSES = f"""
    select distinct comp_code, work_order_no, equipment_code, element_code, close_date,
        greatest({PRE}) as pre_peak, greatest({POST}) as post_peak,
        concat_ws(',',
            case when {verdict("health2")} = 'ALARM' then 'alarm_verdict' end,
            case when post_peak > 11.2 then 'alarm_reading' end,
            case when post_peak > pre_peak then 'worse_than_before' end,
            case when post_peak is null then 'no_readings' end
        ) as doubts
    from checks where status = 'SNC' and {CHECK_TYPE} = 'V' and doubts <> ''
"""

DAILY_PEAKS = f"""(
    select {CHECKPOINT_KEY}, start_time::date as check_day, max(greatest({PRE})) as peak
    from checks where {CHECK_TYPE} = 'V' and {HAS_CHECKPOINT} and start_time is not null
    group by all having peak > 0
)"""

READING_SPIKES = f"""
    select *, median(peak) over previous as baseline from {DAILY_PEAKS}
    window previous as (partition by {CHECKPOINT_KEY} order by check_day rows between 5 preceding and 1 preceding)
    qualify count(*) over previous = 5 and peak > 2 * baseline
"""

VIBRATION_TRENDS = f"""
    with lines as (
        select {CHECKPOINT_KEY}, count(*) as check_days, covar_pop(peak, x) / var_pop(x) as slope,
            avg(peak) - slope * avg(x) as projected
        from (select *, check_day - {RUN_DAY} as x from {DAILY_PEAKS}) group by {CHECKPOINT_KEY}
    )
    select {CHECKPOINT_KEY}, check_days, if(abs(slope) < 1e-9, 0, slope) as slope_per_day,
        if(abs(projected) < 1e-9, 0, projected) as projected_peak
    from lines where check_days >= 5
"""
