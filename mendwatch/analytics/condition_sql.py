"""DuckDB SQL for current checkpoint condition and health forecasts."""

from mendwatch.functions.rules_sql import (
    HAS_CHECKPOINT,
    CHECKPOINT_KEY,
    IS_RECHECK,
    SHOP,
    verdict,
)

LATEST_CONDITIONS = f"""
    select {CHECKPOINT_KEY}, work_order_no, close_date, status, health2 as present_status,
        count(distinct work_order_no) over (partition by {CHECKPOINT_KEY}) as work_orders
    from checks where {IS_RECHECK} and {HAS_CHECKPOINT} and close_date is not null
    qualify row_number() over (
        partition by {CHECKPOINT_KEY} order by close_date desc, work_order_no desc, status, health2 nulls last
    ) = 1
"""

HEALTH_FORECAST = f"""
    with recursive days as (
        select {CHECKPOINT_KEY}, start_time::date as check_day, min({verdict("health1")}) as health
        from checks where {HAS_CHECKPOINT} and start_time is not null and {verdict("health1")} <> 'OTHER' group by all
    ),
    moves as (
        select comp_code, {SHOP} as shop, health, lead(health) over (partition by {CHECKPOINT_KEY} order by check_day) later
        from days
    ),
    states as (select distinct comp_code, shop, unnest(['NORMAL', 'ALERT', 'ALARM']) as health from moves),
    chances as (
        select a.comp_code, a.shop, a.health, b.health as target,
            coalesce(avg((later = b.health)::int), (a.health = b.health)::int) as chance
        from states a
        left join moves using (comp_code, shop, health)
        join states b on b.comp_code = a.comp_code and b.shop = a.shop
        group by a.comp_code, a.shop, a.health, b.health
    ),
    outlook as (
        select s.comp_code, s.shop, 0 as step, s.health, avg((m.health = s.health)::int) as expected_share
        from states s join moves m using (comp_code, shop) where later is null group by all
        union all
        select comp_code, shop, step + 1, target, sum(expected_share * chance)
        from outlook join chances using (comp_code, shop, health) where step < 12 group by all
    )
    from outlook
"""
