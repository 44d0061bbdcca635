"""DuckDB SQL for the recheck outcome analyses."""

from mendwatch.functions.rules_sql import (
    CHECK_TYPE,
    DISTINCT_RECHECKS,
    IS_NOT_OK,
    IS_RECHECK,
    RUN_AT,
    SHOP,
    is_effective,
    owns_shop,
    normalize_text,
    verdict,
)
from mendwatch.plans.on_demand_sql import UNAMBIGUOUS_NAME

OUTCOME_ROLLUP = f"""
    with pairs as (
        select c.comp_code, dept_code, d.code as shop, status, (c.comp_code, work_order_no) as work_order
        from checks c join departments d on {owns_shop("c")} where {IS_RECHECK} and {is_effective(RUN_AT)}
    )
    select case grouping(comp_code, dept_code, shop)
            when 0 then 'shop' when 1 then 'department' when 3 then 'company' else 'total' end as grain,
        comp_code, dept_code, shop, count(distinct work_order) as work_orders,
        count(distinct work_order) filter (where status = 'SNC') as ok_orders,
        count(distinct work_order) filter (where {IS_NOT_OK}) as not_ok_orders,
        ok_orders / work_orders as ok_share
    from pairs group by rollup (comp_code, dept_code, shop) having work_orders > 0
"""

OUTCOME_TREND = f"""
    with days as (
        select comp_code, {SHOP} as shop, done_on::date as done_day, count(*) as rechecks,
            count(*) filter (where {IS_NOT_OK}) as not_ok
        from {DISTINCT_RECHECKS} group by all
    )
    select today.*, sum(recent.rechecks)::bigint as rechecks_30d,
        sum(recent.not_ok) / sum(recent.rechecks) as not_ok_share_30d
    from days today
    join days recent on recent.comp_code = today.comp_code and recent.shop = today.shop
        and today.done_day - recent.done_day between 0 and 29
    group by all
"""

HEALTH_TRANSITIONS = f"""
    select *, rechecks / sum(rechecks) over (partition by comp_code, check_type, health_before) as share_of_before
    from (
        select comp_code, {CHECK_TYPE} as check_type, {verdict("health1")} as health_before,
            {verdict("health2")} as health_after, count(*) as rechecks
        from {DISTINCT_RECHECKS} group by all
    )
"""

WORST_MACHINES = f"""
    with machines as (
        select comp_code, {SHOP} as shop, equipment_code, count(distinct work_order_no) as not_ok_orders
        from checks where {IS_NOT_OK} and equipment_code is not null group by all
    )
    select comp_code, shop,
        row_number() over (partition by comp_code, shop order by not_ok_orders desc, equipment_code)::int as place,
        equipment_code,
        (select {UNAMBIGUOUS_NAME} from equipment q where q.comp_code = m.comp_code and code = equipment_code) equipment_name,
        not_ok_orders
    from machines m qualify place <= 5
"""

COUNTERMEASURE_SUCCESS = f"""
    select {normalize_text("countermeasure")} as remedy, {CHECK_TYPE} as check_type, count(*) as rechecks,
        count(*) filter (where status = 'SNC') / count(*) as ok_share,
        avg(man_hours) filter (where man_hours > 0) as mean_hours
    from {DISTINCT_RECHECKS} where remedy <> '' group by all
"""
