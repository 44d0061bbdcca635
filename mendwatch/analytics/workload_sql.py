"""DuckDB SQL equivalents of the workload analytics."""

from mendwatch.functions.rules_sql import (
    DISTINCT_RECHECKS,
    IS_NOT_OK,
    IS_RECHECK,
    RUN_AT,
    RUN_DAY,
    SHOP,
    is_effective,
    owns_shop,
)
from mendwatch.plans.changes_sql import CURRENT_CHECKS

HOURS_PER_DEPARTMENT = f"""
    with owners as (
        select *, count(*) over (partition by comp_code, code) as n
        from (
            select distinct comp_code, code, dept_code from departments d
            where dept_code is not null and {is_effective(RUN_AT)}
        )
    ),
    shares as (
        select c.comp_code, dept_code, done_on, status, man_hours / coalesce(n, 1) as hours
        from {DISTINCT_RECHECKS} c left join owners d on {owns_shop("c")} where man_hours > 0
    )
    select comp_code, dept_code, date_trunc('month', done_on)::date as done_month, sum(hours) as man_hours,
        coalesce(sum(hours) filter (where {IS_NOT_OK}), 0) as not_ok_hours
    from shares group by all
"""

WAIT_PERCENTILES = f"""
    with waits as (
        select comp_code, grp, unnest(['to_repair', 'to_recheck']) as leg,
            unnest([date_sub('second', start_time, end_time), date_sub('second', end_time, close_date)]) as wait
        from {DISTINCT_RECHECKS} where start_time <= end_time and end_time <= close_date
    )
    select comp_code, grp, leg, n as rechecks, sorted[ceil(0.5 * n)::bigint] as median_seconds,
        sorted[ceil(0.9 * n)::bigint] as p90_seconds, sorted[n] as max_seconds
    from (select comp_code, grp, leg, count(*) as n, list(wait order by wait) as sorted from waits group by all)
"""

DAILY_BACKLOG = f"""
    with work_orders as (
        select comp_code, {SHOP} as shop, min(start_time)::date as opened, max(close_date)::date as closed
        from checks where equipment_code is not null
        group by comp_code, shop, work_order_no having bool_or(status = 'CANC') is not true
    ),
    calendar as (
        select unnest(generate_series(date '2020-01-01', date '2023-06-30', interval 1 day))::date as backlog_day
    )
    select comp_code, shop, backlog_day, count(*) as open_orders
    from work_orders join calendar on opened <= backlog_day and backlog_day < coalesce(closed, date '2023-07-01')
    group by all
"""

WAITING_ORDERS_BY_AGE = f"""
    with waiting as (
        select comp_code, {SHOP} as shop, if(bool_or(status = 'PEND'), 'recheck', 'repair') as waiting_for,
            {RUN_DAY} - min(start_time)::date as age
        from {CURRENT_CHECKS}
        where equipment_code is not null and (status in ('OPEN', 'PEND', 'CANC') or {IS_RECHECK})
        group by comp_code, shop, work_order_no having bool_and(status in ('OPEN', 'PEND'))
    )
    select comp_code, shop, waiting_for, count(*) as open_orders, count(*) filter (where age > 7) as over_7_days,
        count(*) filter (where age > 30) as over_30_days, count(*) filter (where age > 90) as over_90_days,
        max(age) as oldest_days
    from waiting group by all
"""
