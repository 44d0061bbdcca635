"""DuckDB SQL for the expected streaming counts after the change feed is consumed."""

from mendwatch.functions.rules_sql import IS_NOT_OK, IS_RECHECK, SHOP
from mendwatch.plans.changes_sql import LATEST_VERSIONS

OUTCOMES_PER_SHOP_AND_DAY = f"""
    select comp_code, {SHOP} as shop, done_on::date as done_day,
        count(*) filter (where status = 'SNC') as ok_orders, count(*) filter (where {IS_NOT_OK}) as not_ok_orders
    from {LATEST_VERSIONS} where {IS_RECHECK} and done_on is not null
    group by all
"""
