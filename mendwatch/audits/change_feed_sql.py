"""DuckDB SQL equivalents of the change feed audits."""

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.plans.changes_sql import LATEST_VERSIONS
from mendwatch.sources.schemas import CHECKS

STATUS_PERIODS = """
    with islands as (
        select *, row_number() over (partition by comp_code, work_order_no order by change_no)
            - row_number() over (partition by comp_code, work_order_no, status order by change_no) as island
        from (select distinct * from check_changes)
    ),
    periods as (
        select comp_code, work_order_no, status, min(change_no) as from_change, count(*) as versions,
            min(loaded_at) as first_loaded_at
        from islands group by comp_code, work_order_no, status, island
    )
    select comp_code, work_order_no, row_number() over in_order as period_no, status, from_change,
        lead(from_change) over in_order as until_change, versions, first_loaded_at
    from periods window in_order as (partition by comp_code, work_order_no order by from_change)
"""

LATENESS_PER_LOAD_DAY = """
    with judged as (
        select comp_code, change_no, loaded_at::date as load_day, loaded_at::date - done_on::date as age,
            exists (
                from check_changes newer
                where newer.comp_code = c.comp_code and newer.work_order_no = c.work_order_no
                    and newer.change_no > c.change_no and newer.loaded_at < c.loaded_at
            ) as was_overtaken
        from check_changes c
    )
    select comp_code, load_day, count(*) as delivered_rows, count(distinct change_no) as change_count,
        count(distinct change_no) filter (where was_overtaken) as overtaken,
        count(distinct change_no) filter (where age > 7) as backdated, max(age) as max_age_days
    from judged group by all
"""


def _build_column_changes_sql(column_name: str) -> str:
    return f"""
        select '{column_name}' as column_name, count(*) as changed_orders,
            count(*) filter (where matches = 0 and known = 0) as filled,
            count(*) filter (where matches = 0 and known > 0) as corrected
        from (
            select count(*) filter (where c.{column_name} is not distinct from n.{column_name}) as matches, count(c.{column_name}) as known
            from checks c join newest n using (comp_code, work_order_no) group by comp_code, work_order_no
        )
        having count(*) > 0
    """


CHANGES_PER_COLUMN = f"""
    with newest as {LATEST_VERSIONS}
    {" union all ".join(_build_column_changes_sql(name) for name in CHECKS.names if name not in WORK_ORDER_KEY)}
"""
