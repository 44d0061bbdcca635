"""DuckDB SQL for rework chains and co-alarm groups, using recursive CTEs that traverse one edge per iteration."""

from mendwatch.functions.rules_sql import IS_ALARM, SHOP

REWORK_CHAINS = """
    with recursive citations as (
        select comp_code, work_order_no, regexp_extract(remarks, 'WO[0-9]{10}') as cited from checks
    ),
    parents as (
        select comp_code, work_order_no, min(cited) as parent_order from citations c
        where cited not in ('', work_order_no)
            and exists (from checks k where k.comp_code = c.comp_code and k.work_order_no = c.cited)
        group by all
    ),
    rooted as (
        select distinct comp_code, work_order_no, work_order_no as root_order, 0::bigint as rework_depth
        from checks anti join parents using (comp_code, work_order_no)
        union all
        select p.comp_code, p.work_order_no, root_order, rework_depth + 1
        from rooted r join parents p on p.comp_code = r.comp_code and p.parent_order = r.work_order_no
    )
    from parents left join rooted using (comp_code, work_order_no)
"""

REWORK_PER_ORIGINAL = f"""
    with hours as (
        select comp_code, work_order_no, max(man_hours) as own_hours from checks where man_hours > 0 group by all
    ),
    originals as (
        select comp_code, root_order as work_order_no, count(*) as follow_ups, max(rework_depth) as longest_chain,
            coalesce(sum(own_hours), 0) as rework_hours
        from ({REWORK_CHAINS}) left join hours using (comp_code, work_order_no)
        where root_order is not null group by comp_code, root_order
    )
    from originals left join hours using (comp_code, work_order_no)
"""

CO_ALARM_GROUPS = f"""
    with recursive alarms as (
        select distinct comp_code, {SHOP} as shop, equipment_code, start_time from checks where {IS_ALARM}
    ),
    links as (
        select comp_code, a.equipment_code, b.equipment_code as other
        from alarms a join alarms b using (comp_code, shop, start_time)
        where a.equipment_code <> b.equipment_code group by all having count(*) >= 2
    ),
    reach as (
        from links
        union
        select r.comp_code, r.equipment_code, l.other
        from reach r join links l on l.comp_code = r.comp_code and l.equipment_code = r.other
    )
    select comp_code, equipment_code, min(other) as group_code, count(*) as group_size from reach group by all
"""
