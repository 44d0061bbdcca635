"""DuckDB SQL for the expected streaming alerts after all input is consumed."""

from mendwatch.functions.rules_sql import IS_ALARM, IS_RECHECK, RUN_AT

ALARM_EPISODES = f"""
    with alarms as (select comp_code, equipment_code, start_time, work_order_no from checks where {IS_ALARM}),
    spaced as (
        select *, start_time > lag(start_time) over machine + interval 168 hours as after_gap
        from alarms window machine as (partition by comp_code, equipment_code order by start_time)
    ),
    numbered as (
        select *, count(*) filter (where after_gap) over machine as episode
        from spaced window machine as (partition by comp_code, equipment_code order by start_time)
    )
    select comp_code, equipment_code, min(start_time) as first_alarm, max(start_time) as last_alarm,
        count(distinct work_order_no) as work_orders
    from numbered group by comp_code, equipment_code, episode
"""

OVERDUE_RECHECKS = f"""
    select comp_code, work_order_no, min(loaded_at) filter (where status = 'PEND') as pending_at,
        pending_at + interval 168 hours as due_at,
        min(loaded_at) filter (where {IS_RECHECK} or status = 'CANC') as settled_at
    from check_changes group by comp_code, work_order_no
    having due_at <= {RUN_AT} and (settled_at is null or settled_at > due_at)
"""
