"""DuckDB SQL equivalents of the master data audits."""

from mendwatch.functions.rules_sql import (
    HAS_CHECKPOINT,
    CHECKPOINT_KEY,
    IS_RECHECK,
    RUN_AT,
    RUN_DAY,
    SHOP,
    is_effective,
    owns_shop,
    to_single_line,
)

PERIOD_VALIDITY = f"""
    select distinct comp_code, code, dept_code, start_date, close_date,
        {is_effective(RUN_DAY)} is true as valid_by_day, {is_effective(RUN_AT)} is true as valid_by_instant,
        (select count(*) from checks c where {IS_RECHECK} and {owns_shop("c")}) as rechecks
    from departments d
"""

UNREPORTED_RECHECKS = f"""
    select distinct comp_code, work_order_no, equipment_code, {SHOP} as shop,
        case when equipment_code is null then 'no_equipment'
            when exists (from departments d where {owns_shop("c")}) then 'not_in_force'
            else 'unknown_shop' end as cause,
        (select max(d.close_date) from departments d where {owns_shop("c")}) as last_close_date
    from checks c
    where {IS_RECHECK} and not exists (from departments d where {owns_shop("c")} and {is_effective(RUN_AT)})
"""


def _build_owner_as_of_sql(day_expr: str) -> str:
    return f"""(
        select dept_code from departments d where {owns_shop("c")} and {is_effective(day_expr)} and dept_code is not null
        order by start_date desc, dept_code limit 1
    )"""


HISTORICAL_AND_CURRENT_OWNERS = f"""
    select *, {_build_owner_as_of_sql("c.done_on::date")} as dept_then, {_build_owner_as_of_sql(RUN_DAY)} as dept_now
    from (select distinct comp_code, work_order_no, equipment_code, done_on from checks where {IS_RECHECK}) c
"""

OWNERSHIP_CONFLICTS = f"""
    with periods as (from departments where dept_code is not null and start_date is not null),
    turns as (
        select comp_code, code, start_date as first_day from periods
        union select comp_code, code, close_date + 1 from periods where close_date is not null
        union select comp_code, code, null from departments
        union select comp_code, {SHOP}, null from checks where {IS_RECHECK} and equipment_code is not null
    ),
    spans as (
        select comp_code, code as shop, first_day,
            least(lead(first_day) over in_time - 1, {RUN_DAY}) as last_day,
            (select count(distinct dept_code) from periods d
                where d.comp_code = t.comp_code and d.code = t.code and {is_effective("t.first_day")}) as owners
        from turns t window in_time as (partition by comp_code, code order by first_day nulls first)
    )
    select *,
        (select count(*) from checks c
            where {IS_RECHECK} and c.comp_code = s.comp_code and {SHOP} = s.shop
                and done_on::date between coalesce(first_day, done_on::date) and last_day) as rechecks
    from spans s where owners <> 1 and (first_day is null or first_day <= {RUN_DAY})
"""

MACHINE_CODE_SUGGESTIONS = f"""
    select c.comp_code, equipment_code,
        first(code order by code <> upper(trim(code, ' ')), code) as suggested_code, rechecks
    from (select comp_code, equipment_code, count(*) as rechecks from checks where {IS_RECHECK} group by all) c
    join equipment q on q.comp_code = c.comp_code and upper(trim(code, ' ')) = upper(trim(equipment_code, ' '))
    group by all having not bool_or(code = equipment_code)
"""

DESCRIPTION_GAPS = f"""
    with machines as (
        select comp_code, equipment_code, count(*) as rechecks
        from checks where {IS_RECHECK} and equipment_code is not null group by all
    ),
    checkpoints as (
        select {CHECKPOINT_KEY}, count(*) as rechecks from checks where {IS_RECHECK} and {HAS_CHECKPOINT} group by all
    )
    select 'equipment' as lookup_table, m.comp_code, equipment_code, null::varchar as element_code,
        count(code) as matching_rows, count(distinct {to_single_line("descr")}) as distinct_texts, rechecks
    from machines m left join equipment q on q.comp_code = m.comp_code and code = equipment_code
    group by all having matching_rows <> 1
    union all
    select 'elements', c.comp_code, c.equipment_code, element_code,
        count(code) as matching_rows, count(distinct {to_single_line("descr")}), rechecks
    from checkpoints c
    left join elements e on e.comp_code = c.comp_code and e.equipment_code = c.equipment_code and code = element_code
    group by all having matching_rows <> 1
"""

UNCHECKED_CHECKPOINTS = f"""
    select e.comp_code, e.equipment_code, e.code as element_code, max(c.start_time) as last_checked
    from elements e
    left join checks c on c.comp_code = e.comp_code and c.equipment_code = e.equipment_code
        and c.element_code = e.code and c.start_time <= {RUN_AT}
    where exists (from departments d where {owns_shop("e")} and {is_effective(RUN_AT)})
    group by all having last_checked is null or last_checked < timestamp '2022-08-01 10:00:00'
"""
