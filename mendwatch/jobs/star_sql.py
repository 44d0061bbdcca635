"""DuckDB SQL for the expected checkpoints after each star schema load. Surrogate keys are arbitrary and omitted."""

from mendwatch.functions.rules_sql import (
    CHECKPOINT_KEY,
    IS_NOT_OK,
    IS_RECHECK,
    to_single_line,
)
from mendwatch.plans.changes_sql import CURRENT_CHECKS

MEMBERS_AND_FACTS_PER_LOAD = f"""
    with facts as (
        select distinct 1 as loaded_in, * from checks
        union all by name select 2 as loaded_in, * from {CURRENT_CHECKS}
    ),
    members as (
        select load_no, {CHECKPOINT_KEY}, count(*) filter (where loaded_in = load_no) as rechecks,
            count(*) filter (where loaded_in = load_no and {IS_NOT_OK}) as not_ok
        from facts join (values (1), (2)) loads(load_no) on loaded_in <= load_no
        where {IS_RECHECK} group by all
    )
    select load_no, {CHECKPOINT_KEY},
        (select max({to_single_line("descr")}) from equipment q
            where q.comp_code = m.comp_code and code = m.equipment_code having count(*) = 1) as equipment_name,
        (select max({to_single_line("descr")}) from elements e
            where e.comp_code = m.comp_code and e.equipment_code = m.equipment_code and code = m.element_code
            having count(*) = 1) as element_name,
        rechecks, not_ok
    from members m
"""
