"""DuckDB SQL for the expected results of the daily job in each refresh mode."""

from mendwatch.functions.rules_sql import IS_RECHECK, RUN_AT, is_effective, owns_shop
from mendwatch.plans.changes_sql import LATEST_VERSIONS
from mendwatch.plans.daily_sql import report_sql

HISTORY = report_sql("checks")
INCREMENT = report_sql("check_changes")

APPENDED_REPORT = f"from {HISTORY} union all from {INCREMENT}"

ROWS_PER_MONTH_AROUND_APPENDS = f"""
    select year(done_on)::int as year, month(done_on)::int as month,
        count(*) filter (where run = 1) as rows_before, count(*) as rows_after
    from (
        select 1 as run, done_on from {HISTORY}
        union all select 2, done_on from {report_sql("(from check_changes where loaded_at < '2023-07-16')")}
        union all select 3, done_on from {report_sql("(from check_changes where loaded_at >= '2023-07-16')")}
    )
    group by all
"""

UPSERTED_REPORT = f"""
    with kept as {HISTORY},
    arriving as (
        select * exclude (change_no) from {report_sql("check_changes", "change_no")}
        qualify row_number() over (
            partition by comp_code, work_order_no, dept_code
            order by change_no desc, equipment_name nulls last, element_name nulls last
        ) = 1
    )
    select kept.* from kept anti join arriving using (comp_code, work_order_no, dept_code)
    union all select arriving.* from arriving join kept using (comp_code, work_order_no, dept_code)
    union all select arriving.* from arriving anti join kept using (comp_code, work_order_no, dept_code)
"""

REPROCESSED_REPORT = f"""
    with arriving as {report_sql(LATEST_VERSIONS)}
    select kept.* from {HISTORY} kept anti join arriving using (comp_code, work_order_no)
    union all from arriving
"""

ACTIONS_AND_ROWS_PER_OUTPUT = f"""
    with sizes as (select (select count(*) from {HISTORY}) as history, (select count(*) from {INCREMENT}) as arriving)
    select 'replaced' as output_name, 'replace' as action, history as rows_before, arriving as rows_after from sizes
    union all select 'appended', 'add_rows', history, history + arriving from sizes
    union all select 'rebuilt', 'replace', history, arriving from sizes
    union all select 'fresh', 'replace', 0, arriving from sizes
"""

ROWS_IN_MANIFEST_FILES = f"select comp_code, report_type, count(*) as row_count from ({APPENDED_REPORT}) group by all"

ROWS_PER_STEP = f"""
    with active as (select distinct * from departments d where {is_effective(RUN_AT)}),
    rechecks as (from checks where {IS_RECHECK}),
    with_department as (select c.* from rechecks c join active d on {owns_shop("c")}),
    with_equipment as (
        select c.* from with_department c
        left join equipment q on q.comp_code = c.comp_code and q.code = c.equipment_code
    ),
    with_element as (
        select c.* from with_equipment c
        left join elements e
            on e.comp_code = c.comp_code and e.equipment_code = c.equipment_code and e.code = c.element_code
    )
    select 'checks_read' as step, count(*) as row_count from checks
    union all select 'departments_read', count(*) from departments
    union all select 'equipment_read', count(*) from equipment
    union all select 'elements_read', count(*) from elements
    union all select 'departments_active', count(*) from active
    union all select 'rechecks', count(*) from rechecks
    union all select 'with_department', count(*) from with_department
    union all select 'with_equipment', count(*) from with_equipment
    union all select 'with_element', count(*) from with_element
    union all select 'written', count(*) from {HISTORY}
"""
