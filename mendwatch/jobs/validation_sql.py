"""DuckDB SQL equivalent of the quarantine query."""

from mendwatch.functions.rules_sql import IS_RECHECK, POST, PRE

QUARANTINED_CHECKS = f"""
    with variants as (select comp_code, work_order_no, count(*) as n from (select distinct * from checks) group by all)
    select comp_code, work_order_no, equipment_code, element_code, status, done_on,
        concat_ws(',',
            case when coalesce(length(equipment_code), 0) < 3 then 'bad_equipment' end,
            case when status is null
                or (not {IS_RECHECK} and upper(trim(status, ' ')) in ('SNC', 'DATC', 'DAMC', 'SNAC'))
                then 'bad_status' end,
            case when {IS_RECHECK} and done_on is null then 'no_done_date' end,
            case when end_time < start_time or close_date < greatest(start_time, end_time) then 'time_order' end,
            case when list_min([man_hours, {PRE}, {POST}]) < 0 then 'negative_value' end,
            case when n > 1 then 'conflict' end
        ) as reasons
    from checks join variants using (comp_code, work_order_no)
    where reasons <> ''
"""
