"""The recheck listings in DuckDB SQL."""

from mendwatch.functions.rules_sql import CHECK_TYPE, IS_RECHECK, SHOP, to_single_line

NUMBERED_RECHECKS = f"""
    select row_number() over (
            order by done_on nulls first, comp_code, work_order_no, equipment_code nulls first,
                element_code nulls first, status
        ) as sno,
        done_on, comp_code, work_order_no, equipment_code, element_code, status
    from checks where {IS_RECHECK}
"""

CHECK_DETAILS = f"""
    select comp_code, work_order_no, {SHOP} as shop, equipment_code, element_code, status, {CHECK_TYPE} as check_type,
        case check_type
            when 'V' then 'VIBRATION ANALYSIS' when 'O' then 'OIL ANALYSIS' when 'T' then 'THERMOGRAPHY' else ' '
        end as check_type_label,
        {to_single_line("analysis")} as analysis, {to_single_line("countermeasure")} as countermeasure,
        health2 as present_status
    from checks where {IS_RECHECK}
"""
