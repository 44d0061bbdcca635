"""Key columns for plant entities, and the reading columns of a work order."""

WORK_ORDER_KEY = ("comp_code", "work_order_no")
SHOP = ("comp_code", "shop")
MACHINE_KEY = ("comp_code", "equipment_code")
CHECKPOINT_KEY = ("comp_code", "equipment_code", "element_code")

# Six measuring positions (motor, driven equipment, joints 3 to 6), before the repair and at the recheck.
PRE_READINGS = ("c1f1", "c1f2", "c1f3", "c1f4", "c1f5", "c1f6")
POST_READINGS = ("c2f1", "c2f2", "c2f3", "c2f4", "c2f5", "c2f6")

# Work order columns shared by both reports, in output order.
DETAIL_COLUMNS = (
    "work_order_no",
    "shop",
    "equipment_code",
    "equipment_name",
    "element_code",
    "element_name",
    *PRE_READINGS,
    "health1",
    "start_time",
    *POST_READINGS,
    "health2",
    "close_date",
    "work_done",
    "end_time",
    "man_hours",
    "remarks",
)
