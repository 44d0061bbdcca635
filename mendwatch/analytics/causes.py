"""Analysis of related faults: rework chains of follow-up orders, and machines with co-occurring alarms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import MACHINE_KEY, SHOP, WORK_ORDER_KEY
from mendwatch.functions.codes import is_alarm, shop
from mendwatch.operators.cooccurrence import build_cooccurrence_edges
from mendwatch.operators.graphs import connected_components, trace_roots
from mendwatch.operators.joins import join_lookup
from mendwatch.sources.tables import Tables

ORDER_NUMBER_PATTERN = "WO[0-9]{10}"


def trace_rework_chains(checks: DataFrame) -> DataFrame:
    """Return each follow-up order's parent, root order and depth. Root and depth are null if the chain has a cycle.

    A row references the first order number in its remarks. An order's parent is the smallest number referenced
    by its rows that belongs to another order in the same company.
    """
    referenced_order = F.regexp_extract("remarks", ORDER_NUMBER_PATTERN, 0).alias(
        "parent"
    )
    references = (
        checks.filter(F.col("remarks").contains("WO"))
        .select("comp_code", F.col("work_order_no").alias("node"), referenced_order)
        .filter("parent != '' and parent != node")
    )
    orders = checks.select(
        "comp_code", F.col("work_order_no").alias("parent")
    ).distinct()
    valid_references = join_lookup(
        references, orders, ["comp_code", "parent"], "left_semi"
    )
    parents = valid_references.groupBy("comp_code", "node").agg(
        F.min("parent").alias("parent")
    )
    renames = {
        "node": "work_order_no",
        "parent": "parent_order",
        "root": "root_order",
        "depth": "rework_depth",
    }
    return trace_roots(parents, ["comp_code"]).withColumnsRenamed(renames)


def summarize_rework_hours(checks: DataFrame) -> DataFrame:
    """Return the follow-up count, longest chain, rework hours and own hours of each root order with follow-ups.

    An order's hours are the maximum positive `man_hours` across its rows, so duplicate rows are not double-counted.
    """
    hours = (
        checks.filter(F.col("man_hours") > 0)
        .groupBy(*WORK_ORDER_KEY)
        .agg(F.max("man_hours").alias("own_hours"))
    )
    follow_ups = (
        trace_rework_chains(checks)
        .filter("root_order is not null")
        .join(hours, list(WORK_ORDER_KEY), "left")
    )
    root_orders = follow_ups.groupBy(
        "comp_code", F.col("root_order").alias("work_order_no")
    ).agg(
        F.count("*").alias("follow_ups"),
        F.max("rework_depth").alias("longest_chain"),
        F.zeroifnull(F.sum("own_hours")).alias("rework_hours"),
    )
    return root_orders.join(hours, list(WORK_ORDER_KEY), "left")


def group_co_alarming_machines(checks: DataFrame) -> DataFrame:
    """Group each shop's machines into connected components, linking pairs with at least two simultaneous alarms."""
    alarms = checks.filter(is_alarm()).select(
        "comp_code",
        shop(),
        F.col("equipment_code").alias("member"),
        F.col("start_time").alias("occasion"),
    )
    members = connected_components(
        build_cooccurrence_edges(alarms, SHOP), SHOP
    ).withColumnRenamed("node", "equipment_code")
    component_key = [*SHOP, "component"]
    groups = members.groupBy(*component_key).agg(
        F.min("equipment_code").alias("group_code"), F.count("*").alias("group_size")
    )
    return join_lookup(members, groups, component_key, "inner").select(
        *MACHINE_KEY, "group_code", "group_size"
    )


def rework_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original finding behind every follow-up order."""
    return trace_rework_chains(Tables(spark, data_dir).checks)


def rework_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total rework hours for each fault that was not fixed the first time."""
    return summarize_rework_hours(Tables(spark, data_dir).checks)


def joint_alarm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of machines that alarm together and may share a root cause, such as a foundation or supply."""
    return group_co_alarming_machines(Tables(spark, data_dir).checks)
