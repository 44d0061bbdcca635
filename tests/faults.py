"""Fault injection helpers that fail a job at a chosen point or simulate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mendwatch.storage import Location


@contextmanager
def stop_before_publishing(folder_name: str) -> Iterator[pytest.ExceptionInfo]:
    """Make any publish under a folder named `folder_name` fail, and assert that the block raises that error."""
    original_publish = Location.publish

    def failing_publish(location: Location, *args):
        if folder_name in location.path.split("/"):
            raise OSError("stopped by the test")
        return original_publish(location, *args)

    with patch.object(Location, "publish", failing_publish), pytest.raises(
        Exception, match="stopped by the test"
    ) as exc_info:
        yield exc_info


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of every task after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, as far as this test is concerned")

    return df.mapInArrow(yield_then_fail, df.schema)


def evict_cached_blocks(spark) -> None:
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def drop_shuffle_output(spark) -> int:
    """Unregister the first map output of every shuffle and return the number of outputs dropped."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_ids = [
        int(shuffle_id)
        for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
    ]
    outputs_before = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
    for shuffle_id in filter(tracker.getNumAvailableOutputs, shuffle_ids):
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().shuffleServerId()
        )
    return outputs_before - sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
