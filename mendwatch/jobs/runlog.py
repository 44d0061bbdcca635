"""Structured run logging: phase durations, row counts and step failures."""

import json
import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mendwatch.storage import Location

logger = logging.getLogger(__name__)

LOG_SCHEMA = "run_id string, entry_no int, step string, seconds double, row_count bigint, error string"


class StepFailed(RuntimeError):
    """Raised when a run fails. `step` names the failed step, and the original exception is chained."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step


# Failure callback, invoked after the run log is written. Use it for paging or email alerts.
Notifier = Callable[[BaseException], None]


class RunLog:
    """Context manager that writes its log entries to one JSON Lines file on exit, even after an error.

    The file is written without a Spark job, so logging still works when the cluster itself is failing.
    """

    def __init__(
        self, spark: SparkSession, folder: str, notify: Notifier | None = None
    ):
        self.run_id = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid4().hex[:12]}"
        )
        self._file = Location(spark, folder) / f"{self.run_id}.json"
        self._notify = notify
        self._entries: list[dict] = []

    def __enter__(self) -> "RunLog":
        return self

    def __exit__(self, _exc_type, error, _traceback) -> None:
        try:
            self._file.write_text(
                "".join(f"{json.dumps(entry)}\n" for entry in self._entries)
            )
        finally:
            if error and self._notify:
                self._notify(error)

    @contextmanager
    def phase(self, step: str) -> Iterator[None]:
        """Time a block. Exceptions are logged and re-raised as StepFailed."""
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            self._add(
                step,
                seconds=time.monotonic() - start_time,
                error=f"{type(error).__name__}: {error}",
            )
            raise StepFailed(step, error) from error
        self._add(step, seconds=time.monotonic() - start_time)

    def record_counts(self, counts: Mapping[str, int]) -> None:
        for step, row_count in counts.items():
            self._add(step, row_count=row_count)

    def _add(self, step: str, **fields) -> None:
        logger.log(
            logging.ERROR if "error" in fields else logging.INFO, "%s: %s", step, fields
        )
        self._entries.append(
            {
                "run_id": self.run_id,
                "entry_no": len(self._entries) + 1,
                "step": step,
                **fields,
            }
        )


def read_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries of all run logs in `folder`."""
    return spark.read.schema(LOG_SCHEMA).json(folder)
