"""Run journal for resuming multi-stage jobs."""

from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from loadbay.sinks.folders import Folder

FINISHED, FAILED = "finished", "failed"


class RunJournal:
    """A log of every stage attempt in a single run, stored in the run's folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._records = Folder(spark, f"{path}/journal")
        self.attempts: list[dict[str, Any]] = [
            self._records.read_record(name) for name in self._records.names()
        ]

    @classmethod
    def resume_or_begin(
        cls, spark: SparkSession, runs_dir: str, last_stage: str
    ) -> "RunJournal":
        """Resume the latest run if it has not finished ``last_stage``, or start a new one."""
        run_ids = [int(name) for name in Folder(spark, runs_dir).names()]
        latest_run = cls(spark, f"{runs_dir}/{max(run_ids, default=1):06d}")
        if latest_run.has_finished(last_stage):
            return cls(spark, f"{runs_dir}/{max(run_ids) + 1:06d}")
        return latest_run

    def has_finished(self, stage: str) -> bool:
        """Return whether the stage has a successful attempt."""
        return any(
            (a["stage"], a["outcome"]) == (stage, FINISHED) for a in self.attempts
        )

    def run_once(self, stage: str, run_stage: Callable[[], dict[str, int]]) -> None:
        """Run the stage unless it has already succeeded, and record its row counts or error."""
        if self.has_finished(stage):
            return
        try:
            row_counts = run_stage()
        except Exception as error:
            self._record(stage=stage, outcome=FAILED, error=str(error))
            raise
        self._record(stage=stage, outcome=FINISHED, row_counts=row_counts)

    def _record(self, **attempt: Any) -> None:
        attempt["ended_at"] = datetime.now(timezone.utc).isoformat()
        self._records.publish_record(f"{len(self.attempts) + 1:06d}.json", attempt)
        self.attempts.append(attempt)
