"""Log a deployment's task runs in the schema that the `plans.monitoring` reports read."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql.functions import lit

from sunward.functions.time import timestamp
from sunward.plans.monitoring import FAILED, SUCCEEDED
from sunward.sources.tables import AppendTable


@dataclass(frozen=True)
class RunLog:
    table: AppendTable
    deployment_id: int
    environment: str

    def run(
        self,
        task_name: str,
        label: str,
        task_fn: Callable[[], object],
        predecessor: int | None = None,
    ) -> int:
        """Run a task unless it already succeeded under this label, and return the successful run's `run_id`.

        Every attempt is logged when it ends. Exceptions are logged with their message and re-raised.
        """
        success_label = f"{label}-{task_name}"
        if self.table.holds(success_label):
            return self.table.read_load(success_label).first()["run_id"]
        started = datetime.now(UTC)
        try:
            task_fn()
        except Exception as exc:
            self._append(
                task_name, started, predecessor, error=f"{type(exc).__name__}: {exc}"
            )
            raise
        return self._append(task_name, started, predecessor, label=success_label)

    def _append(
        self,
        task_name: str,
        started: datetime,
        predecessor: int | None,
        error: str | None = None,
        label: str | None = None,
    ) -> int:
        run_id = self.table.newest_load() + 1
        values = {
            "run_id": run_id,
            "deployment_id": self.deployment_id,
            "environment": self.environment,
            "name": task_name,
            "state": FAILED if error else SUCCEEDED,
            "scheduled_time": timestamp(started),
            "started_time": timestamp(started),
            "completed_time": timestamp(datetime.now(UTC)),
            "predecessor_run_id": predecessor,
            "error_message": error,
        }
        columns = [
            lit(values[field.name]).cast(field.dataType).alias(field.name)
            for field in self.table.schema
        ]
        self.table.append(
            self.table.spark.range(1, numPartitions=1).select(*columns), label
        )
        return run_id
