"""Per-epoch checkpoints of the full training state, used to resume an interrupted run."""

from __future__ import annotations

import io
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hoopcast.models.fitting.replicas import Teams, TrainingState
from hoopcast.models.fitting.task import TEAM_SCHEMA
from hoopcast.models.schedule import Epoch
from hoopcast.sources import files, versions


class Snapshot(NamedTuple):
    last: TrainingState
    best: TrainingState
    history: tuple[Epoch, ...]


@dataclass(frozen=True)
class SnapshotStore:
    """Stores one snapshot version per epoch.

    `run` holds the settings and input hashes, which prevent a different run from resuming from this location.
    """

    spark: SparkSession
    location: str
    run: dict[str, Any]

    def save(self, snapshot: Snapshot) -> None:
        progress = {
            "run": self.run,
            "history": [epoch._asdict() for epoch in snapshot.history],
        }
        with versions.replacing(self.spark, self.location) as path:
            self._write_state(snapshot.last, f"{path}/last")
            self._write_state(snapshot.best, f"{path}/best")
            files.write_json(self.spark, f"{path}/progress.json", progress)

    def latest(self, loader: Callable[[DataFrame], Teams]) -> Snapshot | None:
        """Return the latest fully written snapshot, if any. `loader` collects or materializes its team states."""
        path = versions.find_current_version(self.spark, self.location)
        if path is None:
            return None
        progress = files.read_json(self.spark, f"{path}/progress.json")
        mismatched_keys = [
            name
            for name, value in self.run.items()
            if progress["run"].get(name) != value
        ]
        if mismatched_keys:
            raise ValueError(
                f"{self.location} holds a run that differs in {', '.join(mismatched_keys)}"
            )
        history = tuple(Epoch(**epoch) for epoch in progress["history"])
        return Snapshot(
            self._read_state(f"{path}/last", loader),
            self._read_state(f"{path}/best", loader),
            history,
        )

    def _write_state(self, state: TrainingState, prefix: str) -> None:
        arrays_buffer = io.BytesIO()
        teams_buffer = io.BytesIO()
        np.savez(arrays_buffer, head=state.head, n_steps=state.n_steps)
        files.write_bytes(self.spark, f"{prefix}.npz", arrays_buffer.getvalue())
        if isinstance(state.teams, DataFrame):
            state.teams.write.parquet(f"{prefix}_teams")
        else:
            pq.write_table(state.teams, teams_buffer)
            files.write_bytes(
                self.spark, f"{prefix}_teams/all.parquet", teams_buffer.getvalue()
            )

    def _read_state(
        self, prefix: str, loader: Callable[[DataFrame], Teams]
    ) -> TrainingState:
        arrays = np.load(io.BytesIO(files.read_bytes(self.spark, f"{prefix}.npz")))
        teams = self.spark.read.schema(TEAM_SCHEMA).parquet(f"{prefix}_teams")
        return TrainingState(arrays["head"], loader(teams), int(arrays["n_steps"]))
