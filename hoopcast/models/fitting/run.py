"""Replica setup and the model training loop."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from hoopcast.models.fitting.broadcast import BroadcastReplicas
from hoopcast.models.fitting.dealing import DatasetStats, shard_examples
from hoopcast.models.fitting.joined import JoinedReplicas
from hoopcast.models.fitting.replicas import Replicas, TrainingState
from hoopcast.models.fitting.snapshots import Snapshot, SnapshotStore
from hoopcast.models.fitting.task import SolverConfig
from hoopcast.models.model import (
    Head,
    ModelMetadata,
    TrainingRecord,
    WinProbabilityModel,
)
from hoopcast.models.network import Network
from hoopcast.models.schedule import (
    Epoch,
    Schedule,
    best_epoch,
    is_new_best,
    last_epoch_no,
)
from hoopcast.session import cached, materialize, release, run_concurrently

logger = logging.getLogger(__name__)


@contextmanager
def replicate(
    examples: DataFrame, max_fetched_teams: int, n_replicas: int = 0
) -> Iterator[Replicas]:
    """Shard rows of `team1`, `team2`, `score_diff`, `outcome` and `validates` across replicas.

    If `n_replicas` is 0, it is derived from the dataset size. Embeddings are broadcast if there are at most
    `max_fetched_teams` teams.
    """
    example_counts = materialize(
        examples.groupBy(*examples.columns).agg(count("*").alias("n"))
    )
    unpivoted = example_counts.selectExpr(
        "validates", "stack(2, team1, team2) AS team_id"
    )
    teams = unpivoted.groupBy("team_id").agg(expr("any(NOT validates) AS trains"))
    try:
        stats, n_teams = run_concurrently(
            examples.sparkSession, lambda: DatasetStats.of(example_counts), teams.count
        )
        dataset = shard_examples(example_counts, stats, n_replicas)
        use_broadcast = n_teams <= max_fetched_teams
        replicas = (
            BroadcastReplicas(dataset, teams)
            if use_broadcast
            else JoinedReplicas(dataset, teams, n_teams)
        )
        with cached(replicas.shares):
            yield replicas
    finally:
        release(example_counts)


class TrainingRun:
    """Trains one model on already sharded examples. `settings` maps the estimator's param names to their values."""

    def __init__(
        self,
        replicas: Replicas,
        model_type: str,
        settings: dict[str, Any],
        initial_model: WinProbabilityModel | None,
    ) -> None:
        self.model_type = model_type
        self.initial_model = initial_model
        self.settings = settings
        self.replicas = replicas
        self.schedule = Schedule(
            max_epochs=settings["maxIter"],
            start_rate=settings["stepSize"],
            min_rate=settings["minStepSize"],
            plateau_epochs=settings["plateauEpochs"],
            patience=settings["patience"],
        )
        self.solver = SolverConfig(
            network=Network(
                settings["embeddingDim"], settings["hiddenUnits"], settings["dropout"]
            ),
            batch_size=settings["batchSize"] or replicas.dealt.suitable_batch_size,
            weight_decay=settings["weightDecay"],
            max_gradient_norm=settings["maxGradientNorm"],
            seed=settings["seed"] % 2**64,
        )

    def fit(self) -> WinProbabilityModel:
        store = self._snapshot_store()
        initial = latest = (
            store and store.latest(self.replicas.hold)
        ) or self._first_snapshot()
        for latest in self._epochs(initial):
            logger.info("%s: %s", self.model_type, latest.history[-1])
            if store:
                store.save(latest)
        final_state = latest.best if self.settings["restoreBest"] else latest.last
        _release_unused_states([latest.last, latest.best], [final_state])
        return self._model(
            final_state, latest.history, resumed_after=last_epoch_no(initial.history)
        )

    def _epochs(self, snapshot: Snapshot) -> Iterator[Snapshot]:
        """Train until the schedule stops, yielding a snapshot after each epoch.

        Validation runs in the same pass as the next epoch's training whenever its result cannot affect that epoch.
        """
        state, best, history = snapshot
        result = None
        while (rate := self.schedule.next_rate(history)) is not None:
            epoch_no = last_epoch_no(history) + 1
            result = result or self.replicas.sweep(self.solver, state, epoch_no, rate)
            prev_states, state = [state, best], result.state
            next_result = self.replicas.sweep(
                self.solver,
                state,
                epoch_no + 1,
                self.schedule.certain_rate_after_next(history),
            )

            is_best = is_new_best(history, next_result.val_loss)
            history = (
                *history,
                Epoch(
                    epoch_no,
                    result.n_examples,
                    result.train_loss,
                    next_result.val_loss,
                    rate,
                    is_best,
                ),
            )
            best = state if is_best else best
            result = next_result if next_result.state else None
            _release_unused_states(prev_states, [state, best])
            yield Snapshot(state, best, history)

    def _first_snapshot(self) -> Snapshot:
        network = self.solver.network
        model = self.initial_model
        if model is None:
            state = self.replicas.start(
                self.solver, network.initial_head(self.solver.seed), None
            )
            return Snapshot(state, state, ())
        state = self.replicas.start(
            self.solver, network.flatten_head(model.head._asdict()), model.embeddings
        )
        has_validation = self.replicas.dealt.sizes.val_rows > 0
        initial_loss = (
            self.replicas.sweep(self.solver, state, 0, None).val_loss
            if has_validation
            else None
        )
        return Snapshot(
            state, state, (Epoch(0, 0, None, initial_loss, None, is_best=True),)
        )

    def _snapshot_store(self) -> SnapshotStore | None:
        if "stateDir" not in self.settings:
            return None
        mutable_params = ("maxIter", "stateDir", "restoreBest")
        signature = {
            name: value
            for name, value in self.settings.items()
            if name not in mutable_params
        }
        signature |= {
            "data": list(self.replicas.dealt.sizes),
            "start": self.initial_model and _model_fingerprint(self.initial_model),
        }
        return SnapshotStore(self.replicas.spark, self.settings["stateDir"], signature)

    def _model(
        self, state: TrainingState, history: Sequence[Epoch], resumed_after: int
    ) -> WinProbabilityModel:
        embeddings = self.replicas.embeddings(self.solver, state)
        if self.initial_model is not None:
            embeddings = embeddings.unionByName(
                self.initial_model.embeddings.join(embeddings, "team_id", "left_anti")
            )
        head = Head.of(self.solver.network.tensors(state.head[0]))
        metadata = ModelMetadata(
            embedding_dim=head.embedding_dim, model_type=self.model_type
        )
        best = self.settings["restoreBest"] and best_epoch(history)
        n_epochs = best.epoch_no if best else last_epoch_no(history)
        record = TrainingRecord(
            n_epochs,
            self.solver.batch_size,
            self.replicas.dealt.n_replicas,
            resumed_after,
        )
        return WinProbabilityModel(
            self.model_type, head, embeddings, metadata, history, record
        )


def _release_unused_states(
    states: Sequence[TrainingState], in_use: Sequence[TrainingState]
) -> None:
    for state in states:
        if all(state is not other for other in in_use):
            state.release()


def _model_fingerprint(model: WinProbabilityModel) -> list[int | None]:
    """Return checksums of the model's weights, independent of the row order of its embeddings."""
    embeddings_hash = model.embeddings.selectExpr(
        "bit_xor(xxhash64(team_id, embedding))"
    ).first()[0]
    return [zlib.crc32(np.concatenate(model.head)), embeddings_hash]
