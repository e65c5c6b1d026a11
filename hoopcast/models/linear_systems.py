"""Jacobi-preconditioned conjugate gradient solver for many sparse, symmetric positive definite systems at once.

`unknowns(system, id, diagonal, target)` has one row per unknown, and `couplings(first, second, value)` has one row per
symmetric pair of off-diagonal entries. The couplings always stay on the executors. Up to `MAX_BROADCAST_UNKNOWNS`, each
iteration broadcasts a vector and collects one value per unknown; above that, the unknowns stay distributed and are
joined instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopcast.session import cached, materialize, release, task_count

# Limits the vector broadcast in each iteration to 16 MB.
MAX_BROADCAST_UNKNOWNS = 2_000_000
COUPLINGS_PER_TASK = (200_000, 4_000_000)
MAX_PASSES = 5_000

_ENTRY_DTYPE = np.dtype(
    [("row", np.int32), ("column", np.int32), ("value", np.float64)]
)


def solve(unknowns: DataFrame, couplings: DataFrame, tolerance: float) -> DataFrame:
    """Return `(id, solution)` rows such that the L2 norm of each system's residual is at most `tolerance`."""
    materialized = materialize(couplings)
    entries = materialized.selectExpr(
        "stack(2, first, second, second, first) AS (id, other)", "value"
    )
    if unknowns.count() > MAX_BROADCAST_UNKNOWNS:
        solutions = _solve_with_joins(unknowns, entries, tolerance)
    else:
        n_tasks = task_count(
            materialized.sparkSession, materialized.count(), *COUPLINGS_PER_TASK
        )
        entries_by_row = entries.repartition(n_tasks, "id")
        solutions = _solve_with_broadcasts(
            unknowns.toArrow().sort_by("id"), entries_by_row, tolerance
        )
    release(materialized)
    return solutions


def _solve_with_broadcasts(
    unknowns: pa.Table, entries: DataFrame, tolerance: float
) -> DataFrame:
    spark = entries.sparkSession
    ids, diagonal, residual = (
        unknowns[name].to_numpy() for name in ("id", "diagonal", "target")
    )
    system_indices = np.unique(unknowns["system"].to_numpy(), return_inverse=True)[1]

    def dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.bincount(system_indices, x * y)[system_indices]

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros(len(ids)), where=denominator > 0
        )

    solution, direction, prev_rho = np.zeros((3, len(ids)))
    with cached(
        entries.mapInArrow(partial(_pack_entries, ids), "entries binary")
    ) as packed:
        for _ in range(MAX_PASSES):
            is_unconverged = dot(residual, residual) > tolerance**2
            if not is_unconverged.any():
                return spark.createDataFrame(
                    pa.table({"id": ids, "solution": solution})
                )
            rho = dot(residual, residual / diagonal) * is_unconverged
            direction = residual / diagonal + safe_divide(rho, prev_rho) * direction
            product = diagonal * direction + _off_diagonal_matvec(packed, direction)
            step_size = safe_divide(rho, dot(direction, product))
            solution, residual, prev_rho = (
                solution + step_size * direction,
                residual - step_size * product,
                rho,
            )
    raise RuntimeError(f"The systems did not converge in {MAX_PASSES} passes")


def _pack_entries(
    ids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = np.empty(len(batch), _ENTRY_DTYPE)
        packed["row"], packed["column"] = (
            np.searchsorted(ids, batch[name]) for name in ("id", "other")
        )
        packed["value"] = batch["value"]
        yield pa.record_batch({"entries": [packed.tobytes()]})


def _off_diagonal_matvec(packed: DataFrame, vector: np.ndarray) -> np.ndarray:
    """Multiply the off-diagonal entries by `vector`. Each task holds complete matrix rows and returns only those."""
    vector_bc = packed.sparkSession.sparkContext.broadcast(vector)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(vector_bc.value)
        for chunk in (
            np.frombuffer(blob, _ENTRY_DTYPE)
            for batch in batches
            for blob in batch["entries"].to_pylist()
        ):
            np.add.at(
                product, chunk["row"], chunk["value"] * vector_bc.value[chunk["column"]]
            )
        rows = np.flatnonzero(product).astype(np.int32)
        yield pa.record_batch({"row": rows, "value": product[rows]})

    try:
        collected = packed.mapInArrow(
            multiply_partition, "row int, value double"
        ).toArrow()
    finally:
        vector_bc.destroy()
    return np.bincount(collected["row"], collected["value"], len(vector))


def _solve_with_joins(
    unknowns: DataFrame, entries: DataFrame, tolerance: float
) -> DataFrame:
    init_exprs = (
        "0D AS solution",
        "target AS residual",
        "0D AS direction",
        "0D AS last_progress",
    )
    state = checkpoint = materialize(
        unknowns.selectExpr("system", "id", "diagonal", *init_exprs)
    )
    rho_expr = f"if(sum(residual * residual) > {tolerance**2}D, sum(residual * residual / diagonal), 0D) AS progress"
    for _ in range(MAX_PASSES):
        rho = materialize(state.groupBy("system").agg(expr(rho_expr)))
        if rho.filter("progress > 0").isEmpty():
            return state.select("id", "solution")
        direction = expr(
            "residual / diagonal + zeroifnull(try_divide(progress, last_progress)) * direction"
        )
        state = state.join(rho, "system").withColumn("direction", direction)
        with_direction = entries.join(
            state.selectExpr("id AS other", "direction"), "other"
        )
        off_diagonal = with_direction.groupBy("id").agg(
            expr("sum(value * direction) AS coupled")
        )
        product = expr("diagonal * direction + zeroifnull(coupled)")
        previous = checkpoint
        checkpoint = materialize(
            state.join(off_diagonal, "id", "left").withColumn("product", product)
        )
        release(previous, rho)
        step_size = expr(
            "zeroifnull(try_divide(max(progress), sum(direction * product))) AS step"
        )
        update_exprs = (
            "solution + step * direction AS solution",
            "residual - step * product AS residual",
        )
        state = checkpoint.join(
            checkpoint.groupBy("system").agg(step_size), "system"
        ).selectExpr(
            "system",
            "id",
            "diagonal",
            *update_exprs,
            "direction",
            "progress AS last_progress",
        )
    raise RuntimeError(f"The systems did not converge in {MAX_PASSES} passes")
