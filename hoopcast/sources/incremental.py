"""Incrementally loaded tables. Each load is atomic and idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from hoopcast.operators.pruning import build_range_filter
from hoopcast.session import materialize, with_own_scratch, write_tables
from hoopcast.sources import files, versions

# The current version of a game is the greatest by these columns, with nulls ordered first.
GAME_VERSION_ORDER = (
    "loaded_at",
    "w_score",
    "l_score",
    "w_team_id",
    "l_team_id",
    "season",
)

IDS_PER_RANGE = 2**22

_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class RunningTotals:
    """Running sums per key. Loads are merged without rescanning history and tracked by ID for idempotency."""

    spark: SparkSession
    location: str
    keys: Sequence[str]

    def read(self) -> DataFrame:
        manifest = _read_manifest(self.spark, self.location, required=True)
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            manifest["folder"]
        )

    def add(
        self,
        load_id: str | int,
        increments_df: DataFrame,
        latest_only: Sequence[str] = (),
    ) -> None:
        """Add a load's increments. The `latest_only` columns are reset to 0 first, so they reflect only the last load.

        String load IDs may arrive in any order. Integer IDs, such as micro-batch IDs, must increase because only the
        high-water mark is stored.
        """
        manifest = _read_manifest(self.spark, self.location) or {}
        applied = {
            "loads": manifest.get("loads", []),
            "last_number": manifest.get("last_number", -1),
        }
        is_numeric_id = isinstance(load_id, int)
        if (
            load_id <= applied["last_number"]
            if is_numeric_id
            else load_id in applied["loads"]
        ):
            return
        applied |= (
            {"last_number": load_id}
            if is_numeric_id
            else {"loads": [*applied["loads"], load_id]}
        )
        df = increments_df
        if manifest:
            df = df.unionByName(
                self.read().withColumns(dict.fromkeys(latest_only, lit(0)))
            )
        totals_df = df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in self.keys)
        )
        with versions.replacing(self.spark, self.location) as folder:
            totals_df.write.parquet(folder)
            files.write_json(
                self.spark,
                f"{folder}/{_MANIFEST}",
                applied | {"schema": totals_df.schema.jsonValue()},
            )


class Changes(NamedTuple):
    added: DataFrame
    replaced: DataFrame


@dataclass(frozen=True)
class GameTable:
    """A merge-on-read table holding the latest version of each `game_id`.

    Each load writes only a delta layer: the rows it `added` and the existing rows they `replaced`. Reads return the
    added rows of all layers minus the replaced ones. The table is compacted once it reaches `max_layers` layers.
    """

    spark: SparkSession
    location: str
    max_layers: int = 32

    def read(self) -> DataFrame:
        return self._current_rows(
            _read_manifest(self.spark, self.location, required=True)
        ).drop("_layer")

    @with_own_scratch
    def upsert(self, source_df: DataFrame, load_id: str | None = None) -> Changes:
        """Insert new games and replace existing games for which the source has a newer version.

        Repeating a load changes no rows. If `load_id` matches the latest load, that load's changes are returned
        again, so a caller that failed before processing them can recover them.
        """
        manifest = _read_manifest(self.spark, self.location) or {
            "layers": [],
            "load_id": None,
        }
        if load_id is not None and load_id == manifest["load_id"]:
            return self._latest_changes(manifest)
        if len(manifest["layers"]) >= self.max_layers:
            self.compact()
            manifest = _read_manifest(self.spark, self.location)

        with versions.replacing(self.spark, self.location) as folder:
            incoming_df = source_df.withColumn(
                "_layer", lit(versions.version_number(folder))
            )
            existing_df = incoming_df.limit(0)
            if manifest["layers"]:
                existing_df = self._current_rows(manifest).filter(
                    build_range_filter(source_df, "game_id", IDS_PER_RANGE)
                )
            return self._write_layer(
                folder,
                _compute_upsert_changes(existing_df, incoming_df),
                manifest["layers"],
                load_id,
            )

    def compact(self) -> None:
        """Rewrite the table as a single layer sorted by `game_id`, which readers can scan without a join."""
        with versions.replacing(self.spark, self.location) as folder:
            sorted_df = (
                self.read()
                .orderBy("game_id")
                .withColumn("_layer", lit(versions.version_number(folder)))
            )
            self._write_layer(folder, Changes(sorted_df, sorted_df.limit(0)), [], None)

    def _write_layer(
        self,
        folder: str,
        changes: Changes,
        base_layers: Sequence[int],
        load_id: str | None,
    ) -> Changes:
        write_tables(changes._asdict(), folder)
        layers = [*base_layers, versions.version_number(folder)]
        manifest = {
            "layers": layers,
            "load_id": load_id,
            "schema": changes.added.schema.jsonValue(),
        }
        files.write_json(self.spark, f"{folder}/{_MANIFEST}", manifest)
        return self._latest_changes(manifest)

    def _latest_changes(self, manifest: dict) -> Changes:
        last_layer_manifest = manifest | {"layers": manifest["layers"][-1:]}
        return Changes(
            *(
                self._read_layers(last_layer_manifest, field).drop("_layer")
                for field in Changes._fields
            )
        )

    def _read_layers(self, manifest: dict, change_type: str) -> DataFrame:
        paths = (
            f"{versions.version_folder(self.location, layer)}/{change_type}"
            for layer in manifest["layers"]
        )
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def _current_rows(self, manifest: dict) -> DataFrame:
        added_df = self._read_layers(manifest, "added")
        if len(manifest["layers"]) == 1:
            return added_df
        replaced_df = self._read_layers(manifest, "replaced")
        return added_df.join(replaced_df, ["game_id", "_layer"], "left_anti").select(
            added_df.columns
        )


def _compute_upsert_changes(existing_df: DataFrame, incoming_df: DataFrame) -> Changes:
    """Compute the added and replaced rows. Full rows are shuffled only for games with multiple versions."""
    counts_df = incoming_df.groupBy("game_id").count()
    matched_ids_df = existing_df.select("game_id").join(
        counts_df, "game_id", "left_semi"
    )
    conflict_ids_df = materialize(
        counts_df.filter("count > 1").select("game_id").union(matched_ids_df)
    )

    order_cols = [name for name in GAME_VERSION_ORDER if name in incoming_df.columns]
    # Break ties on the remaining columns so the result is independent of load order.
    version = struct(
        *order_cols,
        *(
            name
            for name in existing_df.columns
            if name not in ("game_id", "_layer", *order_cols)
        ),
    )
    old_df, new_df = (
        df.join(conflict_ids_df, "game_id", "left_semi").select(
            "game_id", version.alias(side), col("_layer").alias(f"{side}_layer")
        )
        for side, df in (("old", existing_df), ("new", incoming_df))
    )
    resolved_df = materialize(
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy("game_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("old", "old_layer", "new", "new_layer")
            )
        )
        .filter("old IS NULL OR new > old")
    )
    latest_df = resolved_df.selectExpr("game_id", "new.*", "new_layer AS _layer")
    replaced_df = resolved_df.filter("old IS NOT NULL").selectExpr(
        "game_id", "old.*", "old_layer AS _layer"
    )
    added_df = incoming_df.join(conflict_ids_df, "game_id", "left_anti").unionByName(
        latest_df
    )
    return Changes(
        added_df.select(existing_df.columns), replaced_df.select(existing_df.columns)
    )


def _read_manifest(
    spark: SparkSession, location: str, required: bool = False
) -> dict | None:
    folder = (
        versions.require_current_version(spark, location)
        if required
        else versions.find_current_version(spark, location)
    )
    return (
        {**files.read_json(spark, f"{folder}/{_MANIFEST}"), "folder": folder}
        if folder
        else None
    )
