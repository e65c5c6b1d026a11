"""Read and write submissions: CSV with the header `ID,Pred`, sorted by lower and then higher team ID.

A submission is a folder of part files, each with a header. Reading them in file name order preserves the sort order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopcast.functions.matchups import matchup_id


def write_submission(
    forecasts_df: DataFrame,
    folder: str,
    per_season: bool = False,
    single_file: bool = False,
    shuffle: bool = True,
) -> None:
    """Write forecasts with `season`, `team1` < `team2` and `pred` to a new folder.

    `per_season` writes a separate submission to each `season=<year>` partition. `single_file` writes all rows in
    one task, for submissions small enough to upload manually. With `shuffle=False`, rows are only sorted within
    partitions, which gives a global order if the input is already range-partitioned.
    """
    sort_cols = ["season", "team1", "team2"]
    df = forecasts_df.select(*sort_cols, "pred")
    partitioned_df = (
        df.repartition(1)
        if single_file
        else df.repartitionByRange(*sort_cols) if shuffle else df
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols)
    submission_df = sorted_df.select(
        "season", matchup_id(col("season")).alias("ID"), col("pred").alias("Pred")
    )
    writer = (
        submission_df.write.partitionBy("season")
        if per_season
        else submission_df.drop("season").write
    )
    writer.csv(folder, header=True)


def read_submission(
    spark: SparkSession, folder: str, per_season: bool = False
) -> DataFrame:
    """Read a submission as `matchup_id` and `pred`, plus `season` if it is partitioned by season."""
    schema = "ID string, Pred double" + (", season bigint" if per_season else "")
    submission_df = spark.read.csv(
        folder, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return submission_df.withColumnsRenamed({"ID": "matchup_id", "Pred": "pred"})
