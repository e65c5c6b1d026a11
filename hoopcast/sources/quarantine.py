"""Tables that separate valid and invalid rows into the partitions `status=accepted` and `status=quarantined`.

Both are written in a single pass over the input, and reading one partition never scans the other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

STATUS = "status"


class QuarantineSplit(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> QuarantineSplit:
        return cls(
            *(df.filter(col(STATUS) == status).drop(STATUS) for status in cls._fields)
        )


def with_status(df: DataFrame, is_invalid: Column) -> DataFrame:
    return df.withColumn(STATUS, when(is_invalid, "quarantined").otherwise("accepted"))


def write_with_quarantine(
    df: DataFrame, is_invalid: Column, folder: str
) -> QuarantineSplit:
    """Write `df` to a new folder partitioned by status, and read back the accepted and quarantined rows."""
    flagged_df = with_status(df, is_invalid)
    flagged_df.write.partitionBy(STATUS).parquet(folder)
    return QuarantineSplit.of(
        df.sparkSession.read.schema(flagged_df.schema).parquet(folder)
    )
