"""Per-group histograms, kernel densities and quantile summaries. Values and grouping keys must be non-null."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hoopcast.session import materialize

# The density's series converges like (39 * CELL_WIDTH / 2) ** k / k!, because the normal density underflows beyond
# 39 bandwidths. Twelve terms at this width give a relative error near 1e-15, about the limit of double precision.
CELL_WIDTH = 1 / 64
SERIES_TERMS = 12

# Number of input partitions whose sketches are merged by one task.
PARTITIONS_PER_MERGE = 1024


def histogram(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    bins: int,
    weight: Column | None = None,
) -> DataFrame:
    """Count a non-null column in `bins` equal-width bins over each group's range, including empty bins.

    Bins are left-closed and the last also includes the maximum. A zero-width range is extended by 0.5 on each side.
    Returns the group columns, `bin_no`, `bin_low`, `bin_high` and `n_rows`.
    """
    row_weight = lit(1) if weight is None else weight
    values = df.select(
        *by, col(column).cast("double").alias("value"), row_weight.alias("n_rows")
    )
    ranges = materialize(
        values.groupBy(*by)
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        .selectExpr(
            *by, "if(lo = hi, lo - 0.5D, lo) AS lo", "if(lo = hi, hi + 0.5D, hi) AS hi"
        )
        .withColumn("step", expr(f"(hi - lo) / {bins}"))
    )
    # Rounding in the division can misplace a value near an edge, so check the edges and fall back to binary search.
    bin_no = expr(
        f"""CASE WHEN value >= lo + guess * step AND (value < lo + (guess + 1) * step OR guess = {bins - 1}) THEN guess
            ELSE {_bin_search_sql(0, bins - 1)} END"""
    )
    binned = (
        values.join(ranges, list(by), "left")
        .withColumn(
            "guess", expr(f"int(least(try_divide(value - lo, step), {bins - 1}))")
        )
        .select(*by, bin_no.alias("bin_no"), "lo", "hi", "step", "n_rows")
    )
    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no", "0 AS n_rows"
    )
    return (
        binned.unionByName(all_bins)
        .groupBy(*by, "bin_no")
        .agg(
            expr("min(lo) AS lo"),
            expr("min(hi) AS hi"),
            expr("min(step) AS step"),
            F.sum("n_rows").alias("n"),
        )
        .selectExpr(
            *by,
            "bin_no",
            "lo + bin_no * step AS bin_low",
            f"if(bin_no = {bins - 1}, hi, lo + (bin_no + 1) * step) AS bin_high",
            "n AS n_rows",
        )
    )


def kernel_density(
    df: DataFrame, by: Sequence[str], column: str, n_points: int
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth at `n_points` evenly spaced points over each group's range.

    Every value contributes to every grid point without pairwise evaluation. As in the fast Gauss transform (Greengard
    and Strain, 1991), the values in each narrow cell are aggregated into power series coefficients, and only the cells
    are evaluated on the grid. A group with a single distinct value has no density and produces no rows.

    Returns the group columns, `point_no`, `grid_value`, `bandwidth`, `density`, `n_rows` and `value_range`.
    """
    values = df.select(*by, col(column).cast("double").alias("value"))
    group_stats = materialize(
        values.groupBy(*by)
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(value) AS lo"),
            expr("max(value) - min(value) AS value_range"),
            expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        )
        .filter("value_range > 0 AND bandwidth > 0")
    )
    # With u a value's offset from its cell and d the cell's distance to a grid point, both in units of bandwidth:
    # exp(-(d - u)^2 / 2) = exp(-d^2 / 2) * sum over k of d^k / k! * u^k * exp(-u^2 / 2).
    cells = (
        values.join(group_stats, list(by))
        .selectExpr(*by, "(value - lo) / bandwidth AS position")
        .selectExpr("*", f"floor(position / {CELL_WIDTH}D + 0.5D) AS cell")
        .selectExpr("*", f"position - cell * {CELL_WIDTH}D AS u")
        .selectExpr("*", "exp(-0.5D * u * u) AS damping")
        .groupBy(*by, "cell")
        .agg(
            *(
                expr(f"sum(damping{' * u' * k}) / {math.factorial(k)} AS term{k}")
                for k in range(SERIES_TERMS)
            )
        )
    )
    series_sql = " + d * (".join(f"term{k}" for k in range(SERIES_TERMS)) + ")" * (
        SERIES_TERMS - 1
    )
    grid_offset_sql = f"point_no * value_range / {n_points - 1}"
    kernel_sums = (
        cells.join(group_stats, list(by))
        .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .selectExpr("*", f"{grid_offset_sql} / bandwidth - cell * {CELL_WIDTH}D AS d")
        .groupBy(*by, "point_no")
        .agg(
            expr(
                f"sum(if(abs(d) < 39, exp(-0.5D * d * d) * ({series_sql}), 0D)) AS kernel_sum"
            )
        )
    )
    return kernel_sums.join(group_stats, list(by)).selectExpr(
        *by,
        "point_no",
        f"lo + {grid_offset_sql} AS grid_value",
        "bandwidth",
        "kernel_sum / (n_rows * bandwidth * sqrt(2 * pi())) AS density",
        "n_rows",
        "value_range",
    )


def sketch_merge_salt() -> Column:
    """Return a salt column to group by, so that no single task merges the sketches from every partition."""
    return expr(f"spark_partition_id() DIV {PARTITIONS_PER_MERGE} AS branch")


def quantile_points(
    df: DataFrame, by: Sequence[str], column: str, n_points: int
) -> DataFrame:
    """Summarise each group as quantiles, each an observed `value` with a `weight`, in one pass with bounded memory.

    The weighted CDF is within 0.7 / `n_points` of the empirical CDF. A group has `n_points` quantiles per salt value.
    The sum of `n_rows` is its exact row count, and the maximum of `greatest` is its exact maximum.
    """
    midpoints_sql = (
        f"array({', '.join(f'{(k + 0.5) / n_points}D' for k in range(n_points))})"
    )
    sketches = (
        df.select(*by, col(column).alias("value"), sketch_merge_salt())
        .groupBy(*by, "branch")
        .agg(
            expr("count(*) AS n"),
            expr("max(value) AS greatest"),
            expr(
                f"percentile_approx(value, {midpoints_sql}, {5 * n_points}) AS quantiles"
            ),
        )
    )
    return sketches.selectExpr("*", "posexplode(quantiles) AS (pos, value)").selectExpr(
        *by,
        "value",
        f"n / {n_points} AS weight",
        "if(pos = 0, n, 0) AS n_rows",
        "greatest",
    )


def _bin_search_sql(first: int, last: int) -> str:
    """Build SQL that binary searches bins `first` to `last` for the highest whose lower edge is at most `value`."""
    if first == last:
        return str(first)
    middle = (first + last + 1) // 2
    upper_sql = _bin_search_sql(middle, last)
    lower_sql = _bin_search_sql(first, middle - 1)
    return f"if(value >= lo + {middle} * step, {upper_sql}, {lower_sql})"
