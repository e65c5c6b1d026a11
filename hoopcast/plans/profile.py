"""Data profiling report, with one table for each of its six charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopcast.functions.games import DETAILED_COLUMNS
from hoopcast.operators.profile import SCORE_MEASURES, margin_correlations
from hoopcast.operators.summary import GameSummary
from hoopcast.operators.teams import top_teams_from_records
from hoopcast.session import (
    materialize,
    run_concurrently,
    with_own_scratch,
    write_tables,
)
from hoopcast.sources.games import GamesSource, load_games
from hoopcast.sources.versions import replacing


@with_own_scratch
def profile_games(
    spark: SparkSession, source: GamesSource, location: str
) -> dict[str, DataFrame]:
    """Write the profiling tables, overwriting any previous report, and return them keyed by chart name."""
    games = load_games(spark, source, DETAILED_COLUMNS)
    with replacing(spark, location) as output_dir:
        return write_profile(games, output_dir)


def write_profile(
    games: DataFrame, output_dir: str, summary: GameSummary | None = None
) -> dict[str, DataFrame]:
    """Write `w_score`, `l_score`, `margin`, `top_teams`, `season_trends` and `margin_correlations`.

    The correlations require a scan of `games`. The other tables are derived from `summary`, which is computed
    concurrently with the correlations if not provided.
    """
    spark = games.sparkSession

    def write_histograms(game_summary: GameSummary) -> dict[str, DataFrame]:
        bins = materialize(game_summary.score_distributions())
        charts = {
            name: bins.filter(col("measure_name") == name).drop("measure_name")
            for name in SCORE_MEASURES
        }
        return write_tables(charts, output_dir)

    def write_summary_tables() -> dict[str, DataFrame]:
        game_summary = summary or GameSummary.of(games)
        charts = {
            "top_teams": top_teams_from_records(game_summary.team_records()),
            "season_trends": game_summary.season_trends(),
        }
        histograms, other_tables = run_concurrently(
            spark,
            lambda: write_histograms(game_summary),
            lambda: write_tables(charts, output_dir),
        )
        return histograms | other_tables

    def write_correlations() -> dict[str, DataFrame]:
        return write_tables(
            {"margin_correlations": margin_correlations(games)}, output_dir
        )

    summary_tables, correlations = run_concurrently(
        spark, write_summary_tables, write_correlations
    )
    return summary_tables | correlations


def chart_metrics(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot a report's plotted values into one long-format table of `chart`, `item`, `metric` and `amount`."""

    def unpivot_chart(
        chart: str, item_expr: str, metrics: Sequence[str], condition: str = "true"
    ) -> DataFrame:
        wide_metrics = (
            charts[chart]
            .filter(condition)
            .selectExpr(
                f"'{chart}' AS chart",
                f"string({item_expr}) AS item",
                *(f"double({name}) AS {name}" for name in metrics),
            )
        )
        return wide_metrics.unpivot(
            ["chart", "item"], list(metrics), "metric", "amount"
        )

    unpivoted_charts = [
        *(
            unpivot_chart(measure, "bin_no", ["bin_low", "bin_high", "n_games"])
            for measure in SCORE_MEASURES
        ),
        unpivot_chart("margin", "'all'", ["mean_value"], condition="bin_no = 0"),
        unpivot_chart("top_teams", "team_id", ["wins", "losses", "win_pct"]),
        unpivot_chart("margin_correlations", "feature", ["correlation"]),
        unpivot_chart(
            "season_trends",
            "season",
            charts["season_trends"].drop("season", "n_games").columns,
        ),
    ]
    return reduce(DataFrame.unionByName, unpivoted_charts)
