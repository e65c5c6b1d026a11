"""Single-pass aggregation of games, shared by team records, score histograms, season trends and the season split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from hoopcast.functions.games import RESULT_COLUMNS, SCORE_COLUMNS, is_complete
from hoopcast.operators.profile import score_distributions, trend_aggregates
from hoopcast.operators.season_split import SeasonSplit, sum_squared_margins
from hoopcast.operators.teams import appearances, records_from_counts
from hoopcast.session import materialize

_GROUPING_SETS = [["season"], ["w_team_id"], ["l_team_id"], list(SCORE_COLUMNS)]


@dataclass(frozen=True)
class GameSummary:
    """Materialized aggregates by season, winner, loser and score pair. Keys outside a row's grouping set are null."""

    cells: DataFrame

    @classmethod
    def of(cls, games: DataFrame) -> GameSummary:
        agg_exprs = trend_aggregates() | {
            "n_complete": count_if(is_complete()),
            "squares": sum_squared_margins(),
        }
        grouped = games.groupingSets(_GROUPING_SETS, *RESULT_COLUMNS)
        return cls(
            materialize(
                grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            )
        )

    def team_records(self) -> DataFrame:
        sums = F.expr("sum(if(won, n_games, 0)) AS wins"), F.expr(
            "sum(if(won, 0, n_games)) AS losses"
        )
        return records_from_counts(
            appearances(self.cells).groupBy("team_id").agg(*sums)
        )

    def score_distributions(self) -> DataFrame:
        return score_distributions(self.cells, copies="n_games")

    def season_trends(self) -> DataFrame:
        return self.cells.filter("season IS NOT NULL").select(
            "season", *trend_aggregates()
        )

    def season_split(self) -> SeasonSplit:
        seasons = self.cells.filter("season IS NOT NULL AND n_complete > 0")
        return SeasonSplit.from_totals(
            seasons.selectExpr("season", "n_complete AS n_games", "squares")
        )
