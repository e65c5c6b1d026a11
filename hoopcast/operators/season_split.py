"""Temporal holdout split: validate on the latest season and train on all earlier ones, using only complete games."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from hoopcast.functions.games import is_complete, score_margin
from hoopcast.operators.examples import MarginMode, MarginScaler, mirror_games
from hoopcast.operators.teams import appearances
from hoopcast.session import materialize, task_count

GAMES_PER_TASK = (1_000, 2_000_000)


@dataclass(frozen=True)
class SeasonSplit:
    """The validation season, if any, and the margin scaler fitted on the training set."""

    val_season: int | None
    n_train_games: int
    n_val_games: int
    scale: MarginScaler

    @classmethod
    def fit(cls, games: DataFrame) -> SeasonSplit:
        """Compute the split in one scan. Its values are used as literals, so later scans can prune unneeded seasons."""
        return cls.from_totals(season_totals(games))

    @classmethod
    def from_totals(cls, totals: DataFrame) -> SeasonSplit:
        split_stats = totals.selectExpr(
            "max(season) AS val_season",
            "zeroifnull(sum(n_games) - max_by(n_games, season)) AS n_train",
            "zeroifnull(max_by(n_games, season)) AS n_val",
            "zeroifnull(sum(squares) - max_by(squares, season)) AS train_squares",
        )
        val_season, n_train, n_val, train_sum_squares = split_stats.first()
        # Mirroring pairs each margin with its negative, so the mean margin is 0.
        return cls(
            val_season,
            n_train,
            n_val,
            MarginScaler.from_sums(n_train, 0, int(train_sum_squares)),
        )

    def require_two_seasons(self) -> SeasonSplit:
        if not self.n_train_games:
            found = "none" if self.val_season is None else f"only {self.val_season}"
            raise ValueError(
                f"Training needs complete games of at least two seasons, but found {found}"
            )
        return self

    def is_validation(self) -> Column:
        return col("season") == lit(self.val_season)

    def examples(
        self, games: DataFrame, margin_mode: MarginMode = "truncated"
    ) -> DataFrame:
        """Return mirrored examples with `score_diff` and a `split_name` of "train" or "val"."""
        split_name = when(self.is_validation(), "val").otherwise("train")
        return mirror_games(games).withColumns(
            {"score_diff": self.scale.score_diff(margin_mode), "split_name": split_name}
        )

    def validation_examples(
        self, games: DataFrame, margin_mode: MarginMode = "truncated"
    ) -> DataFrame:
        """Return only the "val" examples, repartitioned because a season usually spans just a few input files."""
        n_tasks = task_count(games.sparkSession, self.n_val_games, *GAMES_PER_TASK)
        return self.examples(
            games.filter(self.is_validation()).repartition(n_tasks), margin_mode
        )


def season_range(games: DataFrame) -> DataFrame:
    """Return one row with the first and last training seasons, the validation season and game counts per split."""
    return season_range_from_totals(season_totals(games))


def season_range_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `season_range` from the output of `season_totals`."""
    # Including n_games keeps the two aggregations identical, so Spark reuses one scan of the games for both.
    val_season = totals.selectExpr("max(struct(season, n_games)).season").scalar()
    return totals.withColumn("trains", col("season") < val_season).selectExpr(
        "min(if(trains, season, NULL)) AS first_train_season",
        "max(if(trains, season, NULL)) AS last_train_season",
        "max(season) AS val_season",
        "count_if(trains) AS n_train_seasons",
        "zeroifnull(sum(if(trains, n_games, 0))) AS n_train_games",
        "zeroifnull(sum(if(trains, 0, n_games))) AS n_val_games",
    )


def latest_seasons(games: DataFrame, n: int) -> list[int]:
    """Return the `n` most recent seasons that have complete games, latest first."""
    seasons = games.filter(is_complete()).select("season").distinct()
    return [row.season for row in seasons.orderBy(desc("season")).limit(n).collect()]


def standardized_margins(games: DataFrame) -> DataFrame:
    """Return exact and truncated z-scores per split and margin. Truncation gives 0 within one standard deviation."""
    split = SeasonSplit.fit(games)
    counts = (
        split.examples(games)
        .groupBy("split_name", "margin")
        .agg(count("*").alias("n_examples"))
    )
    return counts.withColumns(
        {mode: split.scale.score_diff(mode) for mode in ("scaled", "truncated")}
    )


def team_id_bound(games: DataFrame) -> DataFrame:
    """Return one row: `num_teams` (max training ID + 1) and counts of training teams and out-of-range "val" games."""
    return _team_split_stats(games).agg(
        expr("max(if(trains, team_id, NULL)) + 1 AS num_teams"),
        expr("count_if(trains) AS n_train_teams"),
        expr(
            "coalesce(sum(if(team_id > max_train_id, n_val_games_as_higher, 0)), 0) AS n_val_games_outside"
        ),
    )


def unseen_teams(games: DataFrame) -> DataFrame:
    """Return teams that appear only in the validation season. `above_bound` flags IDs above the max training ID."""
    unseen = _team_split_stats(games).filter("NOT trains")
    return unseen.selectExpr(
        "team_id",
        "n_val_games",
        "coalesce(team_id > max_train_id, true) AS above_bound",
    )


def season_totals(games: DataFrame) -> DataFrame:
    """Count complete games and sum their squared margins per season."""
    by_season = games.filter(is_complete()).groupBy("season")
    return by_season.agg(
        count("*").alias("n_games"), sum_squared_margins().alias("squares")
    )


def sum_squared_margins() -> Column:
    """Sum the squared margins of complete games, cast to decimal so that sums can be added and subtracted exactly."""
    margin = when(is_complete(), score_margin().cast("double"))
    return F.sum(margin * margin).cast("decimal(38)")


def _team_split_stats(games: DataFrame) -> DataFrame:
    """Compute each team's training set flag (`trains`), validation game counts and the max training ID in one scan."""
    team_games = appearances(games.filter(is_complete())).filter(
        "won OR w_team_id <> l_team_id"
    )
    team_seasons = materialize(
        team_games.groupBy("team_id", "season").agg(
            expr("count(*) AS n_games"),
            expr("count_if(team_id = greatest(w_team_id, l_team_id)) AS n_as_higher"),
        )
    )
    is_train = col("season") < team_seasons.select(F.max("season")).scalar()
    max_train_id = team_seasons.filter(is_train).select(F.max("team_id")).scalar()
    return (
        team_seasons.withColumn("trains", is_train)
        .groupBy("team_id")
        .agg(
            expr("any(trains) AS trains"),
            expr("sum(if(trains, 0, n_games)) AS n_val_games"),
            expr("sum(if(trains, 0, n_as_higher)) AS n_val_games_as_higher"),
        )
        .withColumn("max_train_id", max_train_id)
    )
