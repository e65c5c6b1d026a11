"""Team and season statistics queries over the games table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.models import adjusted_scoring
from hoopcast.operators import drift, profile, teams
from hoopcast.plans import profile as report
from hoopcast.queries.sql_parts import (
    APPEARANCES_CTE,
    COMPLETE_GAMES_CTE,
    PLAYING_TEAMS_CTE,
    histogram_cte,
)
from hoopcast.session import scratch_folder
from hoopcast.sources.tables import read_table


def game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score margin and both teams' shooting percentages for each game."""
    return profile.with_game_features(_read_games(spark, data_dir)).select(
        "game_id", *profile.DERIVED_FEATURES
    )


_DERIVED_FEATURES = """w_score - l_score AS margin,
    w_fgm / nullif(w_fga, 0) AS w_fg_pct, l_fgm / nullif(l_fga, 0) AS l_fg_pct,
    w_fgm3 / nullif(w_fga3, 0) AS w_fg3_pct, l_fgm3 / nullif(l_fga3, 0) AS l_fg3_pct,
    w_ftm / nullif(w_fta, 0) AS w_ft_pct, l_ftm / nullif(l_fta, 0) AS l_ft_pct"""

GAME_FEATURES_SQL = f"SELECT game_id, {_DERIVED_FEATURES} FROM games"


def team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct teams in the games table, indexed in team ID order."""
    return teams.with_team_index(teams.distinct_teams(_read_games(spark, data_dir)))


TEAM_IDS_SQL = f"WITH {PLAYING_TEAMS_CTE} SELECT team_id, row_number() OVER (ORDER BY team_id) - 1 AS team_no FROM playing"


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's wins, losses and win percentage."""
    return teams.team_records(_read_games(spark, data_dir))


TEAM_RECORDS_SQL = f"""
WITH {APPEARANCES_CTE}
SELECT team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses, count(*) AS n_games,
       wins / n_games AS win_pct, wins || '-' || losses AS record_label
FROM appearances GROUP BY team_id"""


def top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 teams by games played, with their names and win-loss records."""
    top_df = teams.with_team_names(
        teams.top_teams(_read_games(spark, data_dir)),
        read_table(spark, data_dir, "teams"),
    )
    return top_df.select(
        "team_id",
        "place",
        "team_name",
        "wins",
        "losses",
        "n_games",
        "win_pct",
        "record_label",
    )


TOP_TEAMS_SQL = f"""
SELECT team_id, (row_number() OVER (ORDER BY n_games DESC, team_id))::INT AS place, team_name,
       wins, losses, n_games, win_pct, record_label
FROM ({TEAM_RECORDS_SQL}) LEFT JOIN teams USING (team_id)
QUALIFY place <= 20"""


def team_season_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, wins, points and shooting percentages by team and season."""
    return teams.team_season_profiles(_read_games(spark, data_dir))


TEAM_SEASON_PROFILES_SQL = f"""
WITH {APPEARANCES_CTE}
SELECT season, team_id, count(*) AS n_games, count(*) FILTER (won) AS wins,
       avg(if(won, w_score, l_score)) AS mean_points, avg(if(won, l_score, w_score)) AS mean_points_against,
       avg(if(won, w_fg_pct, l_fg_pct)) AS mean_fg_pct, avg(if(won, w_fg3_pct, l_fg3_pct)) AS mean_fg3_pct,
       avg(if(won, w_ft_pct, l_ft_pct)) AS mean_ft_pct
FROM (SELECT *, {_DERIVED_FEATURES} FROM appearances)
WHERE season IS NOT NULL GROUP BY season, team_id"""


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for every pair of teams that played each other."""
    return teams.head_to_head_records(_read_games(spark, data_dir))


HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH {COMPLETE_GAMES_CTE}
SELECT least(w_team_id, l_team_id) AS team1, greatest(w_team_id, l_team_id) AS team2, count(*) AS n_games,
       count(*) FILTER (w_team_id < l_team_id) AS team1_wins,
       avg(if(w_team_id < l_team_id, w_score - l_score, l_score - w_score)) AS mean_margin,
       min(season) AS first_season, max(season) AS last_season
FROM complete_games WHERE w_team_id <> l_team_id GROUP BY team1, team2"""


def season_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean scores, margins and winning-team shooting percentages per season."""
    return profile.season_trends(_read_games(spark, data_dir))


SEASON_TRENDS_SQL = """
SELECT season, count(*) AS n_games, avg(w_score - l_score) AS mean_margin, avg(w_score) AS mean_w_score,
       avg(l_score) AS mean_l_score, avg(w_fgm / nullif(w_fga, 0)) AS mean_w_fg_pct,
       avg(w_fgm3 / nullif(w_fga3, 0)) AS mean_w_fg3_pct
FROM games WHERE season IS NOT NULL GROUP BY season"""


def score_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of winning scores, losing scores and margins."""
    return profile.score_distributions(_read_games(spark, data_dir))


SCORE_DISTRIBUTIONS_SQL = f"""
WITH measures AS (
    UNPIVOT (SELECT w_score, l_score, w_score - l_score AS margin FROM games) ON COLUMNS(*) INTO NAME label VALUE amount
), {histogram_cte("measures", 30)}
SELECT label AS measure_name, bin_no, bin_low, bin_high, n AS n_games, mean_value
FROM bars JOIN (SELECT label, avg(amount) AS mean_value FROM measures GROUP BY label) USING (label)"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of scores and margins per season."""
    return profile.score_quantiles(_read_games(spark, data_dir))


def approx_matchup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct matchup counts, per season and cumulatively."""
    return profile.approx_matchup_coverage(_read_games(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the margin, shooting percentages and box score counts."""
    return profile.correlation_matrix(_read_games(spark, data_dir))


CORRELATION_MATRIX_SQL = f"""
WITH features AS (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::DOUBLE
    FROM (
        SELECT {_DERIVED_FEATURES}, w_or, w_dr, l_or, l_dr, w_ast, l_ast, w_to, l_to, w_stl, l_stl, w_blk, l_blk
        FROM (SELECT * FROM games UNION ALL BY NAME SELECT NULL AS game_id)
    )
),
cells AS MATERIALIZED (FROM features UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (row_no)))))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.amount + b.amount) AS n_games,
       nullif(corr(a.amount, b.amount), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (row_no) GROUP BY feature_a, feature_b"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift per season, using all earlier seasons as the baseline."""
    return drift.feature_drift(_read_games(spark, data_dir))


FEATURE_DRIFT_SQL = f"""
WITH features AS (
    SELECT season, COLUMNS(* EXCLUDE (season))::DOUBLE
    FROM (
        SELECT season, {_DERIVED_FEATURES}, w_or, w_dr, l_or, l_dr, w_ast, l_ast, w_to, l_to, w_stl, l_stl, w_blk, l_blk
        FROM games WHERE season IS NOT NULL
    )
),
cells AS (FROM features UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (season))))),
compared AS (
    SELECT later.season, feature, amount, cells.season = later.season AS own
    FROM (SELECT DISTINCT season FROM games WHERE season > (SELECT min(season) FROM games)) AS later
    JOIN cells ON cells.season <= later.season
),
shares AS (
    SELECT *, count(amount) FILTER (own) OVER so_far / nullif(count(amount) FILTER (own) OVER whole, 0)
              - count(amount) FILTER (NOT own) OVER so_far / nullif(count(amount) FILTER (NOT own) OVER whole, 0) AS gap
    FROM compared WINDOW whole AS (PARTITION BY season, feature), so_far AS (whole ORDER BY amount)
)
SELECT season, feature, count(amount) FILTER (own) AS n_values, count(*) FILTER (own) - n_values AS n_missing,
       count(amount) FILTER (NOT own) AS n_earlier, avg(amount) FILTER (own) AS mean_value,
       avg(amount) FILTER (NOT own) AS earlier_mean, max(abs(gap)) AS drift
FROM shares GROUP BY season, feature"""


def adjusted_team_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points scored and allowed per team and season, adjusted for opponent strength and home advantage."""
    return adjusted_scoring.adjusted_team_scoring(_read_games(spark, data_dir))


def margin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the shooting and box score features by their correlation with the margin."""
    return profile.margin_correlations(_read_games(spark, data_dir))


MARGIN_CORRELATIONS_SQL = f"""
SELECT feature_b AS feature,
       (row_number() OVER (ORDER BY round(correlation, 12) DESC NULLS LAST, feature_b))::INT AS place,
       n_games, correlation
FROM ({CORRELATION_MATRIX_SQL}) WHERE feature_a = 'margin' AND feature_b <> 'margin'"""


def profile_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six data profiling tables and return their metrics in long format."""
    charts = report.profile_games(
        spark, _read_games(spark, data_dir), scratch_folder(spark, "profile")
    )
    return report.chart_metrics(charts)


PROFILE_GAMES_SQL = f"""
WITH histograms AS ({SCORE_DISTRIBUTIONS_SQL})
SELECT measure_name AS chart, bin_no::VARCHAR AS item, unnest(['bin_low', 'bin_high', 'n_games']) AS metric,
       unnest([bin_low, bin_high, n_games]) AS amount
FROM histograms
UNION ALL
SELECT DISTINCT 'margin', 'all', 'mean_value', mean_value FROM histograms WHERE measure_name = 'margin'
UNION ALL
SELECT 'top_teams', team_id::VARCHAR, unnest(['wins', 'losses', 'win_pct']), unnest([wins, losses, win_pct])
FROM ({TOP_TEAMS_SQL})
UNION ALL
SELECT 'margin_correlations', feature, 'correlation', correlation FROM ({MARGIN_CORRELATIONS_SQL})
UNION ALL
SELECT 'season_trends', season::VARCHAR,
       unnest(['mean_margin', 'mean_w_score', 'mean_l_score', 'mean_w_fg_pct', 'mean_w_fg3_pct']),
       unnest([mean_margin, mean_w_score, mean_l_score, mean_w_fg_pct, mean_w_fg3_pct])
FROM ({SEASON_TRENDS_SQL})"""


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games")
