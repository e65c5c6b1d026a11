"""Common table expressions (CTEs) shared by the SQL queries, in the DuckDB dialect."""

COMPLETE_GAMES_CTE = """
complete_games AS (
    SELECT *, season < max(season) OVER () AS trains
    FROM games
    WHERE season IS NOT NULL AND w_team_id IS NOT NULL AND l_team_id IS NOT NULL
      AND w_score IS NOT NULL AND l_score IS NOT NULL
)"""

EXAMPLES_CTE = f"""{COMPLETE_GAMES_CTE},
mirrored AS (
    SELECT game_id, season, w_team_id AS team1, l_team_id AS team2, w_score - l_score AS margin, 1 AS outcome, trains
    FROM complete_games
    UNION ALL
    SELECT game_id, season, l_team_id, w_team_id, l_score - w_score, 0, trains FROM complete_games
),
standardized AS (
    SELECT *, margin / (SELECT coalesce(nullif(sqrt(avg(margin * margin)), 0), 1) FROM mirrored WHERE trains) AS scaled
    FROM mirrored
),
examples AS (
    SELECT *, if(trains, 'train', 'val') AS split_name, trunc(scaled)::BIGINT AS score_diff FROM standardized
)"""

APPEARANCES_CTE = """
appearances AS (
    SELECT *, w_team_id AS team_id, true AS won FROM games WHERE w_team_id IS NOT NULL
    UNION ALL
    SELECT *, l_team_id, false FROM games WHERE l_team_id IS NOT NULL
)"""

PLAYING_TEAMS_CTE = f"""{APPEARANCES_CTE},
playing AS (SELECT DISTINCT team_id FROM appearances)"""

PAIRS_CTE = """
pairs AS (
    SELECT a.team_id AS team1, b.team_id AS team2, '2025_' || a.team_id || '_' || b.team_id AS matchup_id,
           0 AS score_diff
    FROM playing a JOIN playing b ON a.team_id < b.team_id
)"""

GRADABLE_CTE = """
gradable AS (
    SELECT *, pow(pred - outcome, 2) AS error FROM scored_rows WHERE outcome IN (0, 1) AND pred BETWEEN 0 AND 1
)"""


def parsed_ids_cte(table: str) -> str:
    """Build the `parsed` and `valid_rows` CTEs, which parse `matchup_id` in `table` and filter to valid IDs."""
    int_pattern = "(0|[1-9][0-9]{0,17})"
    return f"""
parsed AS (
    SELECT * EXCLUDE (parts), parts[1]::BIGINT AS season, parts[2]::BIGINT AS team1, parts[3]::BIGINT AS team2
    FROM (
        SELECT *, CASE WHEN regexp_full_match(matchup_id, '{int_pattern}_{int_pattern}_{int_pattern}')
                       THEN string_split(matchup_id, '_') END AS parts
        FROM {table}
    )
),
valid_rows AS (SELECT *, 0 AS score_diff FROM parsed WHERE team1 < team2)"""


def predictions(table: str, model_filter: str = "true") -> str:
    """Build the `predictions` CTE, which runs a forward pass on `table` per saved model matching `model_filter`."""
    zeros = "list_transform(range(16), lambda i: 0::DOUBLE)"
    return f"""
inputs AS (
    SELECT d.*, m.*,
           list_concat(coalesce(e1.embedding::DOUBLE[], {zeros}), coalesce(e2.embedding::DOUBLE[], {zeros}),
                       [d.score_diff::DOUBLE]) AS x
    FROM (SELECT DISTINCT team1, team2, score_diff FROM {table}) d
    JOIN saved_models m ON {model_filter}
    LEFT JOIN team_embeddings e1 ON e1.model_name = m.model_name AND e1.team_id = d.team1
    LEFT JOIN team_embeddings e2 ON e2.model_name = m.model_name AND e2.team_id = d.team2
),
units AS (
    SELECT model_name, team1, team2, score_diff, out_bias::DOUBLE AS out_bias, out_weight[k]::DOUBLE AS weight,
           len(hidden_bias) > 0 AS is_neural,
           CASE WHEN is_neural
                THEN hidden_bias[k]::DOUBLE + list_dot_product(hidden_weight[33 * k - 32 : 33 * k]::DOUBLE[], x)
                ELSE x[k] END AS raw,
           bn_weight[k]::DOUBLE * (raw - bn_mean[k]::DOUBLE) / sqrt(bn_var[k]::DOUBLE + 0.00001)
               + bn_bias[k]::DOUBLE AS normed
    FROM (SELECT *, generate_subscripts(out_weight, 1) AS k FROM inputs)
),
predictions AS (
    SELECT * FROM {table} JOIN (
        SELECT model_name, team1, team2, score_diff,
               1 / (1 + exp(-min(out_bias) - sum(weight * if(is_neural AND normed < 0, 0.1 * normed, normed)))) AS pred
        FROM units GROUP BY model_name, team1, team2, score_diff
    ) USING (team1, team2, score_diff)
)"""


def threshold_counts_cte(table: str) -> str:
    """Build the `counts` CTE of true and false positives per model, at or above each distinct prediction in `table`."""
    return f"""
counts AS (
    SELECT *, (sum(positives) OVER downward)::BIGINT AS tp, (sum(negatives) OVER downward)::BIGINT AS fp,
           row_number() OVER downward AS level_no,
           (sum(positives) OVER model)::BIGINT AS n_positive, (sum(negatives) OVER model)::BIGINT AS n_negative
    FROM (
        SELECT model_name, pred AS threshold, sum(outcome) AS positives, sum(1 - outcome) AS negatives
        FROM {table} GROUP BY model_name, pred
    )
    WINDOW model AS (PARTITION BY model_name), downward AS (PARTITION BY model_name ORDER BY threshold DESC)
)"""


def histogram_cte(table: str, n_bins: int) -> str:
    """Build the `bars` CTE, an equal-width histogram of `amount` for each `label` in `table`."""
    return f"""
ranges AS (
    SELECT label, if(min(amount) = max(amount), 0.5, 0)::DOUBLE AS padding,
           min(amount) - padding AS lo, max(amount) + padding AS hi
    FROM {table} GROUP BY label
),
edges AS (
    SELECT label, bin_no::INT AS bin_no, lo + bin_no * ((hi - lo) / {n_bins}) AS bin_low,
           if(bin_no = {n_bins - 1}, hi, lo + (bin_no + 1) * ((hi - lo) / {n_bins})) AS bin_high
    FROM (SELECT *, unnest(range({n_bins})) AS bin_no FROM ranges)
),
bars AS (
    SELECT label, bin_no, bin_low, bin_high,
           count(*) FILTER (amount >= bin_low AND (amount < bin_high OR bin_no = {n_bins - 1})) AS n
    FROM edges JOIN {table} USING (label) GROUP BY label, bin_no, bin_low, bin_high
)"""
