"""Data quality rules that incoming games must pass before use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hoopcast.functions.games import (
    BOX_SCORE_COLUMNS,
    RESULT_COLUMNS,
    SCORE_COLUMNS,
    SHOT_STATS,
    SIDES,
)
from hoopcast.session import materialize

# Rule name -> SQL predicate that is true for a violation. A predicate that evaluates to null is not a violation.
RULES = {
    "incomplete": " OR ".join(f"{name} IS NULL" for name in RESULT_COLUMNS),
    "self_game": "w_team_id = l_team_id",
    "winner_not_ahead": "w_score <= l_score",
    "box_score_missing": " OR ".join(f"{name} IS NULL" for name in BOX_SCORE_COLUMNS),
    "negative_count": f"least({', '.join((*SCORE_COLUMNS, *BOX_SCORE_COLUMNS))}) < 0",
    "made_over_attempted": " OR ".join(
        f"{side}_{made} > {side}_{attempted}"
        for side in SIDES
        for made, attempted in SHOT_STATS.values()
    ),
    "repeated_game_id": "_is_repeated",
}


def with_rule_violations(games: DataFrame) -> DataFrame:
    """Add `broken_rules`, an array naming the rules each row violates; it is empty for valid rows.

    Duplicate IDs are found with an aggregation and a join, because a window would shuffle all copies into one task.
    """
    duplicate_ids = materialize(
        games.groupBy("game_id").count().filter("count > 1").select("game_id")
    )
    flagged_df = games.join(
        duplicate_ids.withColumn("_is_repeated", lit(True)), "game_id", "left"
    )
    checks_sql = ", ".join(
        f"if({condition}, '{rule}', '')" for rule, condition in RULES.items()
    )
    return flagged_df.select(
        *games.columns, expr(f"array_remove(array({checks_sql}), '') AS broken_rules")
    )


def count_rule_violations(checked_df: DataFrame) -> DataFrame:
    """Count the rows that violate each rule as `n_rows`, including rules with no violations."""
    counts = checked_df.selectExpr(
        *(
            f"count_if(array_contains(broken_rules, '{rule}')) AS {rule}"
            for rule in RULES
        )
    )
    return counts.unpivot([], list(RULES), "rule_name", "n_rows")
