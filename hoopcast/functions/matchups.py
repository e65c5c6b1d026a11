"""Build and parse matchup IDs: `season_low_high` with the numerically lower team ID first, e.g. `2025_9_10`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, split, when

FORECAST_SEASON = 2025

# Up to 18 ASCII digits without leading zeros, so each number fits in a bigint and has a unique representation.
_NUMBER_PATTERN = "(?:0|[1-9][0-9]{0,17})"
_MATCHUP_ID_PATTERN = rf"\A{_NUMBER_PATTERN}_{_NUMBER_PATTERN}_{_NUMBER_PATTERN}\z"


def matchup_id(
    season: Column | int, team1: Column | str = "team1", team2: Column | str = "team2"
) -> Column:
    """Build a matchup ID from already ordered teams. Return null if any part is null."""
    return concat(lit(season), lit("_"), team1, lit("_"), team2)


def parse_matchup_id(identifier: Column) -> Column:
    """Parse an ID into an array of its three numbers, in their original order. Return null if it is malformed."""
    return when(
        identifier.rlike(_MATCHUP_ID_PATTERN),
        split(identifier, "_").cast("array<bigint>"),
    )
