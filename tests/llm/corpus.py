"""Helpers for building small synthetic text corpora in tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopcast.session import create_local_dataframe

# Output and intermediate column names used by the operators, plus two names that Spark treats specially.
CLASHING_NAMES = (
    "block component_id content count digest document draw fingerprint kept key matches node origin part position rank "
    "removed row score scores share size spans start task _metadata with.dot"
).split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ö ñá".split()
_FUNCTION_WORDS = "the of and to in is a it on as".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    words, starts_sentence = [], True
    for _ in range(n_words):
        word = (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.1
        words.append(
            word + (rng.choice([". ", ". ", ".\n"]) if starts_sentence else " ")
        )
    return "".join(words).strip()


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from `rows` with an extra column for each name in `CLASHING_NAMES`."""
    return create_local_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(CLASHING_NAMES, lit("extra"))
    )


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
