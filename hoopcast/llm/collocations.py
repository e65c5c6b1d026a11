"""Find collocations: phrases of strongly associated words, such as names, terms and fixed expressions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, row_number

from hoopcast.llm.frequent_phrases import BLOCK_BYTES, frequent_phrases
from hoopcast.session import ScratchScope, session_settings

SCORE_SCALE = 1_000_000

_MIN_SCORE_SPLIT_SQL = f"""
array_min(transform(heads, (l, k) -> named_struct(
    'score', CAST(f AS decimal(20)) * {2 * SCORE_SCALE} DIV (l + tails[k]), 'k', k, 'l', l, 'r', tails[k])))"""


@dataclass(frozen=True)
class CollocationRule:
    """Thresholds for candidate phrases, which have 2 to `max_words` words and occur at least `min_count` times.

    A candidate is a fragment if a longer candidate containing it has at least `fragment_percent` percent of its count.
    """

    min_count: int = 30
    max_words: int = 4
    fragment_percent: int = 80

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError(
                "A collocation occurs at least once and has at least two words"
            )


def find_collocations(
    docs: DataFrame,
    rule: CollocationRule = CollocationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `lang`, `phrase`, `a`, `l`, `r`, `n` and `score` for each non-fragment candidate in `docs(text, lang)`.

    `a` is the phrase count and `n` is the total word count for its language. Each phrase is scored by its
    lowest-scoring split, taking the first on ties: `l` and `r` are the counts of the two parts, and `score` is the
    Dice coefficient `2 * a / (l + r)` in millionths, rounded down using exact arithmetic.

    A null language becomes "und". Null and empty texts contribute no words, while long texts and duplicate rows are
    counted in full. Other columns are ignored, and empty input returns an empty result.
    """
    totals, (_, *candidates) = frequent_phrases(
        docs, rule.min_count, rule.max_words, block_bytes
    )
    non_fragments = [
        _drop_subsumed_phrases(*pair, rule.fragment_percent)
        for pair in pairwise(candidates)
    ]
    scored = reduce(DataFrame.unionByName, non_fragments, candidates[-1]).withColumn(
        "cut", expr(_MIN_SCORE_SPLIT_SQL)
    )
    return scored.join(totals, "lang").selectExpr(
        "lang",
        "array_join(words, ' ') AS phrase",
        "f AS a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
    )


def top_collocations(
    docs: DataFrame, per_language: int, rule: CollocationRule = CollocationRule()
) -> DataFrame:
    """Return the top `per_language` results of `find_collocations` for each language, with a 1-based `rank`.

    Score ties are broken by descending frequency, then by phrase in UTF-8 byte order.
    """
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("score"), desc("a"), "phrase")
    )
    # For limits up to this threshold, each task keeps only its local top phrases before the shuffle by language.
    group_limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(per_language)
    }
    with ScratchScope(docs.sparkSession) as scope:
        collocations = find_collocations(docs, rule)
        top_ranked = collocations.withColumn("rank", rank).filter(
            col("rank") <= per_language
        )
        with session_settings(docs.sparkSession, group_limit_conf):
            return scope.keep(
                top_ranked.select(
                    "lang", col("rank").cast("long"), *collocations.columns[1:]
                )
            )


def _drop_subsumed_phrases(
    phrases: DataFrame, longer_phrases: DataFrame, fragment_percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least `fragment_percent` percent of their count.

    Counts never increase as a phrase grows, so it is enough to check phrases that are one word longer.
    """
    extensions = longer_phrases.select(
        explode(array("prefix", "suffix")).alias("id"), "f"
    )
    max_extension_counts = extensions.groupBy("id").agg(
        F.max("f").cast("decimal(20)").alias("extended")
    )
    is_not_subsumed = f"extended IS NULL OR 100 * extended < {fragment_percent} * CAST(f AS decimal(20))"
    return (
        phrases.join(max_extension_counts, "id", "left")
        .filter(is_not_subsumed)
        .drop("extended")
    )
