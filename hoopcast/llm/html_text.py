"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A page is a sequence of word and tag tokens. Weights learned from labelled pages give each token a probability of being
content. Words score a power of that probability and tags score its logarithm, so words are positive and tags negative
(only slightly for tags common in articles). A single scan then finds the highest-scoring contiguous region.

Adverts and forms can also appear mid-article. Elements classified as boilerplate therefore score zero apart from their
two outer tags, so that a region can span them, and are excluded from the output text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hoopcast.llm.arrays import iter_text_chunks
from hoopcast.llm.fitting import bounded_sample
from hoopcast.llm.html_features import INITIAL_WEIGHTS
from hoopcast.llm.html_tokens import Token, tokenize
from hoopcast.llm.html_weights import (
    PageFeatures,
    labelled_by_mark,
    labelled_by_span,
    fit_weights,
)

MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_BYTES = 16 << 20
# Exponent on word probabilities, so that many low-confidence words do not outweigh a few high-confidence ones.
WORD_POWER = 3

# Python refuses to parse integers with thousands of digits. Eight digits are enough to detect an invalid code point.
_NUMERIC_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class TokenWeights:
    """Token and element feature weights, keyed by feature name. Defaults to the untrained `INITIAL_WEIGHTS`."""

    weights: Mapping[str, float] = field(default_factory=INITIAL_WEIGHTS.copy)

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = MAX_TRAINING_PAGES,
        max_bytes: int = MAX_TRAINING_BYTES,
    ) -> TokenWeights:
        """Fit the weights on a sample of `pages(html)`, capped at `max_pages` and `max_bytes`.

        If `pages` has integer columns `content_start` and `content_end` (code point offsets into the HTML), they supply
        the labels. Otherwise, labels are derived from article markers such as `<article>` or `<main>`, which are masked
        to prevent label leakage.
        """
        span_cols = ["content_start", "content_end"]
        has_spans = all(
            dict(pages.dtypes).get(name) in ("int", "bigint") for name in span_cols
        )
        training_df = pages.select("html", *(span_cols if has_spans else [])).dropna()
        label_page = labelled_by_span if has_spans else labelled_by_mark
        rows = (
            row.values()
            for row in bounded_sample(
                training_df, "html", max_pages, max_bytes
            ).to_pylist()
        )
        return cls(
            fit_weights(
                [
                    page
                    for markup, *span in rows
                    if (page := label_page(tokenize(markup), *span))
                ]
            )
        )

    def main_text(self, markup: str) -> str:
        """Return the text of the highest-scoring region, one block per line."""
        return self.main_texts([markup])[0]

    def main_texts(self, markups: Iterable[str]) -> list[str]:
        pages = [tokenize(markup) for markup in markups]
        features = PageFeatures(pages)
        log_odds, is_boilerplate = features.log_odds(features.vector(self.weights))
        word_counts = np.array(
            [
                token.count if token.text else -1
                for page in pages
                for token in page.tokens
            ]
        )
        log_probs = -np.logaddexp(0, -log_odds)
        scores = (
            np.where(
                word_counts < 0, log_probs, word_counts * np.exp(WORD_POWER * log_probs)
            )
            * ~is_boilerplate
        )
        return [
            _extract_best_region_text(
                page.tokens,
                scores[start:stop].tolist(),
                is_boilerplate[start:stop].tolist(),
            )
            for page, (start, stop) in zip(pages, pairwise(features.offsets))
        ]


def extract_main_text(
    pages: DataFrame, weights: TokenWeights | None = None
) -> DataFrame:
    """Replace `html` in `pages(html, ...)` with the extracted main `text`. Fit `weights` on `pages` if not provided.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null or empty HTML, or a page without content, yields an empty string. Long pages are not truncated, malformed
    markup is parsed leniently, and ties between regions go to the first. Duplicate rows are preserved. Other columns
    pass through, including nulls, except that an existing `text` column is replaced. Empty input gives empty output.
    """
    model = weights or TokenWeights.fit(pages.select("html"))

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                text
                for chunk in iter_text_chunks(documents)
                for text in model.main_texts(chunk.to_pylist())
            ]
        )

    return (
        pages.drop("text")
        .withColumn("text", arrow_udf(extract_batch, "string")("html"))
        .drop("html")
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_sum = 0.0
    best_bounds = (0, 0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_bounds = (start, position + 1)
    return best_bounds


def _extract_best_region_text(
    tokens: Sequence[Token], scores: Sequence[float], is_boilerplate: Sequence[bool]
) -> str:
    start, stop = find_max_subarray(scores)
    # Expand the region to block boundaries if it starts or ends mid-block, e.g. at a link.
    while 0 < start < stop and not tokens[start - 1].breaks_block:
        start -= 1
    while start < stop < len(tokens) and not tokens[stop].breaks_block:
        stop += 1

    blocks: list[list[str]] = [[]]
    for token, is_skipped in zip(tokens[start:stop], is_boilerplate[start:stop]):
        if token.breaks_block:
            blocks.append([])
        elif not is_skipped:
            blocks[-1].append(
                html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", token.text))
            )
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
