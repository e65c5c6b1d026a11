"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A sentence's toxicity probability starts at zero and increases with the sum of its feature weights. Each toxic sentence
can independently make the document toxic (noisy-OR). Non-toxic sentences share one background term: a leak plus their
mean hazard. Using the mean instead of the sum keeps long, clean documents from being scored as toxic.

Features are hashed words and stems. Weights are non-negative, so padding a sentence with benign words cannot mask an
insult, and an L1 penalty suppresses features that only co-occur with toxicity by chance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from hoopcast.llm.arrays import (
    iter_equal_runs,
    hash_feature_indices,
    group_sums,
    iter_text_chunks,
)
from hoopcast.llm.fitting import bounded_sample, minimize
from hoopcast.llm.words import TokenizedTexts, is_ascii_space
from hoopcast.models.network import sigmoid
from hoopcast.session import ScratchScope, materialize

FEATURE_BITS = 24
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 24 << 20

_STEM_BYTES = (4, 5, 6, 7)
# Sum of feature weights at which a sentence's toxicity probability is about 0.5.
_TIPPING_POINT = 8.0
_INITIAL_LEAK = -3.0
# Scaled by the square root of the number of toxic examples, the rate at which chance co-occurrence grows.
_L1_PENALTY = 0.017
# Probability that one toxic sentence makes its document toxic. At 1, the first one would explain away all others.
_SUFFICIENCY_THRESHOLD = 0.8
# Multiplier for the mean hazard of non-toxic sentences in the background term. The mean is smoothed with
# `_BLANK_SENTENCES` zero-hazard pseudo-sentences.
_BACKGROUND_SENTENCES = 30
_BLANK_SENTENCES = 10
_SCORES_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with sparse hashed-feature weights and a leak, the baseline hazard of any document with words."""

    leak: float
    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1, and the toxic `sentences` for each row of `docs(doc_id, text)`.

        Each sentence is `(start, end, score)`, with code point offsets spanning its first through last word. Scores
        depend only on the text, which is never truncated; length alone neither raises a score nor masks toxicity.
        Null and empty texts score 0. Duplicate rows and null IDs are all scored, other columns are ignored, and empty
        input gives an empty result.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            table = np.zeros(1 << FEATURE_BITS, np.float32)
            table[self.features] = self.weights
            return pa.concat_arrays(
                [
                    self._scores(chunk, table, sentence_threshold)
                    for chunk in iter_text_chunks(texts)
                ]
            )

        scored = docs.select(
            "doc_id", arrow_udf(score_batch, _SCORES_SCHEMA)("text").alias("scores")
        )
        return scored.select("doc_id", "scores.*")

    def _scores(
        self, texts: pa.Array, weight_table: np.ndarray, threshold: float
    ) -> pa.StructArray:
        words = TokenizedTexts.normalized(texts)
        bounds = _sentence_bounds(words)
        probs = _sentence_probabilities(
            group_sums(weight_table[_hash_word_features(words)].sum(axis=0), bounds)
        )
        doc_offsets = np.searchsorted(bounds, words.offsets)
        doc_indices = words.text_numbers[bounds[:-1]]
        hazards = _hazard_weights(probs, doc_indices) * -np.log1p(
            -_SUFFICIENCY_THRESHOLD * probs
        )
        scores = -np.expm1(
            -self.leak * (words.counts > 0) - group_sums(hazards, doc_offsets)
        )

        flagged = np.flatnonzero(probs >= threshold)
        flagged_doc_indices = np.searchsorted(doc_offsets, flagged, side="right") - 1
        spans = np.stack(
            [words.starts[bounds[flagged]], words.ends[bounds[flagged + 1] - 1]]
        )
        for run in iter_equal_runs(flagged_doc_indices):
            spans[:, run] = words.code_points(
                flagged_doc_indices[run.start], spans[:, run]
            )
        sentences = pa.StructArray.from_arrays(
            [*spans, probs[flagged]], ["start", "end", "score"]
        )
        sentences_per_doc = pa.ListArray.from_arrays(
            np.searchsorted(flagged, doc_offsets), sentences
        )
        return pa.StructArray.from_arrays(
            [scores, sentences_per_doc], ["score", "sentences"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a toxicity model on `docs(doc_id, text)` and `labels(doc_id, toxic)`.

    Training uses a stratified sample of at most `max_documents` labelled documents and `max_bytes` of text. Each class
    gets half of both limits and is reweighted to its true proportion. Null labels and IDs are ignored, and a document
    with conflicting labels is treated as toxic. With no toxic examples, the model scores every document as non-toxic.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    with ScratchScope(docs.sparkSession):
        labelled = materialize(
            valid_labels.groupBy("doc_id").agg(
                F.max(col("toxic").cast("int")).alias("toxic")
            )
        )
        class_counts = dict(labelled.groupBy("toxic").count().collect())
        filters = [col("toxic") == label for label in (0, 1)]
        clean, toxic = (
            labelled.filter(c).orderBy(xxhash64("doc_id")).limit(max_documents // 2)
            for c in filters
        )
        sampled_docs = materialize(
            docs.select("doc_id", "text").join(broadcast(clean.union(toxic)), "doc_id")
        )
        texts = [
            bounded_sample(
                sampled_docs.filter(c).select("text"),
                "text",
                max_documents // 2,
                max_bytes // 2,
            )["text"]
            for c in filters
        ]
    return _fit_noisy_or(
        *texts, toxic_share=class_counts.get(1, 0) / max(1, sum(class_counts.values()))
    )


def _sentence_probabilities(weight_sums: np.ndarray) -> np.ndarray:
    """Return each sentence's toxicity probability, which is exactly zero when its feature weights sum to zero."""
    return np.where(
        weight_sums > 0,
        sigmoid(weight_sums - _TIPPING_POINT) - sigmoid(-_TIPPING_POINT),
        0,
    )


def _hazard_weights(probs: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return each sentence's hazard weight: 1 if it is toxic, otherwise its weight in the background term."""
    is_clean = probs < 0.5
    n_clean = np.bincount(doc_indices, is_clean)[doc_indices]
    return np.where(is_clean, _BACKGROUND_SENTENCES / (n_clean + _BLANK_SENTENCES), 1)


def _sentence_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count.

    A sentence ends at a newline, or at `.`, `!` or `?` followed by ASCII whitespace.
    """
    data = words.data
    is_end = data == ord("\n")
    is_end[:-1] |= ((data == ord(".")) | (data == ord("!")) | (data == ord("?")))[
        :-1
    ] & is_ascii_space(data[1:])
    return np.unique(np.searchsorted(words.starts, np.flatnonzero(is_end)))


def _hash_word_features(words: TokenizedTexts) -> np.ndarray:
    """Return one column of hashed feature indices per word, covering the whole word and its byte-prefix stems.

    Stems are shared across inflected forms. Each stem also encodes whether the word is longer than the prefix, because
    a toxic word may start with a benign one.
    """
    prefixes = words.heads()
    lengths = words.ends - words.starts
    stems = {
        size: (prefixes & ((1 << 8 * size) - 1)) << 1 | (lengths > size)
        for size in _STEM_BYTES
    }
    families = {0: words.hashes()} | stems
    return np.stack(
        [
            hash_feature_indices(values, family, FEATURE_BITS)
            for family, values in families.items()
        ]
    )


def _document_frequencies(texts: pa.ChunkedArray) -> np.ndarray:
    counts = np.zeros(1 << FEATURE_BITS, np.min_scalar_type(len(texts)))
    for words in map(TokenizedTexts.normalized, iter_text_chunks(texts)):
        pairs = np.sort(
            words.text_numbers << FEATURE_BITS | _hash_word_features(words), axis=None
        )
        np.add.at(
            counts,
            pairs[np.diff(pairs, prepend=-1) > 0] % (1 << FEATURE_BITS),
            counts.dtype.type(1),
        )
    return counts


def _fit_noisy_or(
    clean: pa.ChunkedArray, toxic: pa.ChunkedArray, toxic_share: float
) -> ToxicityModel:
    # Select only features that are markedly more frequent in toxic documents.
    clean_counts = _document_frequencies(clean)
    toxic_counts = _document_frequencies(toxic)
    features = np.flatnonzero(toxic_counts >= 2)
    features = features[
        toxic_counts[features] / len(toxic)
        > 3 * (clean_counts[features] / max(1, len(clean)))
    ]
    if not len(features):
        return ToxicityModel(0.0, features, np.zeros(0))

    sentence_indices, feature_indices, doc_indices = _feature_occurrences(
        [clean, toxic], features
    )
    is_toxic = np.repeat([False, True], [len(clean), len(toxic)])
    sample_weights = np.where(
        is_toxic, 1.0, (1 - toxic_share) / toxic_share * len(toxic) / max(1, len(clean))
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        """Return the gradient of the L1-penalised document cross-entropy with respect to the weights and log leak."""
        weight_sums = np.bincount(
            sentence_indices, params[feature_indices], len(doc_indices)
        )
        leak = np.exp(params[-1])
        probs = _sentence_probabilities(weight_sums)
        sigmoids = sigmoid(weight_sums - _TIPPING_POINT)
        scales = _hazard_weights(probs, doc_indices)
        clean_probs = 1 - _SUFFICIENCY_THRESHOLD * probs
        hazards = leak + np.bincount(
            doc_indices, scales * -np.log(clean_probs), len(is_toxic)
        )
        doc_grad = sample_weights * np.where(
            is_toxic, -1 / np.expm1(np.minimum(hazards, 50)), 1
        )
        logit_grad = (
            doc_grad[doc_indices]
            * scales
            * _SUFFICIENCY_THRESHOLD
            * sigmoids
            * (1 - sigmoids)
            / clean_probs
        )
        weight_grad = np.bincount(
            feature_indices, logit_grad[sentence_indices], len(features)
        )
        return np.append(
            weight_grad + _L1_PENALTY * math.sqrt(len(toxic)), leak * doc_grad.sum()
        )

    # Initialise the weights to 1. At 0, the sigmoid is saturated and the L1 penalty would dominate the gradient.
    initial = np.append(np.ones(len(features)), _INITIAL_LEAK)
    lower = np.append(np.zeros(len(features)), -30)
    params = minimize(compute_gradient, initial, steps=200, step_size=0.5, lower=lower)
    is_nonzero = params[:-1] > 0
    return ToxicityModel(
        math.exp(params[-1]), features[is_nonzero], params[:-1][is_nonzero]
    )


def _feature_occurrences(
    samples: list[pa.ChunkedArray], features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each feature occurrence's sentence index and index in `features`, and each sentence's document index."""
    is_selected = np.zeros(1 << FEATURE_BITS, bool)
    is_selected[features] = True
    parts, n_sentences, n_documents = [], 0, 0
    for words in (
        TokenizedTexts.normalized(chunk)
        for texts in samples
        for chunk in iter_text_chunks(texts)
    ):
        buckets = _hash_word_features(words)
        bounds = _sentence_bounds(words)
        family_indices, word_indices = np.nonzero(is_selected[buckets])
        sentence_indices = (
            n_sentences + np.searchsorted(bounds, word_indices, side="right") - 1
        )
        doc_indices = n_documents + words.text_numbers[bounds[:-1]]
        parts.append(
            (
                sentence_indices,
                np.searchsorted(features, buckets[family_indices, word_indices]),
                doc_indices,
            )
        )
        n_sentences = n_sentences + len(doc_indices)
        n_documents = n_documents + len(words.counts)
    return tuple(np.concatenate(arrays) for arrays in zip(*parts))
