"""Scoring and training for a logistic model that predicts whether an HTML token is main content."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from hoopcast.llm.arrays import range_coverage_sums, sizes_to_offsets
from hoopcast.llm.fitting import minimize
from hoopcast.llm.html_features import (
    PART,
    INITIAL_WEIGHTS,
    Features,
    element_features,
    classify_extents,
    marks_article,
    token_features,
    mask_article_markers,
    mask_element_names,
)
from hoopcast.llm.html_tokens import WORDS, Page
from hoopcast.models.network import sigmoid

# Cap on the positive score a token gets from its ancestors, so that nested articles cannot outweigh an advert.
MAX_SUPPORT = 5.0
# A token is penalised by this multiple of the extra positive score of frames on its page that do not contain it.
COMPETITION_FACTOR = 1.5
# A token is boilerplate, regardless of position, if the combined score of its ancestors is below this threshold.
BOILERPLATE_THRESHOLD = -3.5

_PAGE_WEIGHT = 20
# Name features are site-specific, so they are only weakly regularised. The other features must generalise across
# sites, however many pages a single site contributes.
_NAME_PENALTY = 0.05
_PENALTY_PER_PAGE = 0.15


class LabelledPage(NamedTuple):
    """A page with per-token content labels and a mask of which labels are known."""

    page: Page
    is_content: np.ndarray
    is_known: np.ndarray


class SparseFeatureMatrix:
    """A sparse matrix with deduplicated row storage. Unseen feature names are added to `columns` in place."""

    def __init__(
        self,
        rows: Iterable[tuple],
        extract_features: Callable[[tuple], Features],
        columns: dict[str, int],
    ) -> None:
        row_to_id: dict[tuple, int] = {}
        self.kinds = np.array(
            [row_to_id.setdefault(row, len(row_to_id)) for row in rows], np.int64
        )
        cells = [
            (row_id, columns.setdefault(name, len(columns)), value)
            for row, row_id in row_to_id.items()
            for name, value in extract_features(row)
        ]
        cell_rows, cell_columns, self.values = np.array(cells).reshape(-1, 3).T
        self.n_kinds = len(row_to_id)
        self.cell_kinds = cell_rows.astype(int)
        self.columns = cell_columns.astype(int)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.cell_kinds, weights[self.columns] * self.values, self.n_kinds
        )[self.kinds]

    def transposed_times(self, row_grads: np.ndarray, n_columns: int) -> np.ndarray:
        unique_row_grads = np.bincount(self.kinds, row_grads, self.n_kinds)
        return np.bincount(
            self.columns, unique_row_grads[self.cell_kinds] * self.values, n_columns
        )


class PageFeatures:
    """Feature matrices for a batch of pages with concatenated tokens. Page `p` starts at token `offsets[p]`."""

    def __init__(self, pages: Sequence[Page]) -> None:
        extents = [classify_extents(page) for page in pages]
        self.columns: dict[str, int] = {}
        self.tokens = SparseFeatureMatrix(
            chain(*map(token_features, pages, extents)),
            _to_binary_features,
            self.columns,
        )
        elements = [element for page in pages for element in page.elements]
        self.is_frame = np.fromiter(chain(*extents), int) != PART
        element_keys = (
            (element.tag, element.names, element.is_hidden, extent)
            for element, extent in zip(elements, chain(*extents))
        )
        self.elements = SparseFeatureMatrix(
            element_keys, lambda key: element_features(*key), self.columns
        )

        self.offsets = sizes_to_offsets([len(page.tokens) for page in pages])
        page_indices = np.repeat(
            np.arange(len(pages)), [len(page.elements) for page in pages]
        )
        self.page_bounds = self.offsets[page_indices], self.offsets[page_indices + 1]
        bounds = (
            np.array([(element.start, element.stop) for element in elements], np.int64)
            .reshape(-1, 2)
            .T
        )
        self.bounds = bounds + self.offsets[page_indices]

    def vector(self, weights: Mapping[str, float]) -> np.ndarray:
        return np.array([weights.get(name, 0) for name in self.columns], float)

    def log_odds(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's log-odds of being content, and a boilerplate mask."""
        (
            _,
            positive_scores,
            negative_scores,
            page_frame_scores,
            ancestor_frame_scores,
        ) = self._sums(weights)
        context_scores = np.minimum(positive_scores, MAX_SUPPORT) + negative_scores
        competing_scores = np.maximum(
            page_frame_scores.clip(0, MAX_SUPPORT)
            - ancestor_frame_scores.clip(0, MAX_SUPPORT),
            0,
        )
        return (
            self.tokens.times(weights)
            + context_scores
            - COMPETITION_FACTOR * competing_scores,
            context_scores < BOILERPLATE_THRESHOLD,
        )

    def gradient(self, weights: np.ndarray, logit_grads: np.ndarray) -> np.ndarray:
        """Backpropagate loss gradients from the log-odds to the weights, holding the competition penalty constant."""
        element_scores, positive_scores, *_ = self._sums(weights)
        prefix_sums = (
            np.append(0, np.cumsum(grads))
            for grads in (logit_grads, logit_grads * (positive_scores < MAX_SUPPORT))
        )
        total_grads, below_cap_grads = (
            sums[self.bounds[1]] - sums[self.bounds[0]] for sums in prefix_sums
        )
        element_grads = self.elements.transposed_times(
            np.where(element_scores > 0, below_cap_grads, total_grads), len(weights)
        )
        return self.tokens.transposed_times(logit_grads, len(weights)) + element_grads

    def _sums(self, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        # Multiples of 1/1024 sum exactly in floating point, so a page's result does not depend on the preceding pages.
        element_scores = np.rint(1024 * self.elements.times(weights)) / 1024
        n_tokens = self.offsets[-1]
        ancestor_sums = (
            range_coverage_sums(n_tokens, *self.bounds, scores)
            for scores in (np.maximum(element_scores, 0), np.minimum(element_scores, 0))
        )
        frame_sums = (
            range_coverage_sums(n_tokens, *bounds, element_scores * self.is_frame)
            for bounds in (self.page_bounds, self.bounds)
        )
        return element_scores, *ancestor_sums, *frame_sums


def labelled_by_span(page: Page, start: int, end: int) -> LabelledPage:
    """Label tokens as content if their code point offset in the markup is in `[start, end)`."""
    is_content = np.array(
        [start <= token.position < end for token in page.tokens], bool
    )
    return LabelledPage(page, is_content, np.ones_like(is_content))


def labelled_by_mark(page: Page) -> LabelledPage | None:
    """Label the marked article as content, or return None if no article has most non-link, non-boilerplate words.

    Article markers are then masked to prevent label leakage, so that the model must rely on the other features.
    Suspected boilerplate inside the article is left unlabelled.
    """
    features = PageFeatures([page])
    _, is_boilerplate = features.log_odds(features.vector(INITIAL_WEIGHTS))
    word_offsets = sizes_to_offsets(
        np.array([token.count * (token.kind == WORDS) for token in page.tokens], int)
        * ~is_boilerplate
    )
    candidates = (
        element
        for element in page.elements
        if 2 * (word_offsets[element.stop] - word_offsets[element.start])
        > word_offsets[-1]
    )
    article = min(
        filter(marks_article, candidates),
        key=lambda element: (element.tag != "article", element.tag != "main"),
        default=None,
    )
    if article is None:
        return None
    is_content = np.zeros(len(page.tokens), bool)
    is_content[article.start : article.stop] = True
    return LabelledPage(
        mask_article_markers(page), is_content, ~(is_content & is_boilerplate)
    )


def fit_weights(examples: Sequence[LabelledPage]) -> dict[str, float]:
    """Minimise token cross-entropy, weighting pages equally, with L2 regularisation towards `INITIAL_WEIGHTS`.

    The training set is augmented with a name-masked copy of each page, so that the other features learn to identify
    content on their own.
    """
    if not examples:
        return INITIAL_WEIGHTS
    examples = [
        *examples,
        *(
            example._replace(page=mask_element_names(example.page))
            for example in examples
        ),
    ]
    features = PageFeatures([example.page for example in examples])
    targets = np.concatenate([example.is_content for example in examples])
    sample_weights = np.concatenate(
        [_compute_sample_weights(example) for example in examples]
    )
    initial_weights = features.vector(INITIAL_WEIGHTS)
    is_name_feature = np.array(["name " in name for name in features.columns], bool)
    penalties = np.where(
        is_name_feature, _NAME_PENALTY, _PENALTY_PER_PAGE * len(examples)
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = sample_weights * (sigmoid(features.log_odds(weights)[0]) - targets)
        return features.gradient(weights, errors) + penalties * (
            weights - initial_weights
        )

    return INITIAL_WEIGHTS | dict(
        zip(
            features.columns,
            minimize(
                compute_gradient, initial_weights, steps=60, step_size=0.4
            ).tolist(),
        )
    )


def _compute_sample_weights(example: LabelledPage) -> np.ndarray:
    raw_weights = (
        np.sqrt([token.count if token.text else 1 for token in example.page.tokens])
        * example.is_known
    )
    return _PAGE_WEIGHT * raw_weights / max(1, raw_weights.sum())


def _to_binary_features(names: tuple[str, ...]) -> Features:
    return tuple((name, 1.0) for name in names)
