"""Inputs to the quality classifier: text units, heuristic labelling functions, and hashed features.

A unit is a whitespace-delimited word, a single character of a script written without spaces, or a chunk of a run that
is too long to be a word. This keeps the unit count roughly proportional to the amount of content, whatever the spacing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoopcast.llm.arrays import (
    GOLDEN_GAMMA,
    concatenated_ranges,
    hash_feature_indices,
    group_sums,
)
from hoopcast.llm.words import (
    UNSPACED_SCRIPTS,
    WIDE_PUNCTUATION,
    WIDE_SYMBOLS,
    TokenizedTexts,
    find_wide_characters,
)

FEATURE_BITS = 16
ABSTAIN, GOOD, JUNK = 0, 1, 2
MAX_WORD_BYTES = 60

LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, LINE_END, UNSPACED = (
    1 << bit for bit in range(7)
)
_PIECE_BYTES = 12


class TextUnits:
    """The units of a batch of texts, with character `classes`, lengths, and distances to their previous occurrences."""

    def __init__(self, texts: pa.Array) -> None:
        tokenized = TokenizedTexts.between_spaces(texts)
        byte_classes = _character_classes(tokenized.data)
        tokens = tokenized.cut_at(np.flatnonzero(byte_classes >= UNSPACED))
        overlong = np.flatnonzero(tokens.ends - tokens.starts > MAX_WORD_BYTES)
        n_pieces = (tokens.ends[overlong] - tokens.starts[overlong]) // _PIECE_BYTES
        piece_starts = np.repeat(
            tokens.starts[overlong], n_pieces
        ) + _PIECE_BYTES * concatenated_ranges(0 * overlong, n_pieces)
        self.words = words = tokens.cut_at(piece_starts)

        self.is_piece = np.zeros(len(words), bool)
        self.is_piece[np.searchsorted(words.starts, piece_starts)] = True
        self.opens_text = np.diff(words.text_numbers, prepend=-1) > 0
        self.classes = np.bitwise_or.reduceat(byte_classes, words.starts)
        data = words.data
        self.lengths = words.ends - words.starts - self._count(data >> 6 == 2)
        self.n_non_letters = self._count(
            byte_classes & (DIGIT | PUNCTUATION | SYMBOL) > 0
        )
        self.n_tripled = self._count(
            (data[:-2] == data[1:-1]) & (data[:-2] == data[2:]) & (data[:-2] > ord(" "))
        )

        # A single character of an unspaced script carries too little signal, so hash it with the previous unit.
        hashes = words.hashes()
        self.hashes = hashes + self.previous(hashes) * GOLDEN_GAMMA * self.has(UNSPACED)
        self.word_gap = self._gap(self.hashes)
        self.pair_gap = self._gap(
            self.previous(self.hashes) * GOLDEN_GAMMA + self.hashes
        )

    def has(self, classes: int) -> np.ndarray:
        return self.classes & classes > 0

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous unit's value for each unit, or zero at the start of a text."""
        return np.roll(values, 1) * ~self.opens_text

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes of each unit for which `byte_mask` is true."""
        return np.bincount(
            np.searchsorted(self.words.ends, np.flatnonzero(byte_mask), "right"),
            None,
            len(self.words),
        )

    def _gap(self, hashes: np.ndarray) -> np.ndarray:
        """Return the distance in units to each hash's previous occurrence in the same text, or infinity if none."""
        # Replace the low bits of each hash with its position, so a single sort groups a unit's occurrences in order.
        salted_hashes = hashes + self.words.text_numbers.view(np.uint64) * GOLDEN_GAMMA
        n_bits = len(hashes).bit_length()
        keys = np.sort(
            salted_hashes >> n_bits << n_bits | np.arange(len(hashes), dtype=np.uint64)
        )
        positions = (keys & ((1 << n_bits) - 1)).view(np.int64)
        repeats = np.flatnonzero(np.diff(keys >> n_bits) == 0)
        gaps = np.full(len(hashes), np.inf, np.float32)
        gaps[positions[repeats + 1]] = positions[repeats + 1] - positions[repeats]
        return gaps


class LabellingFunction(NamedTuple):
    """Labels a text by its ratio of flagged units or characters: good up to `good_until`, junk from `junk_from`.

    `doubt` is a pseudocount that smooths the ratio towards the midpoint of the two thresholds, so short texts need
    stronger evidence.
    """

    name: str
    flags: Callable[[TextUnits], np.ndarray]
    good_until: float
    junk_from: float
    doubt: int = 4
    counts_characters: bool = False


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", lambda u: u.has(SYMBOL), 0.1, 0.25, doubt=12),
    LabellingFunction(
        "not_letters_only",
        lambda u: u.has(SYMBOL | DIGIT | PUNCTUATION),
        0.35,
        0.45,
        doubt=24,
    ),
    LabellingFunction("no_lower_case", lambda u: ~u.has(LOWER), 0.15, 0.3),
    LabellingFunction(
        "not_prose", lambda u: ~u.has(LOWER) | u.has(SYMBOL | DIGIT), 0.2, 0.3, doubt=16
    ),
    LabellingFunction(
        "no_function_words",
        lambda u: (u.classes % UNSPACED != LOWER) | (u.lengths > 3),
        0.9,
        0.95,
        doubt=16,
    ),
    LabellingFunction("stutter", lambda u: u.word_gap <= 2, 0.1, 0.25),
    LabellingFunction("recurring_words", lambda u: u.word_gap <= 16, 0.3, 0.45),
    LabellingFunction("recurring_pairs", lambda u: u.pair_gap <= 16, 0.15, 0.3),
    LabellingFunction("looping_passages", lambda u: u.pair_gap <= 256, 0.3, 0.5),
    LabellingFunction("small_vocabulary", lambda u: u.word_gap <= 64, 0.5, 0.65),
    LabellingFunction(
        "few_letters", lambda u: u.n_non_letters, 0.15, 0.35, counts_characters=True
    ),
    LabellingFunction(
        "held_keys", lambda u: u.n_tripled, 0.05, 0.3, counts_characters=True
    ),
    LabellingFunction(
        "long_words",
        lambda u: u.lengths * (u.is_piece | (u.lengths > 25)),
        0.3,
        0.7,
        counts_characters=True,
    ),
    LabellingFunction(
        "run_together",
        lambda u: u.lengths * u.is_piece,
        0.2,
        0.5,
        counts_characters=True,
    ),
)


def apply_labelling_functions(units: TextUnits) -> np.ndarray:
    """Return the label matrix: one row per text, with `ABSTAIN`, `GOOD` or `JUNK` for each of `LABELLING_FUNCTIONS`."""
    offsets, columns = units.words.offsets, []
    totals = {False: units.words.counts, True: group_sums(units.lengths, offsets)}
    for (
        _,
        flag_fn,
        good_threshold,
        junk_threshold,
        pseudocount,
        counts_characters,
    ) in LABELLING_FUNCTIONS:
        smoothed_counts = (
            group_sums(flag_fn(units), offsets)
            + pseudocount * (good_threshold + junk_threshold) / 2
        )
        ratio = smoothed_counts / (totals[counts_characters] + pseudocount)
        columns.append(
            np.select(
                [ratio <= good_threshold, ratio >= junk_threshold],
                [GOOD, JUNK],
                ABSTAIN,
            )
        )
    return np.stack(columns, axis=1).astype(np.int8)


def hashed_features(units: TextUnits) -> np.ndarray:
    """Return a column of feature indices per unit: identity, shape, class bigram, repeat distances, character stats."""
    # Give characters of unspaced scripts the shape of an ordinary word, so the corpus needs no examples of them.
    classes = units.classes.astype(np.uint16) % UNSPACED
    lengths = np.minimum(units.lengths + 2 * units.has(UNSPACED), 15)
    word_gap, pair_gap = (
        np.frexp(np.minimum(gap, 256))[1] for gap in (units.word_gap, units.pair_gap)
    )
    # Mask recent repeats, so repeating a good word does not raise the score.
    is_novel = (units.word_gap > 2) & (units.pair_gap > 16)
    families = (
        units.hashes * (is_novel & ~units.is_piece),
        (classes << 4 | lengths * ~units.is_piece) * is_novel,
        (classes << 8 | units.previous(classes)) * is_novel,
        word_gap << 4 | pair_gap,
        word_gap,
        np.minimum(units.n_non_letters, 3) << 2
        | (units.n_tripled > 0) << 1
        | units.is_piece,
    )
    return np.stack(
        [
            hash_feature_indices(values, family, FEATURE_BITS)
            for family, values in enumerate(families)
        ]
    )


def _character_classes(data: np.ndarray) -> np.ndarray:
    """Return each character's class at its first byte. Non-ASCII letters of any script count as lower case."""
    table = np.full(256, SYMBOL, np.uint8)
    table[0xC0:] = table[ord("a") : ord("z") + 1] = LOWER
    table[ord("A") : ord("Z") + 1] = UPPER
    table[ord("0") : ord("9") + 1] = DIGIT
    table[list(b".,;:!?'\"()-")] = PUNCTUATION
    table[0x80:0xC0] = table[list(b" \t\v\f\r")] = 0
    table[ord("\n")] = LINE_END
    classes = np.frombuffer(bytearray(data).translate(table), np.uint8)
    classes[1:][(data[1:] == ord("!")) & (data[:-1] == ord("!"))] = SYMBOL
    for ranges, char_class in (
        (WIDE_PUNCTUATION, PUNCTUATION),
        (WIDE_SYMBOLS, SYMBOL),
        (UNSPACED_SCRIPTS, UNSPACED | LOWER),
    ):
        classes[find_wide_characters(data, ranges)[0]] = char_class
    return classes
