"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopcast.llm.arrays import (
    GOLDEN_GAMMA,
    concatenated_ranges,
    sizes_to_offsets,
    mix64,
    utf8_bytes,
)

# Code point ranges of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)
# General, East Asian and full-width punctuation.
WIDE_PUNCTUATION = (
    (0x2000, 0x206F),
    (0x3000, 0x303F),
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
)
# Arrows, box drawing and other symbols, the Private Use Area, the replacement character, and emoji.
WIDE_SYMBOLS = (
    (0x2070, 0x2FFF),
    (0xE000, 0xF8FF),
    (0xFFFD, 0xFFFD),
    (0x1F000, 0x1FAFF),
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def is_in_charset(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def find_wide_characters(
    data: np.ndarray, ranges: Sequence[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and byte lengths of the characters in `TokenizedTexts.data` that fall within `ranges`.

    Only code points above U+07FF are matched.
    """
    starts = np.flatnonzero(data >= 0xE0)
    lead, *rest = (data[starts + offset].astype(np.int32) for offset in range(4))
    sizes = 3 + (lead >= 0xF0)
    code_points = (
        (lead & 15) << 18 | (rest[0] & 63) << 12 | (rest[1] & 63) << 6 | rest[2] & 63
    ) >> 6 * (4 - sizes)
    in_range = np.any(
        [(low <= code_points) & (code_points <= high) for low, high in ranges], axis=0
    )
    return starts[in_range], sizes[in_range]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as word spans over one byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `offsets[t]` to `offsets[t + 1]` (exclusive).
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace, preserving case and punctuation."""
        data, text_starts = _concat_text_bytes(texts)
        return cls._from_mask(data, text_starts, ~is_ascii_space(data))

    @classmethod
    def lowered_between(cls, texts: pa.Array, separators: bytes) -> TokenizedTexts:
        """Lowercase A-Z and split on newlines and the given ASCII separators."""
        data, text_starts = _concat_text_bytes(texts)
        lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
        return cls._from_mask(
            lowercased, text_starts, ~is_in_charset(data, separators + b"\n")
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase the texts and split them into alphanumeric tokens."""
        data, text_starts = _concat_text_bytes(pc.utf8_lower(texts))
        in_word = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )
        # Treat Latin-1 controls, punctuation and symbols (U+0080 to U+00BF) as separators.
        latin1_starts = np.flatnonzero(data == 0xC2)
        wide_positions = concatenated_ranges(
            *find_wide_characters(data, WIDE_PUNCTUATION + WIDE_SYMBOLS)
        )
        in_word[np.concatenate([latin1_starts, latin1_starts + 1, wide_positions])] = (
            False
        )
        return cls._from_mask(data, text_starts, in_word)

    @classmethod
    def _from_mask(
        cls, data: np.ndarray, text_starts: np.ndarray, in_word: np.ndarray
    ) -> TokenizedTexts:
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def cut_at(self, positions: np.ndarray) -> TokenizedTexts:
        """Split words at the given byte positions in `data`, ignoring positions that are not inside a word."""
        if not len(positions):
            return self
        splits = np.unique(positions)
        splits = splits[
            np.searchsorted(self.starts, splits)
            > np.searchsorted(self.ends, splits, side="right")
        ]
        starts, ends = (
            np.sort(np.append(bounds, splits)) for bounds in (self.starts, self.ends)
        )
        return TokenizedTexts(
            self.data,
            self.text_starts,
            starts,
            ends,
            np.searchsorted(starts, self.text_starts),
        )

    def with_unspaced_scripts_split(self) -> TokenizedTexts:
        """Split each character in `UNSPACED_SCRIPTS` into a separate word."""
        starts, sizes = find_wide_characters(self.data, UNSPACED_SCRIPTS)
        return self.cut_at(np.append(starts, starts + sizes))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            2 * len(self), pa.py_buffer(bounds), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        return self._load(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = self.heads()
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_blocks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        block = concatenated_ranges(np.ones(len(long_words), np.int64), n_blocks)
        word = np.repeat(long_words, n_blocks)
        tails = mix64(
            self._load(self.starts[word] + 8 * block, self.ends[word])
            + block.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_words] += np.add.reduceat(tails, sizes_to_offsets(n_blocks)[:-1])
        return mix64(hashes)

    def code_points(self, text_index: int, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in `data` to code point offsets from the start of the given text."""
        start, stop = self.text_starts[text_index : text_index + 2]
        continuations = np.flatnonzero(self.data[start:stop] >> 6 == 2)
        return positions - start - np.searchsorted(continuations, positions - start)

    def _load(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def _concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and text start offsets, with a newline before each text and eight at the end."""
    data, offsets = utf8_bytes(texts)
    parts = [
        data[start:stop]
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]
    return np.frombuffer(
        b"\n".join([b"", *parts, b"\n" * 7]), np.uint8
    ), offsets + np.arange(1, len(offsets) + 1)
