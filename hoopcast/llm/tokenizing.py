"""Batch text-to-token-ID encoding that passes each distinct word to the `tokenizers` library only once."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hoopcast.llm.arrays import (
    concatenated_ranges,
    sizes_to_offsets,
    iter_text_chunks,
    utf8_bytes,
)
from hoopcast.llm.words import is_ascii_space

# The `tokenizers` library is fastest on strings of a few kilobytes.
_BYTES_PER_CALL = 2_048


class TextEncoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)` without truncation or padding."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splits_at_spaces = _splits_at_spaces(json.loads(definition))
        vocabulary = self.tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character, so token length equals byte length.
        self.token_bytes = np.zeros(self.n_ids, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token IDs and per-text offsets for each chunk of consecutive texts."""
        chunks = list(iter_text_chunks(texts))
        if not self.splits_at_spaces:
            for chunk in chunks:
                ids_per_text = [self._ids(text) for text in chunk.to_pylist()]
                yield np.concatenate(ids_per_text), sizes_to_offsets(
                    [len(ids) for ids in ids_per_text]
                )
            return

        pretokens, offsets_per_chunk = zip(*map(_pretokenize, chunks))
        # All chunks share one dictionary. The dummy pre-token ensures it exists even when all texts are empty.
        encoded_chunks = (
            pa.chunked_array([*pretokens, pa.array([" "])]).dictionary_encode().chunks
        )
        del pretokens
        indices = pa.chunked_array([chunk.indices for chunk in encoded_chunks])
        lookup_ids, lookup_offsets = self._encode_pieces(encoded_chunks[-1].dictionary)
        for text_offsets in offsets_per_chunk:
            chunk_indices = indices[: text_offsets[-1]].to_numpy()
            indices = indices[text_offsets[-1] :]
            starts = lookup_offsets.take(chunk_indices)
            sizes = lookup_offsets.take(chunk_indices + 1) - starts
            yield lookup_ids.take(concatenated_ranges(starts, sizes)), sizes_to_offsets(
                sizes
            )[text_offsets]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _encode_pieces(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offset of each pre-token.

        Adjacent pre-tokens are batched into one call when the tokenizer would split between them anyway.
        """
        all_ids = [np.zeros(0, np.uint32)]
        counts = [np.zeros(0, np.int64)]
        for chunk in iter_text_chunks(pretokens):
            data, offsets = utf8_bytes(chunk)
            starts_batch = ~_word_boundary_mask(data)[offsets] | (
                np.diff(offsets // _BYTES_PER_CALL, prepend=-1) > 0
            )
            batch_texts = _to_string_array(data, offsets[starts_batch]).to_pylist()
            all_ids.append(np.concatenate([self._ids(text) for text in batch_texts]))
            counts.append(
                np.diff(
                    np.searchsorted(
                        sizes_to_offsets(self.token_bytes[all_ids[-1]]), offsets
                    )
                )
            )
        return np.concatenate(all_ids), sizes_to_offsets(np.concatenate(counts))


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE that never merges a word with the following space."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= character <= "~" for character in added_token["content"])
            and not added_token["rstrip"]
            for added_token in definition["added_tokens"]
        )
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking where ASCII whitespace follows a non-whitespace character."""
    is_space = is_ascii_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    # In UTF-8, non-ASCII whitespace is a two-byte sequence starting with C2 or a three-byte one with E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    return is_boundary


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens (words with their leading whitespace).

    Also return the index of each text's first pre-token, followed by the total count.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = _word_boundary_mask(data)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return _to_string_array(data, bounds), np.searchsorted(bounds, offsets)


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )
