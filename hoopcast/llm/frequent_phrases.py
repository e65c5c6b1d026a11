"""Frequent phrases by set-oriented mining (SETM; Houtsma and Swami, 1995).

The occurrences of all phrases of a given length form a materialized relation, sorted by text segment and position.
They are grouped, counted and semi-joined with the frequent groups. A self merge join on the same segment and the next
position then produces the relation for the next length. Phrases are keyed by the IDs of their frequent prefix and
suffix rather than by a hash, so counts are exact.

A relation is split into blocks of whole documents, and joins never cross block boundaries. It has two row types:

- group rows, one per block and phrase, with the phrase's key, its block-local `group` number and its `count` there;
- occurrence rows, each with a slice of `count` occurrences whose positions and groups are encoded in `packed`.

Only group rows are shuffled by phrase. This limits skew: even the most frequent word sends one small row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from hoopcast.llm.arrays import coalesce_batches, iter_text_chunks
from hoopcast.llm.staging import materialize_large
from hoopcast.llm.words import TokenizedTexts, is_in_charset
from hoopcast.session import ScratchScope, release, task_count

Partitioner = Callable[[DataFrame, list[str]], DataFrame]

UNKNOWN_LANGUAGE = "und"
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
BLOCK_BYTES = 12 << 20
WORDS_PER_TASK = (100_000, 2_000_000)
# A shuffle needs more disk than its input, so large ones run in up to this many passes, cleaning up after each.
MAX_PASSES = 3

_OCCURRENCES_PER_ROW = 2_048
# A block ID is the partition ID shifted left by this many bits, plus the block's word offset within the partition.
_TASK_SHIFT = 40
_RELATION_SCHEMA = "block long, {key}, group int, count int, packed binary"


class FrequentPhrases(NamedTuple):
    """`totals(lang, n)` holds word counts per language, and `by_length[k - 1]` the frequent phrases of `k` words.

    Each phrase has an `id` (unique within its length), `lang`, `words` and a frequency `f`. `heads` and `tails` hold
    the frequencies of the left and right parts at each split point. `prefix` and `suffix` are the IDs of the phrase
    without its last and first word, respectively.
    """

    totals: DataFrame
    by_length: list[DataFrame]


def frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, block_bytes: int = BLOCK_BYTES
) -> FrequentPhrases:
    """Find phrases of up to `max_words` words occurring at least `min_count` times in a language of `docs(text, lang)`.

    ASCII letters are lowercased. Texts are split into segments on `SEGMENT_DELIMITERS`, then into words on spaces and
    tabs. Phrases never span segments, and overlapping occurrences are all counted.
    """
    texts = docs.select(
        "text",
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
    )
    words = texts.mapInArrow(
        partial(_build_word_relation, block_bytes),
        _RELATION_SCHEMA.format(key="lang string, word string"),
    )
    with ScratchScope(docs.sparkSession) as scope:
        relation, key, by_length = [materialize_large(words)], ["lang", "word"], []
        totals = scope.keep(
            relation[0]
            .dropna(subset="lang")
            .groupBy("lang")
            .agg(F.sum("count").alias("n"))
        )
        n_tasks = task_count(
            docs.sparkSession, totals.agg(F.sum("n")).first()[0] or 0, *WORDS_PER_TASK
        )
        n_passes = min(
            math.ceil(n_tasks / docs.sparkSession.sparkContext.defaultParallelism),
            MAX_PASSES,
        )
        partitioners = [
            partial(
                _repartition_for_pass,
                pass_index,
                n_passes,
                math.ceil(n_tasks / n_passes),
            )
            for pass_index in range(n_passes)
        ]
        for length in range(1, max_words + 1):
            groups = [
                materialize_large(
                    _find_frequent_groups(
                        _union_all(relation), key, min_count, partitioner
                    )
                )
                for partitioner in partitioners
            ]
            phrases = (
                _union_all(groups).filter("id = block + group").select("id", "f", *key)
            )
            by_length.append(
                scope.keep(
                    _with_phrase_words(phrases, by_length[-1])
                    if by_length
                    else _build_unigrams(phrases)
                )
            )
            if length < max_words:
                next_relation = [
                    materialize_large(
                        _extend_phrases(
                            _union_all(relation), _union_all(groups), partitioner
                        )
                    )
                    for partitioner in partitioners
                ]
                release(*relation, *groups)
                relation, key = next_relation, ["prefix", "suffix"]
        return FrequentPhrases(totals, by_length)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _repartition_for_pass(
    number: int, n_passes: int, n_tasks: int, rows: DataFrame, key: list[str]
) -> DataFrame:
    """Filter to the rows whose key hashes to pass `number`, and repartition them by that key."""
    return rows.filter(pmod(xxhash64(*key), lit(n_passes)) == number).repartition(
        n_tasks, *key
    )


def _find_frequent_groups(
    relation: DataFrame, key: list[str], min_count: int, partitioner: Partitioner
) -> DataFrame:
    """Return the group rows of frequent phrases, with each phrase's total `f` and an `id` from its first group."""
    groups = partitioner(
        relation.select(*key, "block", "group", "count").filter("group IS NOT NULL"),
        key,
    )
    # Sorting is fastest with the highest-cardinality column first.
    phrase_window = Window.partitionBy(*reversed(key))
    aggregates = {
        "f": F.sum("count").over(phrase_window),
        "id": F.min(col("block") + col("group")).over(phrase_window),
    }
    return groups.withColumns(aggregates).filter(col("f") >= min_count).drop("count")


def _extend_phrases(
    relation: DataFrame, groups: DataFrame, partitioner: Partitioner
) -> DataFrame:
    occurrences, frequent = (
        partitioner(df, ["block"]).groupBy("block")
        for df in (
            relation.select("block", "count", "packed").dropna(),
            groups.select("block", "group", "id"),
        )
    )
    return occurrences.cogroup(frequent).applyInArrow(
        _join_adjacent, _RELATION_SCHEMA.format(key="prefix long, suffix long")
    )


def _build_unigrams(frequent_words: DataFrame) -> DataFrame:
    empty_counts = array().cast("array<long>")
    return frequent_words.select(
        "id", "f", "lang", array("word").alias("words")
    ).withColumns({"heads": empty_counts, "tails": empty_counts})


def _with_phrase_words(phrases: DataFrame, subphrases: DataFrame) -> DataFrame:
    prefixes = subphrases.selectExpr(
        "id AS prefix", "lang", "words", "array_append(heads, f) AS heads"
    )
    suffixes = subphrases.selectExpr(
        "id AS suffix",
        "element_at(words, -1) AS last",
        "array_prepend(tails, f) AS tails",
    )
    joined = phrases.join(prefixes, "prefix").join(suffixes, "suffix")
    return joined.withColumn("words", array_append("words", col("last"))).drop("last")


def _build_word_relation(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << _TASK_SHIFT
    for docs in coalesce_batches(batches, block_bytes):
        word_chunks, is_segment_start, n_words = zip(
            *map(_split_words, iter_text_chunks(docs["text"]))
        )
        words = pa.concat_arrays(word_chunks).dictionary_encode()
        if len(words):
            langs = docs["lang"].combine_chunks().dictionary_encode()
            lang_codes = np.repeat(langs.indices.to_numpy(), np.concatenate(n_words))
            lang_indices, word_indices, groups = _factorize_pairs(
                lang_codes, words.indices.to_numpy()
            )
            # Skip a position between segments so that consecutive positions always belong to the same segment.
            positions = np.cumsum(
                np.concatenate(is_segment_start) + np.int32(1), dtype=np.int32
            )
            key = {
                "lang": langs.dictionary.take(lang_indices),
                "word": words.dictionary.take(word_indices).cast(pa.string()),
            }
            yield from _build_block_rows(block_id, key, positions, groups).to_batches()
            block_id += len(words)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the words, a mask of those that start a segment, and the word count per text."""
    words = TokenizedTexts.lowered_between(texts, b" \t" + SEGMENT_DELIMITERS)
    is_segment_start = np.zeros(len(words) + 1, bool)
    is_segment_start[
        np.searchsorted(
            words.starts, np.flatnonzero(is_in_charset(words.data, SEGMENT_DELIMITERS))
        )
    ] = True
    return words.strings(), is_segment_start[:-1], words.counts


def _join_adjacent(occurrences: pa.Table, frequent: pa.Table) -> pa.Table:
    """Build one block of the next relation by self-joining occurrences of frequent groups on adjacent positions."""
    slices = map(
        _unpack, occurrences["packed"].to_pylist(), occurrences["count"].to_pylist()
    )
    positions, groups = np.hstack(sorted(slices, key=lambda unpacked: unpacked[0, 0]))

    frequent = frequent.sort_by("id")
    group_to_row = np.full(groups.max() + 1, -1, np.int32)
    group_to_row[frequent["group"].to_numpy()] = np.arange(len(frequent))
    rows = group_to_row[groups]
    positions = positions[rows >= 0]
    rows = rows[rows >= 0]

    # Both sides of the merge join are the same sorted array, so only the next entry can match.
    left = np.flatnonzero(positions[:-1] + 1 == positions[1:])
    prefix_rows, suffix_rows, next_groups = _factorize_pairs(rows[left], rows[left + 1])
    key = {
        "prefix": frequent["id"].take(prefix_rows),
        "suffix": frequent["id"].take(suffix_rows),
    }
    return _build_block_rows(
        occurrences["block"][0].as_py(), key, positions[left], next_groups
    )


def _factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both components of the sorted distinct pairs of 32-bit integers, and each input pair's index in them."""
    unique_pairs, codes = np.unique(
        first.astype(np.int64) << 32 | second, return_inverse=True
    )
    return *np.divmod(unique_pairs, 1 << 32), codes.astype(np.int32)


def _build_block_rows(
    block_id: int, key: dict[str, pa.Array], positions: np.ndarray, groups: np.ndarray
) -> pa.Table:
    counts = np.bincount(groups).astype(np.int32)
    group_rows = pa.table(
        key | {"group": np.arange(len(counts), dtype=np.int32), "count": counts}
    )
    chunks = [
        slice(start, start + _OCCURRENCES_PER_ROW)
        for start in range(0, len(positions), _OCCURRENCES_PER_ROW)
    ]
    packed = pa.array(
        (_pack(positions[chunk], groups[chunk]) for chunk in chunks), pa.binary()
    )
    occurrence_rows = pa.table(
        {
            "count": pa.array((len(positions[chunk]) for chunk in chunks), pa.int32()),
            "packed": packed,
        }
    )
    rows = pa.concat_tables([group_rows, occurrence_rows], promote_options="default")
    return rows.add_column(0, "block", pa.repeat(block_id, len(rows)))


def _pack(positions: np.ndarray, groups: np.ndarray) -> bytes:
    """Delta-encode the positions, append the groups, then byte-shuffle and compress with zstd."""
    values = np.append(np.diff(positions, prepend=np.int32(0)), groups)
    return pa.compress(
        values.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def _unpack(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 8 * count, "zstd"), np.uint8
    ).reshape(4, -1)
    deltas, groups = byte_planes.T.ravel().view(np.int32).reshape(2, -1)
    return np.stack([np.cumsum(deltas, dtype=np.int32), groups])
