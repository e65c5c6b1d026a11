"""Read and write a corpus as binary files of token IDs.

IDs are replaced by their frequency rank in the corpus, so that common tokens fit in one byte, and the ranks are encoded
with Stream VByte. A folder contains `ids_by_rank.u32`, the token files, and a Parquet table `manifest` that lists them.
Each token file has the following packed, little-endian layout:

- a `HEADER_DTYPE` header: the magic bytes, the number of tokens in all earlier files, and the number of documents;
- a `DOCUMENT_DTYPE` entry per document: its ID, whether the ID is non-null, and its token and data byte counts;
- the control bytes of all documents, then their data bytes. Every document starts on a new control byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    lpad,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from hoopcast.llm import stream_vbyte, task_files
from hoopcast.llm.arrays import iter_equal_runs, sizes_to_offsets, coalesce_batches
from hoopcast.llm.staging import materialize_large
from hoopcast.llm.tokenizing import TextEncoder
from hoopcast.session import ScratchScope, broadcast_with_code, task_count
from hoopcast.sources import files

Order = Literal["doc_id", "rows", "stored"]

MAGIC = b"TOKSVB01"
HEADER_DTYPE = np.dtype([("magic", "S8"), ("start", "<i8"), ("n_documents", "<i8")])
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_data_bytes", "<u4")]
)
TEXT_BYTES_PER_TASK = 36 << 20
# Once this limit is reached, each task gets more text instead. The encoding batch size stays bounded.
MAX_TASKS = 200_000

_TEXT_BYTES_PER_BATCH = 20 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int = 0,
    text_bytes_per_task: int = TEXT_BYTES_PER_TASK,
    order: Order = "doc_id",
) -> None:
    """Tokenize `docs(doc_id, text)`, append `eos_id` to each document, and write the token files to a new folder.

    `order` is "doc_id" for ascending IDs, "rows" for the DataFrame's row order, or "stored" for the order in the source
    files, which Spark does not preserve on read. The last two need no shuffle and carry a mixture's order through to
    the token files. If the rows are not read from files, "stored" falls back to row order.

    `tokenizer_file` is a local file in the `tokenizers` library's format; `folder` must be shared by the executors.
    A null or empty text produces only the EOS token, and long texts are not truncated. Duplicate rows are all written.
    When sorting by ID, nulls come first and ties are broken by text hash. Other columns are ignored, and an empty input
    gives a folder with no token files.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    vocab_size = max(encoder.n_ids, eos_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    with ScratchScope(spark):
        ordered = (
            _sort_by_doc_id(docs, text_bytes_per_task)
            if order == "doc_id"
            else _with_input_order(docs, order)
        )
        staged = _tokenize_and_stage(ordered, encoder, eos_id, id_dtype)
        ids_by_rank = _sort_ids_by_frequency(staged, vocab_size, id_dtype)
        files.write_bytes(
            spark, f"{folder}/ids_by_rank.u32", ids_by_rank.astype("<u4").tobytes()
        )

        part_offsets = spark.sparkContext.broadcast(_compute_part_offsets(staged))
        ranks_by_id = np.argsort(ids_by_rank).astype(np.uint32)
        folder_uri = files.qualify_path(spark, folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            part_ids, token_offsets, doc_offsets = part_offsets.value
            for batch in batches:
                part_indices = np.searchsorted(part_ids, batch["part"].to_numpy())
                starts = token_offsets[part_indices] + batch["offset"].to_numpy()
                positions = doc_offsets[part_indices] + batch["number"].to_numpy()
                for run in iter_equal_runs(
                    starts - sizes_to_offsets(batch["n_tokens"].to_numpy())[:-1]
                ):
                    start, rows = int(starts[run.start]), batch[run]
                    token_ranks = (
                        ranks_by_id.take(np.frombuffer(ids.as_buffer(), id_dtype))
                        for ids in rows["ids"]
                    )
                    content = serialize_token_file(start, rows["doc_id"], token_ranks)
                    name = task_files.write_new_file(
                        folder_uri, f"{start:016d}", ".svb", content
                    )
                    entry = {
                        "file": name,
                        "start": start,
                        "position": positions[run.start],
                        "n_documents": len(rows),
                    }
                    yield pa.RecordBatch.from_pylist([entry])

        manifest = staged.drop("place").mapInArrow(
            write_partition, "file string, start long, position long, n_documents long"
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, token `ids`, `file`, and zero-based `position`.

    `ids` is a binary column with four little-endian bytes per token.
    """
    ids_by_rank = np.frombuffer(
        files.read_bytes(spark, f"{folder}/ids_by_rank.u32"), "<u4"
    )
    folder_uri = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            name, position = entry["file"], entry["position"]
            for rows in deserialize_token_file(
                task_files.read(folder_uri, name), ids_by_rank
            ):
                rows = rows.append_column(
                    "file", pa.repeat(f"{folder_uri}/{name}", len(rows))
                )
                yield rows.append_column(
                    "position", pa.array(position + np.arange(len(rows)))
                )
                position += len(rows)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "position")
    repartitioned = manifest.repartition(
        task_count(spark, manifest.count(), fewest=1, most=16)
    )
    # Without the hint, Spark would estimate the output size from the small manifest and broadcast it in a join.
    return repartitioned.mapInArrow(
        read_partition,
        "doc_id long, start long, ids binary, file string, position long",
    ).hint("merge")


def serialize_token_file(
    start: int, doc_ids: pa.Array, token_ranks: Iterable[np.ndarray]
) -> list[bytes]:
    """Serialize the frequency ranks of each document's tokens into the byte chunks of one token file."""
    sizes, controls, data = zip(
        *((len(ranks), *stream_vbyte.encode(ranks)) for ranks in token_ranks)
    )
    entries = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
    entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    entries["n_tokens"], entries["n_data_bytes"] = sizes, [
        len(doc_data) for doc_data in data
    ]
    return [
        np.array((MAGIC, start, len(entries)), HEADER_DTYPE).tobytes(),
        entries.tobytes(),
        b"".join(controls),
        *data,
    ]


def deserialize_token_file(
    content: bytes, ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the documents of one token file in batches. Raise `ValueError` on wrong magic bytes or a size mismatch."""
    magic, start, n_documents = np.frombuffer(content, HEADER_DTYPE, 1)[0].tolist()
    if magic != MAGIC:
        raise ValueError("Not a token file")
    entries = np.frombuffer(content, DOCUMENT_DTYPE, n_documents, HEADER_DTYPE.itemsize)
    sizes = entries["n_tokens"].astype(np.int64)
    control_offsets = (
        HEADER_DTYPE.itemsize
        + entries.nbytes
        + sizes_to_offsets(stream_vbyte.control_size(sizes))
    )
    data_offsets = control_offsets[-1] + sizes_to_offsets(entries["n_data_bytes"])
    if data_offsets[-1] != len(content):
        raise ValueError(
            f"A token file has {len(content)} bytes instead of {data_offsets[-1]}"
        )

    raw = np.frombuffer(content, np.uint8)
    starts = start + sizes_to_offsets(sizes)[:-1]

    def decode_ids(i: int) -> bytes:
        ranks = stream_vbyte.decode(
            raw[control_offsets[i] : control_offsets[i + 1]],
            raw[data_offsets[i] : data_offsets[i + 1]],
            sizes[i],
        )
        return ids_by_rank.take(ranks).tobytes()

    for run in iter_equal_runs(starts // _TOKENS_PER_BATCH):
        doc_ids = pa.array(entries["doc_id"][run].copy(), mask=~entries["has_id"][run])
        ids = pa.array(map(decode_ids, range(run.start, run.stop)), pa.binary())
        yield pa.record_batch({"doc_id": doc_ids, "start": starts[run], "ids": ids})


def _sort_by_doc_id(docs: DataFrame, text_bytes_per_task: int) -> DataFrame:
    """Return `(doc_id, text, place)`, range-partitioned and sorted by `doc_id`, with a constant `place`."""
    n_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 32)).first()[0] or 1
    n_partitions = min(math.ceil(n_bytes / text_bytes_per_task), MAX_TASKS)
    # The input partition ID only spreads heavily duplicated rows across ranges; such rows are interchangeable.
    sort_keys = {
        "doc_id": col("doc_id").cast("long"),
        "content": xxhash64("text"),
        "origin": spark_partition_id(),
    }
    repartitioned = (
        docs.select("doc_id", "text")
        .withColumns(sort_keys)
        .repartitionByRange(n_partitions, *sort_keys)
    )
    return repartitioned.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", lit("").alias("place")
    )


def _with_input_order(docs: DataFrame, order: Order) -> DataFrame:
    """Return `(doc_id, text, place)`, where `place` is a sort key for file splits, which tasks read in any order."""
    split_keys = dict.fromkeys(("rows", "stored"), lit(""))
    with suppress(AnalysisException):
        path, start = (
            docs.metadataColumn("_metadata")[name]
            for name in ("file_path", "file_block_start")
        )
        # Sort by path length first: file numbers are padded to five digits and get longer from 100,000 onwards.
        split_keys["stored"] = concat(
            _to_sort_key(length(path)), path, _to_sort_key(start)
        )
    return docs.select(
        col("doc_id").cast("long"), "text", split_keys[order].alias("place")
    )


def _to_sort_key(number: Column) -> Column:
    return lpad(number.cast("string"), 16, "0")


def _tokenize_and_stage(
    ordered: DataFrame, encoder: TextEncoder, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Materialize each document's raw token IDs, its `part` (a task's rows for one `place`), and its offsets in it."""
    broadcast_encoder = broadcast_with_code(ordered.sparkSession, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Larger batches have a lower proportion of unseen words to encode.
        for rows in coalesce_batches(batches, _TEXT_BYTES_PER_BATCH):
            for ids, offsets in broadcast_encoder.value.encode(rows["text"]):
                with_eos = np.insert(ids, offsets[1:], eos_id).astype(id_dtype)
                offsets = offsets + np.arange(len(offsets))
                buffers = [
                    None,
                    pa.py_buffer((offsets * id_dtype.itemsize).astype(np.int32)),
                    pa.py_buffer(with_eos),
                ]
                chunk, rows = rows[: len(offsets) - 1], rows[len(offsets) - 1 :]
                encoded = {
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(chunk), buffers),
                }
                yield pa.record_batch(
                    {name: chunk[name].combine_chunks() for name in ("doc_id", "place")}
                    | encoded
                )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (
            rows[run]
            for rows in encode_batches(batches)
            for run in iter_equal_runs(np.array(rows["place"]))
        )
        splits = groupby(runs, lambda rows: rows["place"][0])
        for part_id, (_, part_batches) in enumerate(
            splits, TaskContext.get().partitionId() << 32
        ):
            n_tokens = n_rows = 0
            for rows in part_batches:
                offsets = n_tokens + sizes_to_offsets(rows["n_tokens"])
                row_numbers = n_rows + np.arange(len(rows) + 1)
                part_columns = {
                    "part": np.full(len(rows), part_id),
                    "offset": offsets[:-1],
                    "number": row_numbers[:-1],
                }
                yield pa.record_batch(
                    dict(zip(rows.column_names, rows.columns)) | part_columns
                )
                n_tokens, n_rows = offsets[-1], row_numbers[-1]

    schema = "doc_id long, place string, n_tokens long, ids binary, part long, offset long, number long"
    staged = materialize_large(ordered.mapInArrow(tokenize_partition, schema))
    broadcast_encoder.destroy()
    return staged


def _compute_part_offsets(staged: DataFrame) -> np.ndarray:
    """Return the sorted part IDs (about one per task) with each part's global token and document offsets."""
    sizes = (
        staged.groupBy("place", "part")
        .agg(F.sum("n_tokens"), count("*"))
        .orderBy("place", "part")
    )
    part_ids, *count_columns = (
        column.to_numpy() for column in sizes.drop("place").toArrow().columns
    )
    return np.stack(
        [part_ids, *(sizes_to_offsets(counts)[:-1] for counts in count_columns)]
    )[:, np.argsort(part_ids)]


def _sort_ids_by_frequency(
    staged: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return all vocabulary IDs in descending frequency order, breaking ties by ascending ID."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                np.add.at(counts, np.frombuffer(ids.as_buffer(), id_dtype), 1)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    id_counts = (
        staged.select("ids")
        .mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[id_counts[0].to_numpy()] = id_counts[1].to_numpy()
    return np.argsort(-totals, kind="stable")
