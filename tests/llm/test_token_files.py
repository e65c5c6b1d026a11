import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopcast.llm import stream_vbyte
from hoopcast.llm.token_files import (
    serialize_token_file,
    read_token_files,
    deserialize_token_file,
    write_token_files,
)
from hoopcast.llm.tokenizing import TextEncoder
from hoopcast.session import session_settings, write_table
from tests.llm.corpus import make_documents_df, random_text

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u1680"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    "  ",
    "\x00",
    "word",
    "'s",
    "'",
    "é",
    "12",
    "!",
    "—",
    "😀",
    "<|endoftext|>",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder(name):
    return TextEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))


def reference_token_ids(name, text):
    return encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_stream_vbyte_encodes_known_example():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 0xFF])
    )
    assert control.tolist() == [0b11_10_01_00, 0] and data.tolist() == [
        *range(1, 11),
        0xFF,
        0,
        0,
        0,
    ]


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trips(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_batch_encoding_matches_per_text_encoding(name, texts):
    assert encoder(name).splits_at_spaces == (name == BYTE_LEVEL)
    chunks = encoder(name).encode(pa.array(texts, pa.string()))
    actual = [
        ids[start:stop].tolist()
        for ids, offsets in chunks
        for start, stop in pairwise(offsets)
    ]
    assert actual == [reference_token_ids(name, text) for text in texts]


def test_files_round_trip_in_order_with_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    rows = [(None, "no ID"), (-5, None), (-4, ""), (-3, random_text(rng, 60_000))]
    rows += [(n, random_text(rng, rng.randint(1, 200))) for n in range(300)] + [
        (2**40, "a flood of one row")
    ] * 150
    output_dir = str(tmp_path / "with space")
    shuffled = make_documents_df(spark, rng.sample(rows, len(rows)))
    write_token_files(
        shuffled, output_dir, tokenizer_file(BYTE_LEVEL), text_bytes_per_task=150_000
    )

    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [[*reference_token_ids(BYTE_LEVEL, text), 0] for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start for row in actual] == [0, *accumulate(map(len, expected[:-1]))]

    token_counts = Counter(token for ids in expected for token in ids)
    ids_by_rank = np.fromfile(f"{output_dir}/ids_by_rank.u32", "<u4").tolist()
    assert ids_by_rank == sorted(range(50_257), key=lambda token: -token_counts[token])
    file_sizes = [path.stat().st_size for path in Path(output_dir).glob("*.svb")]
    assert len(file_sizes) > 1 and sum(file_sizes) < 1.5 * token_counts.total()


def test_rejects_corrupted_file():
    content = b"".join(serialize_token_file(0, pa.array([1]), [np.arange(9)]))
    # Deliberately corrupt the file by truncating it or overwriting its first byte.
    for corrupted in (content[:-1], b"X" + content[1:]):
        with pytest.raises(ValueError):
            list(deserialize_token_file(corrupted, np.arange(9, dtype="<u4")))


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), tokenizer_file(BYTE_LEVEL)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_preserves_stored_order_across_file_splits(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (rng.randrange(50), random_text(rng, rng.randint(0, 40))) for _ in range(300)
    ]
    (tmp_path / "docs").mkdir()
    for part_number, part_rows in zip(
        (99_998, 99_999, 100_000), (rows[:20], rows[20:260], rows[260:])
    ):
        table = pa.table(list(map(list, zip(*part_rows))), ["doc_id", "text"])
        pq.write_table(
            table, tmp_path / "docs" / f"part-{part_number}.parquet", row_group_size=30
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "12k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        docs = spark.read.parquet(f"{tmp_path}/docs")
        write_token_files(
            docs, f"{tmp_path}/tokens", tokenizer_file(BYTE_LEVEL), order="stored"
        )
    actual = read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [
        (row.position, row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in actual
    ] == [
        (position, doc_id, [*reference_token_ids(BYTE_LEVEL, text), 0])
        for position, (doc_id, text) in enumerate(rows)
    ]


def test_preserves_sort_order_applied_after_read(spark, tmp_path):
    stored = write_table(
        spark.range(40).selectExpr("id AS doc_id", "string(id) AS text"),
        f"{tmp_path}/docs",
    )
    sorted_docs = stored.orderBy("doc_id", ascending=False)
    write_token_files(
        sorted_docs, f"{tmp_path}/tokens", tokenizer_file(BYTE_LEVEL), order="rows"
    )
    actual = read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [row.doc_id for row in actual] == list(range(39, -1, -1))
