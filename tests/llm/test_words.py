import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopcast.llm.arrays import group_sums, iter_text_chunks
from hoopcast.llm.fitting import bounded_sample
from hoopcast.llm.words import TokenizedTexts
from hoopcast.session import create_local_dataframe

TEXTS = st.lists(
    st.none() | st.text("abAB9éÉ語 \n.,—\xa0。", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_normalized_tokens_match_regex(texts):
    (chunk,) = iter_text_chunks(pa.array(texts, pa.string()))
    words = TokenizedTexts.normalized(chunk)
    tokens = []
    for text_idx, text in enumerate(texts):
        word_slice = slice(*words.offsets[text_idx : text_idx + 2])
        spans = list(
            zip(
                words.code_points(text_idx, words.starts[word_slice]),
                words.code_points(text_idx, words.ends[word_slice]),
            )
        )
        assert spans == [match.span() for match in re.finditer(r"\w+", text or "")]
        tokens += [text[start:end].lower() for start, end in spans]
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_long_words_are_hashed_in_full():
    (chunk,) = iter_text_chunks(
        pa.array([f"{'x' * 100_000}a {'x' * 100_000}b {'x' * 100_000}a"])
    )
    first, second, third = TokenizedTexts.between_spaces(chunk).hashes()
    assert first == third != second


def test_chunking_preserves_text_boundaries_and_order():
    texts = pa.chunked_array([["a" * 10, None, "bb"], [], ["c" * 3, "d"]], pa.string())
    assert [chunk.to_pylist() for chunk in iter_text_chunks(texts, 4)] == [
        ["a" * 10],
        ["", "bb"],
        ["ccc", "d"],
    ]


def test_empty_groups_sum_to_zero():
    assert group_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_bounded_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(f"{n:010d}",) for n in range(200)] + [("flood",)] * 500 + [("x" * 1_000,)]
    texts_df = create_local_dataframe(spark, rows, "text string")
    byte_limited = bounded_sample(texts_df, "text", max_rows=100, max_bytes=300)[
        "text"
    ].to_pylist()
    assert 290 < sum(map(len, byte_limited)) <= 300 and len(set(byte_limited)) == len(
        byte_limited
    )
    assert (
        bounded_sample(texts_df.repartition(3), "text", max_rows=7, max_bytes=300)[
            "text"
        ].to_pylist()
        == byte_limited[:7]
    )
