import base64
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hoopcast.llm.quality import (
    LabelModel,
    QualityModel,
    drop_low_quality,
    quality_scores,
)
from hoopcast.llm.quality_signals import (
    ABSTAIN,
    GOOD,
    JUNK,
    LABELLING_FUNCTIONS,
    TextUnits,
    hashed_features,
    apply_labelling_functions,
)
from tests.llm.corpus import make_documents_df, get_executed_plan, random_text

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " ".join(word + "#$" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 3),
    lambda words: " ".join(words[:3] * 40),
    lambda words: " ".join(word for word in words for _ in range(4)),
]


def examples(seed, count):
    """Generate `(doc_id, text)` rows in which every fifth text is corrupted."""
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randint(40, 300)) for _ in range(count)]
    return [
        (n, text if n % 5 else rng.choice(TEXT_CORRUPTIONS)(text.split()))
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return QualityModel.fit(
        make_documents_df(spark, examples(0, 500) + [(None, None), (1, "")])
    )


def test_label_model_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    good_accuracy = np.array([0.99, 0.95, 0.9, 0.8, 0.97])
    junk_accuracy = np.array([0.9, 0.6, 0.8, 0.7, 0.5])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, good_accuracy, junk_accuracy
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, JUNK),
    )
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.good_share == pytest.approx(0.7, abs=0.01)
    np.testing.assert_allclose(
        [fitted.accuracy_on_good, fitted.accuracy_on_junk],
        [good_accuracy, junk_accuracy],
        atol=0.02,
    )


def test_drops_only_junk_from_unseen_documents(spark, model):
    docs = make_documents_df(spark, examples(1, 300))
    filtered = drop_low_quality(docs, model)
    assert filtered.columns == docs.columns and "Exchange" not in get_executed_plan(
        filtered
    )
    assert [row.doc_id for row in filtered.collect()] == [
        n for n in range(300) if n % 5
    ]


CHINESE_TEXT = "春天到了，河边的柳树发出了新芽。孩子们放学以后喜欢在草地上放风筝，老人则坐在长椅上聊天。"


def test_drops_junk_and_keeps_prose_regardless_of_length_and_spacing(spark, model):
    rng = random.Random(5)
    junk = [
        "x" * 100_000,
        "#$%^&*" * 20_000,
        "404",
        "😀" * 500,
        "哈" * 3_000,
        "-" * 80,
        "Again " * 10,
        "buy now " * 5,
    ]
    junk += [
        base64.b64encode(rng.randbytes(30_000)).decode(),
        "".join(rng.choices("abcdefghijklmnop", k=9_000)),
    ]
    junk += [" ".join(text.split()[:10]) for n, text in examples(6, 200) if n % 5 == 0]
    good = [
        CHINESE_TEXT,
        CHINESE_TEXT[:16],
        "Thank you.",
        "Hello, world!",
        "Мы гуляли по парку и говорили о книгах.",
    ]
    good += [" ".join(text.split()[:10]) for n, text in examples(6, 100) if n % 5]
    filtered = drop_low_quality(make_documents_df(spark, enumerate(junk + good)), model)
    assert [row.text[:100] for row in filtered.collect()] == [
        text[:100] for text in good
    ]


def reference_votes(text):
    """Compute labelling function votes word by word. Only valid for ASCII text without overlong words."""
    words = text.split()
    bigrams = list(zip(["", *words], words))

    def count_matches(pattern):
        return sum(bool(re.search(pattern, word)) for word in words)

    def count_repeats(values, window_size):
        return sum(
            value in values[max(i - window_size, 0) : i]
            for i, value in enumerate(values)
        )

    symbol_pattern = r"""[^\w.,;:!?'"()-]|!!"""
    flagged_counts = {
        "symbols": count_matches(symbol_pattern),
        "not_letters_only": count_matches("[^A-Za-z]"),
        "no_lower_case": count_matches("^[^a-z]*$"),
        "not_prose": count_matches(f"^[^a-z]*$|[0-9]|{symbol_pattern}"),
        "no_function_words": len(words)
        - count_matches("^[a-z]{1,3}$")
        + bool(re.fullmatch("[a-z]{1,3}", words[-1])),
        "stutter": count_repeats(words, 2),
        "recurring_words": count_repeats(words, 16),
        "recurring_pairs": count_repeats(bigrams, 16),
        "looping_passages": count_repeats(bigrams, 256),
        "small_vocabulary": count_repeats(words, 64),
        "few_letters": len(re.findall("[^A-Za-z ]", text)),
        "held_keys": len(re.findall(r"(\S)(?=\1\1)", text)),
        "long_words": 0,
        "run_together": 0,
    }
    for (
        name,
        _,
        good_threshold,
        junk_threshold,
        smoothing,
        is_char_level,
    ) in LABELLING_FUNCTIONS:
        size = len("".join(words) if is_char_level else words)
        ratio = (
            flagged_counts[name] + smoothing * (good_threshold + junk_threshold) / 2
        ) / (size + smoothing)
        yield (
            GOOD
            if ratio <= good_threshold
            else JUNK if ratio >= junk_threshold else ABSTAIN
        )


def test_votes_and_scores_match_per_document_reference(spark, model):
    texts = [
        " ".join(text.encode("ascii", "ignore").decode().split()[: 1 + n * 3])
        for n, text in examples(7, 80)
    ]
    texts += ["404", "aaaah nooooo", "1 + 1 = 2"]
    assert apply_labelling_functions(
        TextUnits(pa.array(texts, pa.large_string()))
    ).tolist() == [list(reference_votes(text)) for text in texts]
    for text, row in zip(
        texts,
        quality_scores(make_documents_df(spark, enumerate(texts)), model).collect(),
        strict=True,
    ):
        feature_indices = hashed_features(
            TextUnits(pa.array([text], pa.large_string()))
        )
        log_odds = model.bias + sum(
            model.weights[index] for index in feature_indices.flat
        ) / (len(text.split()) + 2)
        assert row.score == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-9)


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(2), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "A short note."),
        (4, long_text),
        (4, long_text),
    ]
    rows += [(5, long_text[:2_000] + " spam" * 100_000)]
    scored = quality_scores(make_documents_df(spark, rows), model).collect()
    assert [row.kept for row in scored] == [
        False,
        False,
        False,
        True,
        True,
        True,
        False,
    ]
    assert scored[0].score == 0 and scored[4] == scored[5]
    assert (
        quality_scores(
            make_documents_df(spark, rows[3:4]), model, threshold=scored[3].score
        )
        .first()
        .kept
    )


def test_keeps_all_rows_of_clean_corpus(spark):
    assert (
        drop_low_quality(
            make_documents_df(spark, [row for row in examples(3, 100) if row[0] % 5])
        ).count()
        == 80
    )


def test_empty_input_returns_no_rows(spark):
    assert quality_scores(make_documents_df(spark, [])).collect() == []
