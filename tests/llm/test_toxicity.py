import math
import random
import re
from functools import cache

import pyarrow as pa
import pytest

from hoopcast.llm.toxicity import _hash_word_features, fit_toxicity_model
from hoopcast.llm.words import TokenizedTexts
from hoopcast.session import create_local_dataframe
from tests.llm.corpus import make_documents_df, random_text

# These insults are made up for the test.
INSULTS = ["grubnik", "grubnash", "grubnor", "snarfle", "yöckel"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insert_insult(rng, text):
    words = text.split(" ")
    words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def examples(seed, count):
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randint(20, 300)) for _ in range(count)]
    return [
        (n, insert_insult(rng, text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (400, 1),
        (401, 0),
        (999, 1),
    ]
    docs = make_documents_df(
        spark, examples(0, 400) + [(400, None), (401, ""), (None, "stray")]
    )
    return fit_toxicity_model(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_unseen_documents(spark, model):
    scored = model.score(make_documents_df(spark, examples(1, 200))).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scored) >= 198


def test_locates_toxic_sentence_from_document_labels(spark, model):
    text = "Ñáé 😀 bade. The first line\nIt is a “Snarfle” of gola! Meni poru."
    ((start, end, _),) = (
        model.score(make_documents_df(spark, [(1, text)])).first().sentences
    )
    assert text[start:end] == "It is a “Snarfle” of gola"


def reference_score(model, text):
    """Compute the noisy-OR toxicity score one word and one sentence at a time."""
    weights = dict(zip(model.features.tolist(), model.weights))

    @cache
    def score_word(word):
        feature_indices = _hash_word_features(
            TokenizedTexts.normalized(pa.array([word], pa.large_string()))
        )
        return sum(weights.get(index, 0) for index in feature_indices.ravel().tolist())

    sentences = filter(
        None,
        (re.findall(r"\w+", part) for part in re.split(r"\n|[.!?]\s", text.lower())),
    )
    probs = [
        1 / (1 + math.exp(8 - sum(map(score_word, words)))) - 1 / (1 + math.exp(8))
        for words in sentences
    ]
    non_toxic_factors = [1 - 0.8 * prob for prob in probs if prob < 0.5]
    background = math.exp(-model.leak) * math.prod(non_toxic_factors) ** (
        30 / (len(non_toxic_factors) + 10)
    )
    return 1 - background * math.prod(1 - 0.8 * prob for prob in probs if prob >= 0.5)


def test_scores_match_reference_noisy_or(spark, model):
    rows = examples(3, 30) + [
        (30, "Grubnik go. Snarfle!"),
        (31, "Grub snarf. Bade fi. " * 300),
    ]
    scores = [
        row.score for row in model.score(make_documents_df(spark, rows)).collect()
    ]
    assert scores == pytest.approx(
        [reference_score(model, text) for _, text in rows], abs=1e-5
    )


def test_long_non_toxic_text_does_not_inflate_score_or_mask_insult(spark, model):
    long_text = random_text(random.Random(4), 200_000)
    rows = [
        (1, long_text),
        (2, "Thank you. " * 20_000),
        (3, f"{long_text}. A snarfle! {long_text}"),
    ]
    clean, polite, toxic = model.score(make_documents_df(spark, rows)).collect()
    assert (
        len(long_text) > 1_000_000
        and clean.score < 0.1
        and polite.score < 0.1
        and toxic.score > 0.5
    )
    assert [rows[2][1][start:end] for start, end, _ in toxic.sentences] == ["A snarfle"]


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(2), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (None, "snarfle"),
        (4, long_text + " snarfle"),
        (4, long_text + " snarfle"),
    ]
    scored = model.score(make_documents_df(spark, rows)).collect()
    assert [row.score for row in scored[:3]] == [0, 0, 0] and scored[3].score > 0.5
    assert scored[4] == scored[5] and scored[4].sentences[-1].end == len(rows[4][1])
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs = make_documents_df(spark, [(1, "snarfle")])
    assert (
        fit_toxicity_model(docs, create_local_dataframe(spark, [], LABELS_SCHEMA))
        .score(docs)
        .first()
        .score
        < 0.01
    )
