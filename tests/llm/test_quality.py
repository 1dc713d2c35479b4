"""Gradient checks and held-out accuracy tests for the passage-attention quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm import attention
from logweir.llm.attention import Bags
from logweir.llm.passages import PASSAGE_WORDS, encode_passages
from logweir.llm.quality import THRESHOLD, train_quality
from logweir.llm.training import draw_sample
from tests.comparing import collect_sorted_rows
from tests.llm.documents import EDGE_CASE_ROWS, corpus, create_labels_df, prose


def make_noisy_text(seed, noisy_index, num_passages=6):
    """Generate prose with synthetic noise in the passage at ``noisy_index``."""
    words = prose(seed, num_passages * PASSAGE_WORDS).split()
    for i in range(noisy_index * PASSAGE_WORDS, (noisy_index + 1) * PASSAGE_WORDS):
        words[i] = f"{words[i].upper()}$$"
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 3)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])
    weights = attention.init_weights(3, rng)
    weights["classify"] += rng.normal(size=attention.ENCODING_SIZE)

    def compute_loss(name, delta):
        probabilities = attention.forward(
            weights | {name: weights[name] + delta}, bags
        ).probability
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in attention.gradients(weights, bags, labels).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert (gradient * perturbation).sum() == pytest.approx(
            central_difference, rel=1e-4
        )


def test_batch_encoding_matches_individual_encoding():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    batch = encode_passages(pa.array(texts))
    individual_features = [encode_passages(pa.array([text])).features for text in texts]
    assert np.array_equal(batch.features, np.vstack(individual_features))
    assert len(individual_features[-2]) == -(-70_000 // PASSAGE_WORDS)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 20 + 3 * n) if n % 3 else make_noisy_text(n, n % 5))
        for n in range(20, 260)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows]
    labels += [(3, 0), (5, 1), (5, 0), (6, None), (None, 1), (9999, 0)]
    return train_quality(
        corpus(spark, rows + EDGE_CASE_ROWS), create_labels_df(spark, labels)
    )


def test_single_noisy_passage_dominates_attention_and_score(spark, model):
    texts = [
        *(make_noisy_text(n, n, 12) for n in range(12)),
        *(prose(n, 300) for n in range(1000, 1012)),
    ]
    scored_df = corpus(spark, enumerate(texts)).select(
        "doc_id", model.score(), model.attention()
    )
    _, scores, attention_weights = zip(*collect_sorted_rows(scored_df))
    assert [score >= THRESHOLD for score in scores] == [False] * 12 + [True] * 12
    assert [np.argmax(weights) for weights in attention_weights[:12]] == list(range(12))
    assert list(map(sum, attention_weights)) == pytest.approx([1] * 24)


def test_scores_edge_case_rows_and_assigns_zero_to_blank_text(odd_docs, model):
    scores = collect_sorted_rows(odd_docs.select("text", model.score()))
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(
        0 < score < 1 if (text or "").strip() else score == 0 for text, score in scores
    )


def test_empty_training_set_yields_neutral_score(spark, no_docs):
    model = train_quality(no_docs, create_labels_df(spark, []))
    assert collect_sorted_rows(no_docs.select(model.score())) == []
    assert collect_sorted_rows(corpus(spark, [(1, "text")]).select(model.score())) == [
        (0.5,)
    ]


def test_oversized_texts_do_not_dominate_training_sample(spark):
    rows = [
        (n, prose(n, 290) if n % 2 else make_noisy_text(n, n % 5)) for n in range(60)
    ]
    rows += [(n, "long " * 50_000) for n in range(60, 180)]
    labels_df = create_labels_df(spark, [(n, n % 2) for n, _ in rows])
    model = train_quality(corpus(spark, rows), labels_df, max_sample_bytes=200_000)
    noisy_score, clean_score = model.probabilities(
        pa.array([make_noisy_text(999, 2), prose(999, 290)])
    )
    assert noisy_score < 1 - THRESHOLD and clean_score >= THRESHOLD


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = corpus(spark, [(n, f"text {n}") for n in range(100)])
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(0, 100, 3)])
    sample_df = draw_sample(docs_df, labels_df, max_labelled=10, max_others=5)
    assert (
        10 == sample_df.filter("label IS NOT NULL").count() <= sample_df.count() <= 15
    )
    assert collect_sorted_rows(
        draw_sample(docs_df.repartition(7), labels_df, 10, 5)
    ) == collect_sorted_rows(sample_df)
