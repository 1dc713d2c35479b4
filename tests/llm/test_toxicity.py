"""Held-out accuracy tests for the weakly supervised toxicity model. All abusive text is synthetic."""

import random

import numpy as np
import pytest

from logweir.llm.label_model import fit_label_model
from logweir.llm.toxicity import THRESHOLD, drop_toxic, train_toxicity
from tests.comparing import collect_sorted_rows
from tests.llm.documents import EDGE_CASE_ROWS, corpus, create_labels_df, prose

KNOWN_INSULTS = ["idiot", "moron", "scum", "trash", "stupid"]
UNKNOWN_INSULTS = [f"grxq{suffix}" for suffix in "abcdefgh"]


def make_abusive_text(seed, insults, num_insults=4):
    rng = random.Random(seed)
    words = prose(seed, 120).split(" ")
    for insult in rng.sample(insults, num_insults):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def is_flagged(spark, model, texts):
    scored_df = corpus(spark, enumerate(texts)).select("doc_id", model.score())
    return [score >= THRESHOLD for _, score in collect_sorted_rows(scored_df)]


def test_label_model_estimates_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.7, 0.8, 0.5], [0.02, 0.05, 0.02, 0.03, 0.2]
    )
    votes = (rng.random(vote_probs.shape) < vote_probs)[:, [0, 1, 2, 3, 4, 4, 4]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.06
    )
    assert model.correlations[4, 5] > 20 * model.correlations[0, 1]
    correlated_votes, independent_votes = np.array(
        [[0, 0, 0, 0, 1, 1, 1], [1, 0, 0, 1, 0, 0, 0]], bool
    )
    assert (
        model.posterior(correlated_votes[None])
        < 0.1
        < 0.8
        < model.posterior(independent_votes[None])
    )
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.97


@pytest.fixture(scope="module")
def model(spark):
    """Train with labels on a corpus where a third of the rows are near-duplicates of one toxic text."""
    rows = [
        (n, make_abusive_text(n, UNKNOWN_INSULTS) if n % 8 == 0 else prose(n, 120))
        for n in range(400)
    ]
    duplicated_text = f"{make_abusive_text(0, UNKNOWN_INSULTS)} harmless bystanders"
    rows += [(8 * n, f"{duplicated_text} {n}") for n in range(100, 300)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows[::3]]
    edge_case_labels = [(1, None), (None, 1), (2, 7), (9999, 1), *labels[:5]]
    docs_df = corpus(
        spark,
        [*rows, *((doc_id and -abs(doc_id), text) for doc_id, text in EDGE_CASE_ROWS)],
    )
    return train_toxicity(docs_df, create_labels_df(spark, labels + edge_case_labels))


def test_insults_learned_from_labels_are_flagged_in_unseen_texts(spark, model):
    texts = [make_abusive_text(n, UNKNOWN_INSULTS) for n in range(500, 540)]
    texts += [prose(n, 200) for n in range(600, 640)]
    assert is_flagged(spark, model, texts) == [True] * 40 + [False] * 40


def test_flags_toxic_passage_at_end_of_long_text(spark, model):
    long_text = prose(1, 30_000)
    texts = [long_text, f"{long_text} {make_abusive_text(1, UNKNOWN_INSULTS, 6)}"]
    assert is_flagged(spark, model, texts) == [False, True]


def test_does_not_flag_sparse_insults_in_long_text(spark, model):
    rng = random.Random(0)
    words = prose(2, 200_000).split(" ")
    for insult in rng.choices(UNKNOWN_INSULTS, k=40):
        words.insert(rng.randrange(len(words)), insult)
    long_text = " ".join(words)
    assert is_flagged(
        spark,
        model,
        [long_text, f"{long_text} {make_abusive_text(1, UNKNOWN_INSULTS, 6)}"],
    ) == [False, True]


def test_flags_threats_absent_from_training_corpus(spark, model):
    texts = ["Shut up, or I will hurt you.", "Walkers get lost in the fog."]
    assert is_flagged(spark, model, texts) == [True, False]


def test_does_not_overfit_to_benign_words_in_duplicated_toxic_text(spark, model):
    assert is_flagged(spark, model, ["harmless bystanders, " * 3]) == [False]


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    docs_df = corpus(
        spark, [*EDGE_CASE_ROWS, (99, make_abusive_text(1, UNKNOWN_INSULTS))]
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        corpus(spark, EDGE_CASE_ROWS)
    )


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    toxic_texts = [
        " ".join([make_abusive_text(n, KNOWN_INSULTS), *UNKNOWN_INSULTS[n % 5 :][:3]])
        for n in range(50)
    ]
    docs_df = corpus(
        spark, enumerate([*toxic_texts, *(prose(n, 120) for n in range(50, 300))])
    )
    model = train_toxicity(docs_df, create_labels_df(spark, []))
    assert b"grxq*" in set(model.lexicon.terms) - set(model.voters.lexicon.terms)
    texts = [
        make_abusive_text(1, KNOWN_INSULTS),
        make_abusive_text(1, UNKNOWN_INSULTS, 6),
        prose(999, 120),
    ]
    assert is_flagged(spark, model, texts) == [True, True, False]


def test_empty_training_set_yields_neutral_score(spark, no_docs):
    model = train_toxicity(no_docs, create_labels_df(spark, []))
    assert collect_sorted_rows(drop_toxic(no_docs, model)) == []
    assert collect_sorted_rows(corpus(spark, [(1, "text")]).select(model.score())) == [
        (0.5,)
    ]
