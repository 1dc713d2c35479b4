"""Scores toxicity using weak supervision.

1. Labeling functions vote on every document, using word lists, regex patterns, and lexicons learned
   from any available labels.
2. A label model estimates the labeling functions' accuracies and correlations over the full corpus.
3. A linear classifier is trained on the label model's posteriors. It selects its own terms from
   those soft labels, so it also learns words that only co-occur with the labeling functions' terms.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.corpus import arrow_function, map_batches, map_texts
from logweir.llm.label_model import LabelModel, fit_label_model
from logweir.llm.lexicons import (
    PASSAGE_WORDS,
    Hits,
    Lexicon,
    select_discriminative_terms,
)
from logweir.llm.training import Adam, draw_sample, sigmoid, drop_near_duplicates
from logweir.llm.voters import ABUSIVE_PATTERNS, ABUSIVE_WORDS, LabelingFunctions
from logweir.llm.words import tokenize
from logweir.session import materialized, temporary_tables

THRESHOLD = 0.3
MAX_LABELLED = 12_000
MAX_UNLABELLED = 12_000
MAX_TERMS = 2_000
LEARNT_LEXICONS = 5

_NUM_SUMMARY_FEATURES = 6
_FEATURES_SCHEMA = "draw long, label double, summary array<double>, terms array<long>, values array<double>"
_STEPS = 600
_LEARNING_RATE = 0.1
# L2 penalties (Gaussian priors). Term weights are regularized most, as each term has few examples.
_PENALTIES = {"terms": 2.0, "summary": 0.2, "bias": 0.01}
# Weight of a pattern with no evidence in the corpus. Two matching patterns usually reject a text.
_PATTERN_PRIOR = 3.5


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    lexicon: Lexicon
    weights: Mapping[str, np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        hits = self.lexicon.hits(tokenize(texts))
        summary = _summary_features(hits, self.voters.matches(texts))
        return _predict(
            self.weights, summary, hits.docs, hits.terms, _term_features(hits)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Score toxicity from 0 to 1. Null or empty texts score like any with no known terms."""
        return map_texts(self.probabilities, "double", text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    word_lists: Mapping[str, str] = ABUSIVE_WORDS,
    patterns: Mapping[str, str] = ABUSIVE_PATTERNS,
    max_labelled: int = MAX_LABELLED,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Train a model on ``docs`` and ``labels`` (``doc_id``, ``label``). ``labels`` may be empty.

    Votes are counted over all documents. Terms and weights are fitted on a sample of at most
    ``max_labelled`` labelled documents and ``max_unlabelled`` others, with near-duplicates removed;
    see ``draw_sample`` for null and duplicate handling. If ``docs`` is empty, every text that
    matches no pattern scores 0.5.
    """
    with temporary_tables(docs.sparkSession):
        sample_df = drop_near_duplicates(
            draw_sample(docs, labels, max_labelled, max_unlabelled)
        )
        labeling_fns = _build_voters(
            sample_df.filter("label IS NOT NULL"), word_lists, patterns
        )

        votes = map_texts(labeling_fns.vote, "long").alias("votes")
        votes_df = materialized(sample_df.select("draw", "label", votes), "votes")
        label_model = _fit_label_model_to_votes(
            docs.select(votes), votes_df.filter("label IS NOT NULL"), labeling_fns
        )

        # Safe to broadcast: there is only one row per sampled document.
        posteriors_df = F.broadcast(
            _posterior_labels(votes_df, labeling_fns, label_model)
        )
        training_df = sample_df.drop("label").join(posteriors_df, "draw")
        lexicon = Lexicon(
            [
                *select_discriminative_terms(training_df, MAX_TERMS),
                *labeling_fns.lexicon.terms,
            ]
        )
        weights = _fit_classifier(training_df, lexicon, labeling_fns)
        return ToxicityModel(labeling_fns, label_model, lexicon, weights)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(docs["text"]) < threshold)


def _build_voters(
    labelled_df: DataFrame, word_lists: Mapping[str, str], patterns: Mapping[str, str]
) -> LabelingFunctions:
    """Build labeling functions from word lists, patterns, and learned terms split round-robin."""
    learned_terms = select_discriminative_terms(labelled_df, MAX_TERMS)
    lexicons = {
        category: words.encode().lower().split()
        for category, words in word_lists.items()
    }
    lexicons |= {
        f"learnt {n + 1}": learned_terms[n::LEARNT_LEXICONS]
        for n in range(LEARNT_LEXICONS)
    }
    return LabelingFunctions(lexicons, patterns)


def _fit_label_model_to_votes(
    corpus_votes_df: DataFrame, labelled_df: DataFrame, labeling_fns: LabelingFunctions
) -> LabelModel:
    """Fit the label model on vote pattern counts.

    Only the counts are collected, so ``MAX_LABELING_FUNCTIONS`` bounds the rows sent to the driver.
    """
    votes_df = corpus_votes_df.unionByName(labelled_df, allowMissingColumns=True)
    table = votes_df.groupBy("votes", "label").count().toArrow()
    table = table.sort_by([("votes", "ascending"), ("label", "ascending")])
    vote_masks, labels, counts = (column.to_numpy() for column in table.columns)
    return fit_label_model(labeling_fns.unpack(vote_masks), counts, labels)


def _posterior_labels(
    votes_df: DataFrame, labeling_fns: LabelingFunctions, label_model: LabelModel
) -> DataFrame:
    """Return each ``draw`` with its known ``label``, falling back to the posterior from its votes."""

    @arrow_function("double")
    def posterior(vote_masks: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(labeling_fns.unpack(vote_masks.to_numpy()))
        )

    label = F.coalesce("label", posterior("votes")).alias("label")
    return materialized(votes_df.select("draw", label), "posteriors")


def _summary_features(hits: Hits, matches: list[np.ndarray]) -> np.ndarray:
    """Build aggregate term features, followed by one indicator per pattern.

    The peak features detect a toxic passage regardless of text length.
    """
    hits_per_passage = hits.total * PASSAGE_WORDS / np.maximum(hits.words, 1)
    log_counts = (
        np.log1p(np.minimum(x, 10)) for x in (hits.peak, hits.variety, hits_per_passage)
    )
    return np.column_stack(
        [*log_counts, hits.total >= 1, hits.peak >= 2, hits.peak >= 3, *matches]
    )


def _term_features(hits: Hits) -> np.ndarray:
    return np.minimum(hits.counts * PASSAGE_WORDS / hits.words[hits.docs], 1)


def _predict(
    weights: Mapping[str, np.ndarray],
    summary: np.ndarray,
    doc_idx: np.ndarray,
    term_idx: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    term_logits = np.bincount(
        doc_idx, values * weights["terms"][term_idx], len(summary)
    )
    return sigmoid(weights["bias"] + summary @ weights["summary"] + term_logits)


def _fit_classifier(
    training_df: DataFrame, lexicon: Lexicon, labeling_fns: LabelingFunctions
) -> dict[str, np.ndarray]:
    """Fit a logistic regression on soft labels, using sparse features computed on the executors."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches):
            hits = lexicon.hits(tokenize(chunk["text"]))
            offsets = np.searchsorted(hits.docs, np.arange(len(chunk) + 1))
            summary = _summary_features(hits, labeling_fns.matches(chunk["text"]))
            columns = {
                "summary": arrays.row_lists(summary, np.arange(len(chunk) + 1)),
                "terms": arrays.list_array(hits.terms, offsets),
                "values": arrays.list_array(_term_features(hits), offsets),
            }
            yield pa.record_batch(
                {"draw": chunk["draw"], "label": chunk["label"], **columns}
            )

    table = (
        map_batches(training_df, extract_features, _FEATURES_SCHEMA)
        .toArrow()
        .sort_by("draw")
    )
    summary, term_idx, values = (
        pc.list_flatten(column).to_numpy() for column in table.columns[2:]
    )
    summary = summary.reshape(-1, _NUM_SUMMARY_FEATURES + len(labeling_fns.patterns))
    doc_idx = pc.list_parent_indices(table["terms"]).to_numpy()
    labels = table["label"].to_numpy()

    sizes = {"terms": len(lexicon.terms), "summary": summary.shape[1], "bias": 1}
    priors = {name: np.zeros(size) for name, size in sizes.items()}
    priors["summary"][_NUM_SUMMARY_FEATURES:] = _PATTERN_PRIOR
    weights = {name: prior.copy() for name, prior in priors.items()}
    optimizer = Adam(weights, _LEARNING_RATE)
    for _ in range(_STEPS):
        errors = _predict(weights, summary, doc_idx, term_idx, values) - labels
        loss_grads = {
            "terms": np.bincount(term_idx, values * errors[doc_idx], sizes["terms"]),
            "summary": errors @ summary,
            "bias": errors.sum(),
        }
        penalty_grads = {
            name: _PENALTIES[name] * (weights[name] - priors[name]) for name in sizes
        }
        optimizer.step({name: loss_grads[name] + penalty_grads[name] for name in sizes})
    return weights
