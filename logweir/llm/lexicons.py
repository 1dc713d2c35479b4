"""Match lexicons of words and stems against texts, and select terms that discriminate a class."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.corpus import map_batches
from logweir.llm.words import TokenizedTexts, tokenize
from logweir.session import materialized

# A term is a whole word, or a prefix of one of these byte lengths followed by STEM_MARK.
STEM_BYTES = (7, 6, 5, 4)
STEM_MARK = b"*"
# Size of the sliding window within which hits count as one cluster.
PASSAGE_WORDS = 250
# Up to this many hits per passage may be background noise. Clusters that noise would produce at
# least as often as the significance level are ignored.
MAX_BACKGROUND_RATE = 0.25
SIGNIFICANCE_LEVEL = 0.05

MIN_PRECISION = 0.55


class Hits(NamedTuple):
    """Lexicon hit statistics for a batch of texts.

    ``counts`` holds the occurrences of each (``docs``, ``terms``) pair. The other fields are per
    text: ``words`` is the word count, ``total`` the hit count, and ``peak`` the maximum number of
    hits in one passage, or 1 if that cluster is not significant for a text of this length.
    ``variety`` is the number of distinct matching words, capped at ``peak``.
    """

    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    words: np.ndarray
    total: np.ndarray
    variety: np.ndarray
    peak: np.ndarray


class Lexicon:
    def __init__(self, terms: Iterable[bytes]):
        self.terms = list(dict.fromkeys(terms))

    def hits(self, words: TokenizedTexts) -> Hits:
        """Match each word to its longest term, ignoring consecutive repeats of the same word."""
        terms = pa.array(self.terms, pa.binary())
        matches = (pc.index_in(form, terms) for form in _word_forms(words.vocabulary))
        term_idx = pc.coalesce(*matches).fill_null(-1).to_numpy()[words.codes]
        is_run_start = arrays.is_run_start(words.codes)
        is_run_start[words.offsets[:-1][words.counts > 0]] = True
        positions = np.flatnonzero((term_idx >= 0) & is_run_start)
        doc_idx = np.searchsorted(words.offsets, positions, "right") - 1

        passage_ends = np.minimum(positions + PASSAGE_WORDS, words.offsets[doc_idx + 1])
        peak = np.zeros(len(words.counts), np.int64)
        np.maximum.at(
            peak,
            doc_idx,
            np.searchsorted(positions, passage_ends) - np.arange(len(positions)),
        )
        distinct_hit_docs = arrays.pair_counts(doc_idx, words.codes[positions])[0]
        total, n_distinct = (
            np.bincount(docs, minlength=len(peak))
            for docs in (doc_idx, distinct_hit_docs)
        )
        peak = np.where(
            peak > 1 + _max_chance_hits(total - peak, words.counts), peak, total > 0
        )
        text_stats = words.counts, total, np.minimum(n_distinct, peak), peak
        return Hits(*arrays.pair_counts(doc_idx, term_idx[positions]), *text_stats)


def _max_chance_hits(background_hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Estimate how many other hits could share a passage with a background hit by chance."""
    rate = np.minimum(
        background_hits * PASSAGE_WORDS / np.maximum(n_words, 1), MAX_BACKGROUND_RATE
    )
    extra_hits = np.zeros_like(background_hits)
    expected_clusters = background_hits * rate
    while (is_likely := expected_clusters >= SIGNIFICANCE_LEVEL).any():
        extra_hits += is_likely
        expected_clusters *= rate / (extra_hits + 1)
    return extra_hits


def select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[bytes]:
    """Return the terms that predict a high ``label`` (0 to 1), most discriminative first.

    A word's usage in a text is its frequency per passage, capped at 1, so an isolated occurrence in
    a long text has little weight. A term's usage must be mostly in positive texts, and
    significantly above the base rate. Terms are tested again after assigning each word to only its
    top-ranked term; otherwise a short stem could qualify solely through a longer one's matches.
    """
    base_rate = sample.agg(F.avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return []

    def compute_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, 2 * arrays.CHUNK_BYTES):
            yield _word_usage(tokenize(chunk["text"]), chunk["label"].to_numpy())

    usage = map_batches(sample, compute_usage, "word binary, all double, own double")
    words = materialized(_sum_usage(usage, "word"), "word-uses")
    forms = words.select(
        "*", F.explode(F.array_compact(F.array("word", *_stems()))).alias("term")
    )
    # Multiple-testing correction: fewer than one word is expected to pass this threshold by chance.
    rank_terms = partial(
        _rank_discriminative_terms,
        base_rate=base_rate,
        min_evidence=math.log(1 + words.count()),
    )
    # The limit bounds the broadcast size.
    candidates = F.broadcast(rank_terms(forms).limit(max_terms).select("term", "rank"))
    best_term = F.min_by("term", "rank").alias("term")
    assigned = forms.join(candidates, "term").groupBy(*words.columns).agg(best_term)
    return [bytes(row.term) for row in rank_terms(assigned).take(max_terms)]


def _sum_usage(uses: DataFrame, key: str) -> DataFrame:
    return uses.groupBy(key).agg(F.sum("all").alias("all"), F.sum("own").alias("own"))


def _rank_discriminative_terms(
    uses: DataFrame, base_rate: float, min_evidence: float
) -> DataFrame:
    """Rank qualifying terms by log-likelihood ratio against ``base_rate``, then by specificity."""
    positive = F.col("own")
    negative = F.col("all") - F.col("own")
    precision = F.col("own") / F.col("all")
    negative_llr = F.zeroifnull(negative * F.ln((1 - precision) / (1 - base_rate)))
    llr = F.round(positive * F.ln(precision / base_rate) + negative_llr, 6)
    is_discriminative = (precision > max(MIN_PRECISION, base_rate)) & (
        llr >= min_evidence
    )
    rank = F.struct(
        -llr, F.endswith("term", F.lit(STEM_MARK)), -F.length("term"), "term"
    )
    return (
        _sum_usage(uses, "term")
        .filter(is_discriminative)
        .withColumn("rank", rank)
        .orderBy("rank")
    )


def _stems() -> Iterator[Column]:
    for size in STEM_BYTES:
        stem = F.concat(F.substring("word", 1, size), F.lit(STEM_MARK))
        yield F.when(F.length("word") >= size, stem)


def _word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words, then their stems of each length (null where a word is too short)."""
    yield vocabulary
    lengths = pc.binary_length(vocabulary)
    for size in STEM_BYTES:
        stems = pc.binary_join_element_wise(
            pc.binary_slice(vocabulary, 0, size), STEM_MARK, b""
        )
        yield pc.if_else(pc.greater_equal(lengths, size), stems, None)


def _word_usage(words: TokenizedTexts, labels: np.ndarray) -> pa.RecordBatch:
    """Compute each word's total usage (``all``) and label-weighted usage (``own``)."""
    doc_idx, codes, counts = arrays.pair_counts(
        arrays.run_indices(words.counts), words.codes
    )
    usage = np.minimum(counts * PASSAGE_WORDS / words.counts[doc_idx], 1)
    totals = (
        np.bincount(codes, weights).astype(float)
        for weights in (usage, usage * labels[doc_idx])
    )
    return pa.record_batch([words.vocabulary, *totals], names=["word", "all", "own"])
