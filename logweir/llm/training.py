"""Shared training utilities for the scorers: holdout split, bounded sampling and an optimizer."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.corpus import map_batches, select_texts
from logweir.llm.words import tokenize
from logweir.session import materialized

FOLDS = 4
HELD_OUT_FOLD = 2

# Two texts that share 80% of their word trigrams collide in at least one band 99.8% of the time.
_BANDS = 6
_HASHES_PER_BAND = 2


def is_held_out() -> Column:
    """Return whether a row's label is held out for evaluation. Always false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label`` from the rows that are not held out."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def draw_sample(
    docs: DataFrame, labels: DataFrame, max_labelled: int, max_others: int = 0
) -> DataFrame:
    """Materialize a sample with ``text``, ``label`` and ``draw``, a hash for reproducible ordering.

    The sample has up to ``max_labelled`` labelled documents, plus up to ``max_others`` from the full
    corpus, which get a null label. Labels other than 0 and 1 are ignored, and conflicting labels for
    a document are averaged. Rows with a null id are excluded, and the rest are deduplicated by id.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    label = F.col("label").cast("double")
    labelled_df = (
        labels.filter(label.isin(0, 1)).groupBy(doc_id).agg(F.avg(label).alias("label"))
    )
    ids_df = _take_lowest_hashes(labelled_df, max_labelled)
    if max_others:
        other_ids_df = _take_lowest_hashes(docs.select(doc_id), max_others)
        ids_df = ids_df.unionByName(other_ids_df, allowMissingColumns=True)
    # Safe to broadcast: there are at most max_labelled + max_others rows.
    distinct_ids_df = F.broadcast(
        ids_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    joined_df = select_texts(docs).join(distinct_ids_df, "doc_id")
    sample_df = joined_df.groupBy(_sampling_hash().alias("draw"), "label").agg(
        F.max("text").alias("text")
    )
    return materialized(sample_df, "training-sample")


def _sampling_hash() -> Column:
    return F.xxhash64("doc_id")


def _take_lowest_hashes(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest hashes, prefiltering to about twice that many."""
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(_sampling_hash() / 2.0**64 + 0.5 <= fraction)
        .orderBy(_sampling_hash())
        .limit(limit)
    )


def drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Deduplicate similar texts with MinHash LSH to avoid overfitting to large clusters."""

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches):
            for band in _min_hash_bands(chunk["text"]):
                yield pa.record_batch({"draw": chunk["draw"], "band": band})

    bands_df = map_batches(sample_df, compute_bands, "draw long, band long")
    # The window and the broadcast are both bounded by the sample size.
    min_draw = F.min("draw").over(Window.partitionBy("band"))
    duplicates_df = (
        bands_df.withColumn("first", min_draw).filter("draw > first").select("draw")
    )
    return sample_df.join(
        F.broadcast(materialized(duplicates_df, "near-copies")), "draw", "left_anti"
    )


def _min_hash_bands(texts: pa.Array) -> list[np.ndarray]:
    words = tokenize(texts)
    # Zero-pad each text to complete its trailing trigrams and give an empty text one trigram.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], 3), 0)
    counts = np.maximum(words.counts, 1)
    indices = arrays.concat_ranges(
        words.offsets[:-1] + 3 * np.arange(len(texts)), counts
    )
    trigrams = padded[indices] + 3 * padded[indices + 1] + 9 * padded[indices + 2]
    text_starts = arrays.lengths_to_offsets(counts)[:-1]
    multipliers = (
        np.random.default_rng(0).integers(1 << 62, size=(_BANDS, _HASHES_PER_BAND)) | 1
    )
    return [
        sum(
            np.minimum.reduceat(trigrams * multiplier, text_starts)
            for multiplier in band
        )
        for band in multipliers
    ]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimizer. Each step updates the given parameters in place."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999

    def __init__(self, parameters: Mapping[str, np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - self._MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self._SQUARE_DECAY) * (gradient**2 - second_moment)
            corrected_mean = first_moment / (1 - self._MEAN_DECAY**self._steps)
            corrected_rms = np.sqrt(
                second_moment / (1 - self._SQUARE_DECAY**self._steps)
            )
            self._parameters[name][...] -= (
                self._rate * corrected_mean / (corrected_rms + 1e-8)
            )
