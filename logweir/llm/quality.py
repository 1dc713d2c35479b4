"""Score document quality from passage features, using only document-level labels.

Gated attention learns which passages determine a document's label, so a little boilerplate does not
mask a low-quality document, and a low-quality section is not averaged out in a long one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.attention import Bags, ForwardPass, Weights, fit_attention, forward
from logweir.llm.corpus import map_batches, map_texts
from logweir.llm.passages import NUM_FEATURES, NUM_STYLE_FEATURES, encode_passages
from logweir.llm.training import draw_sample
from logweir.session import temporary_tables

THRESHOLD = 0.7
MAX_LABELLED = 10_000
MAX_SAMPLE_BYTES = 48 << 20
MAX_SAMPLE_FRACTION = 0.1

# Floor on the standard deviation, which limits how much near-constant features are amplified.
_MIN_STD = 0.05


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1 over all passages. Null, empty and blank texts score 0."""
        return map_texts(self.probabilities, "double", text)

    def attention(self, text: Column | str = "text") -> Column:
        """Return the attention weight of each passage. A text's weights sum to 1."""
        return map_texts(self._attention_lists, "array<double>", text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        bags = encode_passages(texts)
        return self._forward(bags).probability * bags.features[bags.offsets[:-1]].any(
            axis=1
        )

    def _attention_lists(self, texts: pa.Array) -> pa.Array:
        bags = encode_passages(texts)
        return arrays.list_array(self._forward(bags).attention, bags.offsets)

    def _forward(self, bags: Bags) -> ForwardPass:
        return forward(self.weights, _standardize(bags, self.centre, self.spread))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Train a quality model on a sample of the documents in ``labels`` (``doc_id``, ``label``).

    The sample is capped at ``max_labelled`` whole documents and ``max_sample_bytes`` of text. A text
    larger than ``MAX_SAMPLE_FRACTION`` of the byte limit is scored normally, but excluded from
    training so it cannot dominate the sample. See ``draw_sample`` for null and duplicate handling.
    With no labels, every text that contains words scores 0.5.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches):
            features = arrays.row_lists(*encode_passages(chunk["text"]))
            yield chunk.select(["draw", "label"]).append_column("features", features)

    with temporary_tables(docs.sparkSession):
        sample = _limit_by_bytes(
            draw_sample(docs, labels, max_labelled), max_sample_bytes
        )
        encoded = map_batches(
            sample, encode_batches, "draw long, label double, features array<float>"
        )
        table = encoded.toArrow().sort_by("draw")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    passage_counts = pc.list_value_length(table["features"]).to_numpy() // NUM_FEATURES

    mean = np.zeros(NUM_FEATURES, np.float32)
    scale = np.ones(NUM_FEATURES, np.float32)
    if len(features):
        # Hashed word features keep their small scale, so learning from them takes many documents.
        mean = features.mean(axis=0)
        scale[:NUM_STYLE_FEATURES] = (
            features[:, :NUM_STYLE_FEATURES].std(axis=0).clip(_MIN_STD)
        )
    bags = _standardize(
        Bags(features, arrays.lengths_to_offsets(passage_counts)), mean, scale
    )
    return QualityModel(mean, scale, fit_attention(bags, table["label"].to_numpy()))


def _limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep documents in ``draw`` order up to a total of ``max_bytes``, skipping oversized ones.

    The running total uses a single partition, which is acceptable because the sample is small.
    """
    sizes = sample.select("draw", F.octet_length("text").alias("bytes"))
    within_limit = (
        sizes.filter(F.col("bytes") <= MAX_SAMPLE_FRACTION * max_bytes)
        .withColumn("so_far", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(F.col("so_far") <= max_bytes)
    )
    return sample.join(F.broadcast(within_limit), "draw", "left_semi")


def _standardize(bags: Bags, mean: np.ndarray, scale: np.ndarray) -> Bags:
    return Bags((bags.features - mean) / scale, bags.offsets)
