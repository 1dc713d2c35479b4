"""Predicts whether a record's first endpoint call will fail, using only the record itself."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.lines import format_template
from logweir.functions.records import byte_count, last_header, decode_utf8
from logweir.functions.statuses import succeeded
from logweir.schemas import CALL_ORDER, POSITION, POSITION_KEY
from logweir.session import materialized

# Feature hashing keeps the model size independent of the number of producers and types.
NUM_FEATURES = 1 << 14
# L2 penalty strength, in records. It shrinks rare features' weights and weakens as the data grows.
PENALTY_RECORDS = 2.0
MIN_RISK = 1e-6


def with_features(records: DataFrame) -> DataFrame:
    """Return each record's position and model features (``traits``), deduplicated by position."""
    text = decode_utf8("record_value")
    features: dict[str, Column] = {
        "producer": last_header("producer"),
        "type": F.regexp_extract(text, r'"type"\s*:\s*"([^"]*)"', 1),
        "braced": text.rlike(r"(?s)\A\s*\{.*\}\s*\z"),
        "size": F.floor(F.log2(byte_count("record_value") + 1)),
        "time": clock.truncating_div(clock.hour_of_day("record_ts"), 3),
    }
    feature_terms = (
        format_template(name + "={value}", value=value)
        for name, value in features.items()
    )
    features_df = records.select(*POSITION, F.array(*feature_terms).alias("traits"))
    return features_df.dropDuplicates(list(POSITION_KEY))


def with_first_call(features_df: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``first_called_at`` and whether that call ``failed``, dropping records with no calls."""
    first_calls_df = calls.groupBy(*POSITION_KEY).agg(
        F.min("called_at").alias("first_called_at"),
        F.min_by(~succeeded(), F.struct(*CALL_ORDER)).alias("failed"),
    )
    return features_df.join(first_calls_df, list(POSITION_KEY))


def fit(training_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``failed`` on ``traits``. The model can be saved and loaded.

    Identical examples are aggregated into weighted rows, so the optimizer only scans distinct ones.
    One failure and one success with no features are added so that both classes are always present.
    """
    pseudo_examples_df = training_df.sparkSession.range(2, numPartitions=1).select(
        F.array().cast("array<string>").alias("traits"),
        F.col("id").cast("boolean").alias("failed"),
    )
    weighted_df = materialized(
        training_df.select("traits", "failed")
        .union(pseudo_examples_df)
        .groupBy("traits", F.col("failed").cast("double").alias("label"))
        .count(),
        "failure-examples",
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PENALTY_RECORDS / weighted_df.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return PipelineModel(
        [hashing_tf, regression.fit(hashing_tf.transform(weighted_df))]
    )


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``risk``, the probability that the first call fails, to rows that have ``traits``."""
    risk = vector_to_array(F.col("probability"))[1]
    clipped_risk = F.least(F.greatest(risk, F.lit(MIN_RISK)), F.lit(1 - MIN_RISK))
    return model.transform(features_df).select(
        *features_df.columns, clipped_risk.alias("risk")
    )
