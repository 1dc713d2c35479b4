"""Small test corpora. All text is synthetic, including the malformed samples."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ré si tö va zu".split()
# Column names that the operators use internally.
_COLLIDING_COLUMN_NAMES = (
    "text_hash row_no row_key name value place salt bucket rank kept score label draw votes "
    "fingerprint component pool ids start spans sections matches n_chars body"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, where shorter words repeat more often."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", ".", ".\n"]) for word in words)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = make_df(spark, rows, "doc_id long, text string")
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in _COLLIDING_COLUMN_NAMES)
    )


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, label int")


EDGE_CASE_ROWS = [
    (7, prose(7, 120)),
    (3, None),
    (-4, ""),
    (2**40, " \t\r\n"),
    (5, "Twice the same row."),
    (5, "Twice the same row."),
    (6, "One id"),
    (6, "with two texts"),
    (None, "No id at all"),
    (8, "x" * 30_000),
    (9, prose(9, 70_000)),
    (10, "İ ß É \U0001f600 é \x00     <|endoftext|> don't\n\n  stop"),
]
