"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logweir.llm.anchors import find_similar_edges
from logweir.llm.components import connected_components
from logweir.llm.corpus import (
    ROW_KEY,
    arrow_function,
    select_keyed_texts,
    filter_kept,
    priority_sort_key,
)
from logweir.operators.joins import broadcast_or_salted_join, salted_left_join
from logweir.session import materialized, temporary_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Bit counts are summed as uint16, so a larger batch could overflow.
_SHINGLE_BATCH_SIZE = 65_535


def simhash(utf8: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. A
    text shorter than ``shingle_words`` forms one shingle, and one with no words has fingerprint 0.
    """
    words = utf8.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply ``simhash`` to a text column, which must not contain nulls."""

    @arrow_function("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        utf8 = (text.as_buffer().to_pybytes() for text in texts)
        return pa.array([simhash(text, shingle_words) for text in utf8], pa.int64())

    return fingerprints(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per input row, with its ``fingerprint`` and its group's ``component_id``.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. ``component_id`` is the group's smallest ``doc_id`` (nulls last), and only that
    row is marked ``kept``, even if it is duplicated. Null, empty and blank texts share fingerprint 0.
    """
    fingerprint = simhash_column("text", shingle_words).alias("fingerprint")
    row_no = F.monotonically_increasing_id().alias("row_no")
    with temporary_tables(docs.sparkSession):
        fingerprints = materialized(
            select_keyed_texts(docs).select(*ROW_KEY, row_no, fingerprint),
            "fingerprints",
        )
        members = materialized(
            _with_component(fingerprints, max_distance), "members", lasting=True
        )
    groups = members.groupBy("component").agg(
        F.min(priority_sort_key()).alias("first"), F.count("*").alias("group_size")
    )
    return salted_left_join(
        members, groups, ["component"], spread_by=["row_no"]
    ).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (F.col("row_no") == F.col("first.row_no")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` group, preserving all columns."""
    decisions = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_kept(docs, decisions.filter("group_size > 1"))


def _with_component(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    # Deduplicate fingerprints so each is processed once, however many documents share it.
    nodes = materialized(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    components = connected_components(find_similar_edges(nodes, max_distance))
    component_lookup = components.withColumnRenamed("node", "fingerprint")
    members = broadcast_or_salted_join(
        fingerprints, component_lookup, ["fingerprint"], spread_by=["row_no"]
    )
    return members.withColumn("component", F.coalesce("component", "fingerprint"))
