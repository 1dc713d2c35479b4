"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Each text is stripped of whitespace and split into fixed-size blocks. Sorting assigns each distinct
block a unique integer id (``name``). Adjacent ids are paired and assigned new ids in the same way,
halving their count until one remains. That root id and its level identify the document's content.
Hashes are used only for partitioning; actual values are compared, so a hash collision cannot merge
two different texts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    filter_kept,
    priority_sort_key,
)
from logweir.operators.joins import SALTS_PER_TASK, salted_left_join
from logweir.session import materialized, shuffle_partitions, temporary_tables

BLOCK_BYTES = 2048
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Blocks seen this often in a sample are salted to reduce skew. This only affects load balancing.
SAMPLED_SHARE = 0.01
HOT_IN_SAMPLE = 5
MAX_HOT_BLOCKS = 10_000

_IDENTITY = ("level", "name")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the ``keep_id`` and ``group_size`` of each input row's duplicate group.

    Comparison ignores ASCII whitespace, so null, empty and blank texts form one group. The row with
    the most code points is marked ``kept``, with ties broken by smallest id, nulls last. Exactly
    one row is kept even if rows are identical. ``text_sha256`` is the digest of the compared bytes.
    """
    with temporary_tables(docs.sparkSession):
        documents = materialized(
            identities(docs, block_bytes), "identities", lasting=True
        )
    groups = documents.groupBy(*_IDENTITY).agg(
        F.count("*").alias("group_size"),
        F.min(priority_sort_key(-F.col("n_chars"))).alias("winner"),
    )
    return salted_left_join(documents, groups, _IDENTITY, spread_by=["row_no"]).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all columns."""
    return filter_kept(
        docs, find_exact_duplicates(docs, block_bytes).filter("group_size > 1")
    )


def identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each row a (``level``, ``name``) key, shared if and only if texts are duplicates."""
    texts = select_keyed_texts(docs)
    hot_hashes = _find_hot_hashes(
        _blocks(texts.sample(SAMPLED_SHARE, seed=0), block_bytes)
    )
    blocks = _blocks(texts, block_bytes).withColumn(
        "is_hot", F.hash("value").isin(hot_hashes)
    )
    levels = [_assign_value_ids(blocks, any_hot=bool(hot_hashes))]
    max_parts = levels[0].agg(F.max("parts")).first()[0] or 1
    for _ in range((max_parts - 1).bit_length()):
        levels.append(
            _assign_value_ids(
                _pair_adjacent_ids(levels[-1].filter("parts > 1")),
                any_hot=bool(hot_hashes),
            )
        )

    key = F.struct(*ROW_KEY).alias("row_key")
    roots = (
        level_ids.filter("parts = 1").select(key, F.lit(level).alias("level"), "name")
        for level, level_ids in enumerate(levels)
    )
    summaries = levels[0].filter("place = 0").select(key, "row_no", "summary.*")
    joined = summaries.join(reduce(DataFrame.union, roots).distinct(), "row_key")
    return joined.select("row_key.*", "row_no", "n_chars", "text_sha256", *_IDENTITY)


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into one or more block rows. The first holds the text's ``summary``."""
    body = F.regexp_replace("text", WHITE_SPACE, "").cast("binary")
    parts = F.greatest(F.lit(1), F.ceil(F.length("body") / block_bytes)).cast("int")
    summary = F.struct(
        F.length("text").alias("n_chars"), F.sha2("body", 256).alias("text_sha256")
    )
    # Generator inputs are evaluated once per text; other expressions are evaluated once per block.
    per_block = F.arrays_zip(
        F.sequence(F.lit(0), parts - 1).alias("place"),
        F.array_repeat("text_hash", parts).alias("text_hash"),
        F.array(summary).alias("summary"),
    )
    exploded = texts.withColumn("body", body).select(
        "doc_id", "body", F.inline(per_block)
    )
    value = F.substring("body", F.col("place") * block_bytes + 1, block_bytes)
    return exploded.select(
        *ROW_KEY, "place", "summary", parts.alias("parts"), value.alias("value")
    )


def _find_hot_hashes(sampled_blocks: DataFrame) -> list[int]:
    counts = sampled_blocks.groupBy(F.hash("value").alias("hash")).count()
    hot_counts = counts.filter(F.col("count") >= HOT_IN_SAMPLE).orderBy(
        F.desc("count"), "hash"
    )
    return [row.hash for row in hot_counts.take(MAX_HOT_BLOCKS)]


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids into one value, which is hot only if both ids are."""
    position, value_id = F.col("place"), F.col("name")
    left, right = (F.max(F.when(position % 2 == parity, value_id)) for parity in (0, 1))
    pair_position = F.shiftright(position, 1).alias("place")
    parts = F.shiftright(F.col("parts") + 1, 1).alias("parts")
    return names.groupBy(*ROW_KEY, pair_position, parts).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
        F.bool_and("is_hot").alias("is_hot"),
    )


def _assign_value_ids(df: DataFrame, any_hot: bool) -> DataFrame:
    """Replace ``value`` with an id (``name``) encoding its hash bucket and rank in that bucket.

    Each value is shuffled once. Hot values are first ranked within salted partitions; one
    representative per value and partition is then re-ranked to map local ranks to global ranks.
    """
    n_salts = SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    salt = F.when(
        F.col("is_hot"), F.pmod(F.xxhash64(*ROW_KEY, "place"), F.lit(n_salts))
    )
    window = Window.partitionBy("bucket", "salt").orderBy("value")
    is_representative = F.col("is_hot") & (
        F.rank().over(window) == F.row_number().over(window)
    )
    ranked = (
        df.withColumns({"bucket": F.hash("value"), "salt": salt})
        .withColumn("rank", F.dense_rank().over(window))
        .withColumn("value", F.when(is_representative, F.col("value")))
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    local_ranks = materialized(ranked, "block-names")
    global_ranks = _with_global_ranks(local_ranks) if any_hot else local_ranks
    return global_ranks.withColumn("name", _value_id()).drop(
        "value", "bucket", "salt", "rank"
    )


def _with_global_ranks(ranked: DataFrame) -> DataFrame:
    join_keys = ["bucket", "salt", "rank"]
    global_rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    rank_mapping = ranked.filter("value IS NOT NULL").select(
        *join_keys, global_rank.alias("common")
    )
    hot_rows = ranked.filter("is_hot").join(rank_mapping, join_keys).drop("rank")
    return ranked.filter("NOT is_hot").unionByName(
        hot_rows.withColumnRenamed("common", "rank")
    )


def _value_id() -> Column:
    """Pack bucket and rank into an id. The low bit flags hot values, which are ranked separately."""
    bucket, rank, is_hot = (
        F.col(name).cast("long") for name in ("bucket", "rank", "is_hot")
    )
    return F.shiftleft(bucket, 32) + 2 * rank + is_hot
