"""Causal message chains, in which each message references its parent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.records import id_header
from logweir.operators import joins
from logweir.schemas import POSITION
from logweir.session import materialized

# Reusing a broadcast table for several joins is cheap and reduces the number of iterations.
JOINS_PER_BROADCAST = 7


def find_chain_roots(records: DataFrame) -> DataFrame:
    """Find the ``root_id`` of each message's chain and the message's ``depth`` below it.

    A chain is ``rooted`` if its first message has no parent, ``orphaned`` if that message's parent
    is unknown, and ``cyclic``, with a null root and depth, if it has no first message.

    Uses pointer jumping: each message tracks an ancestor ``root_id`` that is ``depth`` hops away,
    and every iteration extends this path with the path of that ancestor's parent. The distance at
    least doubles, so a chain of n messages takes at most about log2(n) iterations. Messages are
    excluded from further updates once resolved. If an iteration resolves none, all remaining
    messages are in a cycle or descend from one.
    """
    is_unresolved = F.isnull("chain_state")
    paths = materialized(_parent_links(records), "chain-links")
    resolved = paths.filter(~is_unresolved)
    # Most messages have neither a parent nor a child, so exclude them from the iterations.
    parent_ids = (
        paths.filter(is_unresolved)
        .select(F.col("parent_id").alias("message_id"))
        .distinct()
    )
    reachable = materialized(
        resolved.join(parent_ids, "message_id", "semi"), "chain-roots"
    )

    previous_count = None
    unresolved_count = paths.filter(is_unresolved).count()
    while unresolved_count not in (0, previous_count):
        unresolved = paths.filter(is_unresolved)
        paths = materialized(
            _jump_to_ancestors(unresolved, reachable.union(unresolved)), "chain-step"
        )
        newly_resolved = paths.filter(~is_unresolved)
        resolved = resolved.union(newly_resolved)
        reachable = reachable.union(newly_resolved)
        previous_count = unresolved_count
        unresolved_count = paths.filter(is_unresolved).count()

    return resolved.union(paths.filter(is_unresolved)).select(
        "message_id",
        F.coalesce("chain_state", F.lit("cyclic")).alias("chain_state"),
        F.when(~is_unresolved, F.col("root_id")).alias("root_id"),
        F.when(~is_unresolved, F.col("depth")).alias("depth"),
    )


def _parent_links(records: DataFrame) -> DataFrame:
    """Initialize each message's path at depth 0, using the parent ID from its first record."""
    return (
        records.select(
            *POSITION,
            id_header("message-id").alias("message_id"),
            id_header("parent-id").alias("parent_id"),
        )
        .filter(F.isnotnull("message_id"))
        .groupBy(F.xxhash64("message_id"), "message_id")
        .agg(F.min_by("parent_id", F.struct(*POSITION)).alias("parent_id"))
        .select(
            "message_id",
            F.col("message_id").alias("root_id"),
            F.lit(0).cast("bigint").alias("depth"),
            "parent_id",
            F.when(F.isnull("parent_id"), "rooted").alias("chain_state"),
        )
    )


def _jump_to_ancestors(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path of its current ``parent_id``."""
    ancestors = known_paths.toDF(
        "parent_id", *(f"above_{name}" for name in known_paths.columns[1:])
    )
    orphaned = F.when(F.isnull("above_root_id"), "orphaned")
    updated_columns = (
        "message_id",
        F.coalesce("above_root_id", "root_id").alias("root_id"),
        (F.col("depth") + F.coalesce(F.col("above_depth") + 1, F.lit(0))).alias(
            "depth"
        ),
        F.col("above_parent_id").alias("parent_id"),
        F.coalesce("chain_state", orphaned, "above_chain_state").alias("chain_state"),
    )
    if not joins.fits_broadcast(ancestors):
        # Salt the join to handle skew: a message with many descendants becomes a hot key.
        return joins.salted_left_join(
            paths, ancestors, ["parent_id"], ["message_id"]
        ).select(*updated_columns)
    for _ in range(JOINS_PER_BROADCAST):
        paths = paths.join(F.broadcast(ancestors), "parent_id", "left").select(
            *updated_columns
        )
    return paths
