"""Hamming-distance similarity join on 64-bit fingerprints, using a covering code for blocking.

The anchors are the codewords of the perfect Hamming code of length 31, whose covering radius is 1.
Each fingerprint is *indexed* under its nearest anchor and *probes* all anchors within the covering
radius plus the distance threshold. By the triangle inequality, it probes the nearest anchor of
every similar fingerprint, so comparing each anchor's probes (``visitors``) with its indexed entries
(``residents``) produces no false negatives.

A single code over all 64 bits would need thousands of probes to be as selective. Instead, each half
of a fingerprint has its own anchors and part of the threshold: with 4 differing bits, the first
half has at most 2 or the second at most 1. About 1 in 400,000 unrelated pairs becomes a candidate.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.components import LINK_SCHEMA, spanning_forest
from logweir.llm.corpus import map_batches
from logweir.session import shuffle_partitions

CODE_BITS = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7

# Anchors are hashed into cells of about this many probes. A task loads one cell at a time.
CELL_VISITS = 1 << 20
CELLS_PER_TASK = 4
# Split an anchor into tiles if its sample-estimated indexed or probe count exceeds these sizes.
TILE_RESIDENTS = 4096
TILE_VISITORS = 65_536
SAMPLED_SHARE = 1 / 256
MAX_CROWDED_ANCHORS = 100_000

_ELEMENTS_AT_ONCE = 1 << 20
_CELL_SCHEMA = "cell long, guests binary"
_GUEST = np.dtype([("room", "<u4"), ("is_resident", "?"), ("fingerprint", "<i8")])


class _AnchorAssignments(NamedTuple):
    """Fingerprint-to-anchor assignments, one per indexed entry or probe."""

    anchors: np.ndarray
    fingerprints: np.ndarray
    is_resident: np.ndarray


class _Tiling(NamedTuple):
    """Skewed anchors in ascending order, with the row and column counts of their tile grids."""

    anchors: np.ndarray
    rows: np.ndarray
    columns: np.ndarray


def find_similar_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as the full similarity graph.

    ``fingerprints`` must be materialized and deduplicated, with the single column ``fingerprint``.
    Each cell emits a spanning forest of its matches, so dense clusters do not emit every pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    probes_per_row = sum(
        np.diff(_flip_masks(radius)[1]).max() for radius in _search_radii(max_distance)
    )
    num_tasks = shuffle_partitions(fingerprints.sparkSession)
    num_cells = max(
        CELLS_PER_TASK * num_tasks,
        math.ceil(fingerprints.count() * probes_per_row / CELL_VISITS),
    )

    def iter_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_AnchorAssignments]:
        chunk_size = _ELEMENTS_AT_ONCE // probes_per_row
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield _assign_anchors(
                    batch["fingerprint"][start : start + chunk_size].to_numpy(),
                    max_distance,
                )

    def count_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_counts, iter_assignments(batches))

    sample = fingerprints.sample(SAMPLED_SHARE, seed=0)
    tiling = _plan_tiling(
        map_batches(
            sample, count_assignments, "anchor long, residents long, visitors long"
        )
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_by_cell(_assign_tiles(chunk, tiling), num_cells)
            for chunk in iter_assignments(batches)
        )

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        entries = arrays.bytes_and_offsets(cell["guests"].combine_chunks())[0].view(
            _GUEST
        )
        return pa.table(
            list(_compare_candidates(entries, max_distance)), names=["a", "b"]
        )

    # Anchor assignment expands the data about 100x, so the input files would give too few tasks.
    partitioned = map_batches(
        fingerprints.repartition(num_tasks), partition_batches, _CELL_SCHEMA
    )
    return partitioned.groupBy("cell").applyInArrow(find_cell_edges, LINK_SCHEMA)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: 0 for an anchor, else the 1-based bit to flip to reach one."""
    result = np.zeros(len(words), np.int64)
    for bit in range(CODE_BITS):
        result ^= ((words >> bit) & 1) * (bit + 1)
    return result


def anchors_within(words: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all anchors within ``radius`` bits of each word, and the matching word indices."""
    masks, offsets = _flip_masks(radius)
    syndrome = syndromes(words)
    counts = np.diff(offsets)[syndrome]
    word_indices = arrays.run_indices(counts)
    return (
        words[word_indices] ^ masks[arrays.concat_ranges(offsets[syndrome], counts)],
        word_indices,
    )


@cache
def _flip_masks(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all XOR masks of up to ``radius`` bits grouped by syndrome, and the group offsets."""
    bits = [1 << bit for bit in range(CODE_BITS)]
    masks = np.array(
        [sum(subset) for n in range(radius + 1) for subset in combinations(bits, n)]
    )
    syndrome = syndromes(masks)
    return masks[np.argsort(syndrome)], arrays.lengths_to_offsets(np.bincount(syndrome))


def _search_radii(max_distance: int) -> list[int]:
    """Return each half's search radius. A similar pair is within at least one half's threshold."""
    thresholds = max_distance // 2, (max_distance - 1) // 2
    return [COVERING_RADIUS + threshold for threshold in thresholds if threshold >= 0]


def _assign_anchors(fingerprints: np.ndarray, max_distance: int) -> _AnchorAssignments:
    parts = []
    for half, radius in enumerate(_search_radii(max_distance)):
        words = (fingerprints >> (32 * half)) & ((1 << CODE_BITS) - 1)
        nearest_anchors, _ = anchors_within(words, COVERING_RADIUS)
        probe_anchors, word_indices = anchors_within(words, radius)
        # Matching is symmetric, so only the probe toward the higher anchor is needed.
        selected = np.flatnonzero(probe_anchors >= nearest_anchors[word_indices])
        probes = fingerprints[word_indices[selected]]
        half_tag = half << CODE_BITS
        parts.append(
            _AnchorAssignments(
                nearest_anchors | half_tag,
                fingerprints,
                np.ones(len(nearest_anchors), bool),
            )
        )
        parts.append(
            _AnchorAssignments(
                probe_anchors[selected] | half_tag,
                probes,
                np.zeros(len(selected), bool),
            )
        )
    return _AnchorAssignments(*map(np.concatenate, zip(*parts)))


def _counts(stays: _AnchorAssignments) -> pa.RecordBatch:
    is_indexed = stays.is_resident.astype(np.int64)
    columns = {
        "anchor": stays.anchors,
        "residents": is_indexed,
        "visitors": 1 - is_indexed,
    }
    return pa.record_batch(columns)


def _plan_tiling(sample_counts: DataFrame) -> _Tiling:
    """Plan tiles for the most skewed anchors. Others are compared unsplit, with the same result."""
    num_rows, num_columns = (
        F.greatest(F.lit(1), F.ceil(F.sum(name) / (SAMPLED_SHARE * size)))
        for name, size in (("residents", TILE_RESIDENTS), ("visitors", TILE_VISITORS))
    )
    grids = sample_counts.groupBy("anchor").agg(
        num_rows.alias("rows"), num_columns.alias("columns")
    )
    num_tiles = F.col("rows") * F.col("columns")
    skewed_anchors = (
        grids.filter(num_tiles > 1)
        .orderBy(num_tiles.desc(), "anchor")
        .take(MAX_CROWDED_ANCHORS)
    )
    return _Tiling(*np.array(sorted(skewed_anchors), np.int64).reshape(-1, 3).T)


def _assign_tiles(stays: _AnchorAssignments, tiling: _Tiling) -> _AnchorAssignments:
    """Salt skewed anchors: replicate indexed entries across a tile row, probes across a column."""
    if not len(tiling.anchors):
        return stays
    grid_indices = np.searchsorted(tiling.anchors, stays.anchors) % len(tiling.anchors)
    is_skewed = tiling.anchors[grid_indices] == stays.anchors
    num_rows, num_columns = (
        np.where(is_skewed, sizes[grid_indices], 1) for sizes in tiling[1:]
    )
    num_salts = np.where(stays.is_resident, num_rows, num_columns)
    num_replicas = np.where(stays.is_resident, num_columns, num_rows)
    salt = np.repeat(
        arrays.fibonacci_hash(stays.fingerprints) % num_salts, num_replicas
    )
    replica_index = arrays.concat_ranges(0, num_replicas)
    anchors, fingerprints, is_indexed = (
        np.repeat(values, num_replicas) for values in stays
    )
    row = np.where(is_indexed, salt, replica_index)
    column = np.where(is_indexed, replica_index, salt)
    return _AnchorAssignments(
        anchors + (row << 32) + (column << 48), fingerprints, is_indexed
    )


def _partition_by_cell(stays: _AnchorAssignments, num_cells: int) -> pa.RecordBatch:
    """Hash-partition by anchor or tile into one row per cell. Collisions only add comparisons."""
    buckets = arrays.fibonacci_hash(stays.anchors)
    cell_ids, order = arrays.sort_with_indices(buckets % num_cells)
    entries = np.empty(len(order), _GUEST)
    entries["room"] = buckets[order]
    entries["is_resident"] = stays.is_resident[order]
    entries["fingerprint"] = stays.fingerprints[order]
    starts = np.flatnonzero(arrays.is_run_start(cell_ids))
    packed = arrays.binary_array(entries, np.append(starts, len(entries)))
    return pa.record_batch({"cell": cell_ids[starts], "guests": packed})


def _compare_candidates(guests: np.ndarray, max_distance: int) -> np.ndarray:
    """Compare each probe with the indexed entries in its bucket, in bounded chunks of pairs."""
    indexed = guests[guests["is_resident"]]
    probes = guests[~guests["is_resident"]]
    buckets, order = arrays.sort_with_indices(indexed["room"].astype(np.int64))
    indexed_fingerprints = indexed["fingerprint"][order]
    starts = np.searchsorted(buckets, probes["room"])
    counts = np.searchsorted(buckets, probes["room"], "right") - starts
    edges = np.zeros((2, 0), np.int64)
    for chunk in arrays.bounded_slices(counts, _ELEMENTS_AT_ONCE):
        a = np.repeat(probes["fingerprint"][chunk], counts[chunk])
        b = indexed_fingerprints[arrays.concat_ranges(starts[chunk], counts[chunk])]
        is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        edges = spanning_forest(np.hstack([edges, [a[is_match], b[is_match]]]))
    return edges
