"""Tests for SimHash fingerprints, anchors and connected components against brute force."""

import random
from collections import defaultdict
from itertools import combinations, combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm import anchors
from logweir.llm.components import LINK_SCHEMA, connected_components
from logweir.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from logweir.session import session_settings
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import plainly
from tests.llm.documents import EDGE_CASE_ROWS, corpus, prose


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def generate_fingerprint_clusters(num_random, num_variants, flip_counts):
    """Generate random fingerprints plus variants with a bit-flip count drawn from ``flip_counts``."""
    rng, fingerprints = random.Random(num_random), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(num_random))]:
        flipped_bits = (
            rng.sample(range(64), rng.choice(flip_counts)) for _ in range(num_variants)
        )
        fingerprints |= {
            centre,
            *(centre ^ sum(1 << bit for bit in bits) for bits in flipped_bits),
        }
    return [to_signed_int64(fingerprint) for fingerprint in fingerprints]


def check_links(spark, fingerprints, max_distance):
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    edges = collect_sorted_rows(
        anchors.find_similar_edges(fingerprints_df, max_distance)
    )
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert plainly.groups(edges) == plainly.groups(similar_pairs)
    return edges, similar_pairs


def test_simhash_matches_reference_implementation():
    for text in [text or "" for _, text in EDGE_CASE_ROWS] + [
        "a B",
        "a b c d e",
        "x " * 9,
    ]:
        assert simhash(text.encode()) == to_signed_int64(plainly.simhash(text))


def test_each_word_has_exactly_one_anchor_within_covering_radius():
    words = np.random.default_rng(0).integers(1 << anchors.CODE_BITS, size=2000)
    codewords, word_indices = anchors.anchors_within(words, anchors.COVERING_RADIUS)
    assert word_indices.tolist() == list(range(len(words)))
    assert not anchors.syndromes(codewords).any()
    assert np.bitwise_count(codewords ^ words).max() == anchors.COVERING_RADIUS


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5])
def test_similarity_groups_match_brute_force_at_distance_threshold(spark, max_distance):
    check_links(
        spark,
        generate_fingerprint_clusters(600, 1, [max_distance, max_distance + 1]),
        max_distance,
    )


def test_tiling_skewed_anchors_preserves_connectivity(spark, monkeypatch):
    for name, value in {
        "SAMPLED_SHARE": 1.0,
        "TILE_RESIDENTS": 3,
        "TILE_VISITORS": 5,
    }.items():
        monkeypatch.setattr(anchors, name, value)
    check_links(spark, generate_fingerprint_clusters(3, 250, [4, 5, 6]), 4)


def test_dense_cluster_does_not_emit_all_pairs(spark):
    edges, similar_pairs = check_links(spark, list(range(1024)), 4)
    assert len(edges) < len(similar_pairs) / 10


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(1000, 9000), 150)
    edges = [
        *pairwise(chain),
        *((-1, leaf) for leaf in range(300)),
        (500, 501),
        (501, 500),
    ]
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, edges, LINK_SCHEMA))
    ):
        members[component].add(node)
    assert set(map(frozenset, members.values())) == plainly.groups(edges)


def test_large_component_is_distributed_across_tasks(spark, as_at_scale):
    star_df = spark.range(1, 4000).select(
        F.lit(0).cast("long").alias("a"), F.col("id").alias("b")
    )
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_aqe_or_broadcast_conf):
        components_df = connected_components(star_df)
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (4000,)
    ]
    rows_per_task_df = (
        components_df.withColumn("file", F.input_file_name()).groupBy("file").count()
    )
    assert max(collect_sorted_rows(rows_per_task_df, "count")) < (2000,)


def test_component_id_is_min_doc_id_in_component(spark):
    near_duplicates = [(100 + n, f"{prose(n % 3, 900)} ending {n}") for n in range(30)]
    rows = [*(row for row in EDGE_CASE_ROWS if row[0] != 9), *near_duplicates]
    fingerprints = [plainly.simhash(text) for _, text in rows]
    pairs = combinations_with_replacement(range(len(rows)), 2)
    groups = plainly.groups(
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    )
    component_ids = {
        i: min(rows[j][0] for j in group) for group in groups for i in group
    }
    assert len(set(fingerprints)) > len(groups)

    actual = collect_sorted_rows(
        find_near_duplicates(corpus(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    expected = [
        (rows[i][0], to_signed_int64(fingerprints[i]), component_ids[i])
        for i in component_ids
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated_ids = collect_sorted_rows(
        drop_near_duplicates(corpus(spark, rows)), "doc_id"
    )
    assert sorted(deduplicated_ids, key=str) == sorted(
        ((component_ids[min(group)],) for group in groups), key=str
    )


def test_empty_input_returns_no_rows(no_docs):
    assert collect_sorted_rows(find_near_duplicates(no_docs)) == []
