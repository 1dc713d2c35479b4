"""Tests that sequence packing preserves tokens, fills sequences and balances device load."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.packing import (
    TIERS,
    attention_cost,
    pack_sequences,
    explode_pieces,
    plan_placements,
)
from logweir.session import session_settings
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.llm import plainly
from tests.llm.documents import EDGE_CASE_ROWS, corpus, prose


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 3))
def test_places_each_token_once_with_at_most_one_partial_sequence(lengths, devices):
    placements = list(plan_placements(lengths, [4, 8, 32], devices))
    placed_tokens = [
        (piece.doc, piece.start + n)
        for placement in placements
        for piece in placement.pieces
        for n in range(piece.length)
    ]
    assert sorted(placed_tokens) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    gaps = sorted(
        p.context - sum(piece.length for piece in p.pieces) for p in placements
    )
    assert set(gaps[:-1]) <= {0} and min(gaps, default=0) >= 0

    loads = Counter()
    for placement in placements:
        loads[placement.step, placement.device] += placement.context
    last_step = placements[-1].step if placements else 0
    assert all(
        loads[step, device] == 32
        for step in range(last_step)
        for device in range(devices)
    )
    assert len({(p.step, p.context) for p in placements}) == len(
        {p.step for p in placements}
    )


def test_fills_long_context_from_shorter_tier_without_promoting_remaining_docs():
    placements = plan_placements([3, 13, 4, 2, 2], tiers=[4, 16], devices=1)
    windows = [(p.context, sorted(piece.doc for piece in p.pieces)) for p in placements]
    assert windows == [(16, [0, 1]), (4, [2]), (4, [3, 4])]


def test_limits_document_splits_and_balances_device_load():
    rng = random.Random(0)
    lengths = [
        min(1 + int(rng.lognormvariate(6.2, 1.0)), TIERS[-1]) for _ in range(8000)
    ]
    placements = list(plan_placements(lengths, TIERS, devices=8))
    assert {placement.context for placement in placements} == set(TIERS)
    assert sum(len(placement.pieces) for placement in placements) < 1.3 * len(lengths)

    costs_by_step = defaultdict(Counter)
    for step, device, _, pieces in placements:
        costs_by_step[step][device] += attention_cost(pieces)
    total_cost = sum(costs.total() for costs in costs_by_step.values())
    assert total_cost > 0.95 * sum(
        8 * max(costs.values()) for costs in costs_by_step.values()
    )


def test_documents_can_be_reconstructed_from_pieces(spark, word_bpe):
    rows = [(n, prose(n, n * 7 % 300)) for n in range(150)]
    options = {"tiers": (64, 256), "devices": 2, "pool_bytes": 50_000}
    sequences_df = pack_sequences(corpus(spark, rows), word_bpe, 2, **options)
    pieces = explode_pieces(sequences_df).toArrow().to_pylist()

    for doc_id, text in rows:
        sorted_pieces = sorted(
            (p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"]
        )
        ids = [*plainly.encode(word_bpe, text).ids, 2]
        assert b"".join(
            piece["ids"] for piece in sorted_pieces
        ) == plainly.pack_token_ids(ids)
        assert [p["start"] for p in sorted_pieces] == [
            0,
            *accumulate(p["length"] for p in sorted_pieces[:-1]),
        ]
        assert {piece["doc_tokens"] for piece in sorted_pieces} == {len(ids)}
    for sequence_id in {piece["sequence_id"] for piece in pieces}:
        sorted_pieces = sorted(
            (p["offset"], p["length"])
            for p in pieces
            if p["sequence_id"] == sequence_id
        )
        assert [offset for offset, _ in sorted_pieces] == [
            0,
            *accumulate(length for _, length in sorted_pieces[:-1]),
        ]
    reordered_df = corpus(spark, rows[::-1]).repartition(5)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert_results_equal(
            pack_sequences(reordered_df, word_bpe, 2, **options), sequences_df
        )


def test_packs_edge_case_rows_and_empty_input(odd_docs, no_docs, word_bpe):
    expected, actual = Counter(), Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(plainly.encode(word_bpe, text)) + 1
    pieces_df = explode_pieces(pack_sequences(odd_docs, word_bpe, 2))
    for doc_id, length in collect_sorted_rows(pieces_df, "doc_id", "length"):
        actual[doc_id] += length
    assert actual == expected
    assert collect_sorted_rows(pack_sequences(no_docs, word_bpe, 2)) == []


def test_rejects_tiers_that_do_not_divide_longest_tier(no_docs, word_bpe):
    with pytest.raises(ValueError, match="divide"):
        pack_sequences(no_docs, word_bpe, 2, tiers=(3, 8))
