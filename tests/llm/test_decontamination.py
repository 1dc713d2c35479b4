"""Tests the FM-index and benchmark contamination detection against a brute-force scan."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.arrays import sort_with_indices
from logweir.llm.decontamination import remove_spans, drop_contaminated, find_leaks
from logweir.llm.fm_index import SENTINEL, FMIndex, WaveletTree, suffix_array
from tests.building import make_df
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.llm import plainly
from tests.llm.documents import EDGE_CASE_ROWS, corpus, prose

SEQUENCES = st.lists(st.sampled_from([SENTINEL, 1, 1, 1, 2, 5]), max_size=200).map(
    lambda s: [*s, SENTINEL]
)


def create_items_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_array_and_wavelet_ranks_match_naive_sort(symbols):
    keys = [(symbol, pos * (symbol == SENTINEL)) for pos, symbol in enumerate(symbols)]
    positions = range(len(symbols))
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        positions, key=lambda pos: keys[pos:]
    )
    ranks = WaveletTree(np.array(symbols)).own_sorted_rank(np.array(positions))
    assert np.argsort(ranks).tolist() == sorted(positions, key=symbols.__getitem__)


def test_sort_order_is_unchanged_for_keys_too_wide_to_pack():
    keys = np.array([3, 1, 3, 0, 1])
    assert (
        sort_with_indices(keys)[1].tolist() == sort_with_indices(keys << 60)[1].tolist()
    )


@settings(deadline=None)
@given(
    SEQUENCES, st.lists(st.lists(st.integers(0, 9), min_size=1, max_size=4), min_size=1)
)
def test_fm_index_finds_all_occurrences(symbols, patterns):
    padded = np.array([[*pattern, *[7] * (4 - len(pattern))] for pattern in patterns])
    index = FMIndex(np.array(symbols), sample_every=5)
    occurrences = index.occurrences(padded, np.array(list(map(len, patterns))))
    assert sorted(zip(*occurrences)) == [
        (pattern_id, pos)
        for pattern_id, pattern in enumerate(patterns)
        for pos in range(len(symbols))
        if symbols[pos : pos + len(pattern)] == pattern and SENTINEL not in pattern
    ]


def compute_expected_overlap(text, items, size):
    words = plainly.words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, plainly.words(item)) for item_id, item in items):
        length = min(size, len(item))
        ngrams = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1) if item
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + length]) in ngrams
        ):
            matched_positions.update(range(start, start + length))
            item_ids |= {str(item_id)} - {"None"}
    span_bounds = sorted(matched_positions ^ {pos + 1 for pos in matched_positions})
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(item_ids)),
        tuple(span_bounds),
    )


def check_contamination(spark, rows, items, size, **options):
    leaks_df = find_leaks(
        corpus(spark, rows), create_items_df(spark, items), size, **options
    )
    actual = collect_sorted_rows(
        leaks_df, "doc_id", "n_words", "n_hit", "item_ids", "spans"
    )
    assert Counter(
        (
            *counts,
            tuple(item_ids),
            tuple(bound for span in spans for bound in span.values()),
        )
        for *counts, item_ids, spans in actual
    ) == Counter(
        (doc_id, *compute_expected_overlap(text, items, size)) for doc_id, text in rows
    )
    return leaks_df


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 500}, {"block_bytes": 400}])
def test_results_are_independent_of_shard_and_block_size(spark, options):
    rng = random.Random(2)

    def random_text(word_limit):
        return " ".join(
            rng.choices(["a", "B,", "b", "é", "É", "c-d"], k=rng.randrange(word_limit))
        )

    rows = [(n % 70, random_text(40)) for n in range(80)]
    check_contamination(
        spark,
        [*rows, *rows[:5]],
        [(n, f"a b {random_text(6)}") for n in range(14)],
        4,
        **options,
    )


def test_handles_edge_case_documents_and_items_without_shuffle(spark):
    tail = " ".join(plainly.words(prose(9, 70_000))[-12:])
    items = [
        (10, tail),
        (9, "SAME row"),
        (9, "SAME row"),
        (2, None),
        (3, "?!"),
        (None, "no ID"),
    ]
    items.append((4, "one id with two texts"))
    assert "Exchange" not in get_query_plan(
        check_contamination(spark, EDGE_CASE_ROWS, items, 10)
    )


def test_finds_no_leaks_for_empty_items_or_documents(spark):
    check_contamination(spark, EDGE_CASE_ROWS[:4], [], 10)
    check_contamination(spark, EDGE_CASE_ROWS[1:4], [(1, "item")], 10)
    check_contamination(spark, [], [(1, "item")], 10)


def test_removes_contaminated_spans_or_documents(spark):
    docs = corpus(
        spark, [(1, "Café: ONE two, three! Été one two"), (2, "two one"), (None, None)]
    )
    items = create_items_df(spark, [(1, "one two"), (2, "three")])
    spans_df = docs.select("doc_id", "text").join(find_leaks(docs, items), "doc_id")
    assert collect_sorted_rows(spans_df.select(remove_spans("text", "spans"))) == [
        ("Café: ! Été ",),
        ("two one",),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.filter("NOT doc_id <=> 1")
    )
