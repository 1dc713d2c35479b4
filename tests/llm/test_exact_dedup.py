"""Tests block-based exact deduplication against full-text comparison."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweir.llm import exact_dedup
from logweir.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.llm.documents import EDGE_CASE_ROWS, corpus

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[body].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (
            member[2],
            min(group)[2],
            len(group),
            not rank,
            hashlib.sha256(body.encode()).hexdigest(),
        )
        for body, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


def generate_similar_texts():
    """Generate short texts from a small alphabet so blocks, prefixes and full texts repeat."""
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaé \n", k=rng.randrange(14))) for _ in range(400)]
    return list(enumerate([*texts, *["aéaaéa éaa"] * 200]))


@pytest.fixture
def stored(monkeypatch):
    """Capture the query plan and contents of each DataFrame the operator materializes."""
    captured = []
    materialize = exact_dedup.materialized

    def materialize_and_capture(df, name, lasting=False):
        captured.append((get_query_plan(df), materialize(df, name, lasting=True)))
        return captured[-1][1]

    monkeypatch.setattr(exact_dedup, "materialized", materialize_and_capture)
    return captured


def test_groups_edge_case_rows_without_python_udfs(odd_docs, stored):
    result = find_exact_duplicates(odd_docs, block_bytes=32_768)
    assert Counter(collect_sorted_rows(result, *COLUMNS)) == expected(EDGE_CASE_ROWS)
    assert not re.search("Python|Arrow|Pandas", "".join(plan for plan, _ in stored))


def test_hot_block_is_salted_and_gets_single_id(spark, monkeypatch, stored):
    monkeypatch.setattr(exact_dedup, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(exact_dedup, "HOT_IN_SAMPLE", 100)
    result = find_exact_duplicates(
        corpus(spark, generate_similar_texts()), block_bytes=3
    )
    assert Counter(collect_sorted_rows(result, *COLUMNS)) == expected(
        generate_similar_texts()
    )
    for _, block_ids_df in stored[:-1]:
        assert (
            max(Counter(collect_sorted_rows(block_ids_df, "bucket", "salt")).values())
            < 100
        )


@pytest.mark.parametrize("sampled_share", [0.0, 1.0])
def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch, sampled_share):
    monkeypatch.setattr(exact_dedup, "SAMPLED_SHARE", sampled_share)
    monkeypatch.setattr(F, "hash", lambda column: F.lit(-1))
    result = find_exact_duplicates(
        corpus(spark, generate_similar_texts()), block_bytes=5
    )
    assert Counter(collect_sorted_rows(result, *COLUMNS)) == expected(
        generate_similar_texts()
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (3, "ab  "),
        (4, "c"),
        (4, "c"),
        (4, "d"),
        (5, None),
        (5, ""),
    ]
    docs = corpus(spark, [*rows, (None, "d"), (None, "a b")])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    remaining = [
        (doc_id, text or "")
        for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ]
    assert remaining == [(None, "a b"), (2, "a  b"), (4, "c"), (4, "d"), (5, "")]


def test_empty_input_returns_no_rows(no_docs):
    assert collect_sorted_rows(find_exact_duplicates(no_docs), *COLUMNS) == []
