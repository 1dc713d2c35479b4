"""Tests for per-section token counts against hand-computed values and a brute-force reference."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from logweir.llm.token_counts import (
    RULES,
    count_by_field,
    count_by_line,
    count_by_section,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import plainly
from tests.llm.documents import EDGE_CASE_ROWS, corpus, prose

SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


def count_section_tokens(spark, rows, tokenizer_path, rule="largest"):
    return count_by_section(
        make_df(spark, rows, SCHEMA), F.col("parts"), tokenizer_path, rule
    )


@pytest.mark.parametrize(("rule", "counts"), [("largest", (1, 1)), ("first", (2, 0))])
def test_token_spanning_section_boundary_follows_attribution_rule(
    spark, byte_bpe, rule, counts
):
    rows = [(1, "Hello world", [("head", 0, 7), ("tail", 7, 11)])]
    result_df = count_section_tokens(spark, rows, byte_bpe, rule)
    assert collect_sorted_rows(
        result_df, "section", "n_tokens", "token_share", "n_shared", "doc_tokens"
    ) == [
        ("head", counts[0], pytest.approx(1 + 2 / 6), 1, 2),
        ("tail", counts[1], pytest.approx(4 / 6), 1, 2),
    ]


@pytest.mark.parametrize("rule", RULES)
def test_random_section_counts_match_brute_force(spark, byte_bpe, word_bpe, rule):
    rng, rows = random.Random(3), []
    for doc_id in range(40):
        text = prose(doc_id, 12) + " \U0001f600é"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=25))
        rows.append(
            (
                doc_id,
                text,
                [("s", *span) for span in pairwise(boundaries) if rng.random() < 0.7],
            )
        )
    for tokenizer_path in (byte_bpe, word_bpe):
        expected = Counter()
        for doc_id, text, sections in rows:
            for start, end in plainly.encode(tokenizer_path, text).offsets:
                overlaps = [max(0, min(end, b) - max(start, a)) for _, a, b in sections]
                scores = overlaps if rule == "largest" else list(map(bool, overlaps))
                expected[
                    doc_id, scores.index(max(scores)) if any(overlaps) else None
                ] += 1
        actual = collect_sorted_rows(
            count_section_tokens(spark, rows, tokenizer_path, rule),
            "doc_id",
            "section_no",
            "n_tokens",
        )
        assert Counter({row[:2]: row[2] for row in actual}) == expected


def test_clamps_invalid_section_bounds(spark, byte_bpe):
    sections = [("late", 3, 99), None, ("early", None, 5), ("backward", 4, 1)]
    rows = [(1, "a b c d", sections), (2, "a b", None), (3, None, [("none", -5, None)])]
    rows.append((4, "", []))
    columns = ("doc_id", "section_no", "section", "start_char", "end_char", "n_tokens")
    assert collect_sorted_rows(
        count_section_tokens(spark, rows, byte_bpe), *columns
    ) == [
        (1, 0, "early", 0, 5, 3),
        (1, 1, "late", 5, 7, 1),
        (1, 2, "backward", 7, 7, 0),
        (2, None, None, None, None, 2),
        (3, 0, "none", 0, 0, 0),
        (4, None, None, None, None, 0),
    ]


def test_concatenates_fields_before_tokenizing(spark, byte_bpe):
    rows = [(1, "A title", "Text"), (2, None, "")]
    docs_df = make_df(spark, rows, "doc_id int, a string, text string")
    result_df = count_by_field(docs_df, ["a", "text"], byte_bpe, separator=" ")
    assert collect_sorted_rows(result_df, "doc_id", "section", "n_tokens") == [
        *[(1, "a", 2), (1, "text", 1)],
        *[(2, None, 1), (2, "a", 0), (2, "text", 0)],
    ]


def test_line_includes_trailing_newline(spark, byte_bpe):
    result_df = count_by_line(corpus(spark, [(1, "é a\nb\n\n")]), byte_bpe)
    columns = ("start_char", "end_char", "n_tokens", "token_share")
    assert collect_sorted_rows(result_df, *columns) == [
        (0, 4, 3, 3.0),
        (4, 6, 2, 1.5),
        (6, 7, 0, 0.5),
    ]


def test_line_counts_sum_to_document_totals_for_edge_case_rows(
    odd_docs, no_docs, byte_bpe
):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(plainly.encode(byte_bpe, text))
    totals_df = (
        count_by_line(odd_docs, byte_bpe)
        .groupBy("doc_id")
        .sum("n_tokens", "token_share")
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(totals_df)} == {
        doc_id: (count, pytest.approx(count)) for doc_id, count in expected.items()
    }
    assert collect_sorted_rows(
        count_by_line(odd_docs.filter("text IS NULL"), byte_bpe), "n_tokens"
    ) == [(0,)]
    assert collect_sorted_rows(count_by_line(no_docs, byte_bpe)) == []
