"""Tests seed-based fuzzy notice matching against brute-force edit distance on all word spans."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.notices import LICENSE_NOTICES, Notice, NoticeScanner, find_notices
from tests.comparing import collect_sorted_rows
from tests.llm import plainly
from tests.llm.documents import EDGE_CASE_ROWS, corpus, prose


def find_notice_matches(text):
    _, matches = NoticeScanner(LICENSE_NOTICES).scan(text)
    return [
        (label, edits, text[start:end]) for label, _, edits, _, _, start, end in matches
    ]


def test_finds_notices_with_edit_distances_and_spans():
    # The misspellings are intentional test data.
    text = "Été: the MIT\n(License), the Apach Licence, GeneralPublic Licnse. ALL RIGHTS RESERVED"
    assert find_notice_matches(text) == [
        ("mit", 0, "MIT\n(License"),
        ("apache", 2, "Apach Licence"),
        ("gpl", 2, "GeneralPublic Licnse"),
        ("all-rights-reserved", 0, "ALL RIGHTS RESERVED"),
    ]


@pytest.mark.parametrize(
    "text", ["permit license", "my license", "mit licensing", "mit lichen"]
)
def test_unrelated_phrases_do_not_match(text):
    assert find_notice_matches(text) == []


@settings(deadline=None, max_examples=300)
@given(st.text("abc ", max_size=40), st.integers(0, 3))
def test_seeded_search_covers_all_spans_within_max_edits(text, max_edits):
    phrase, words = "ab ca ab", plainly.words(text)
    spans = combinations(range(len(words) + 1), 2)
    distances = {
        (a, b): plainly.edit_distance(" ".join(words[a:b]), phrase) for a, b in spans
    }
    word_count, matches = NoticeScanner([Notice("x", phrase, max_edits)]).scan(text)
    actual = {(start, end): distance for _, _, distance, start, end, _, _ in matches}

    assert word_count == len(words)
    assert all(
        distances[span] == distance <= max_edits for span, distance in actual.items()
    )
    assert all(span in actual for span, distance in distances.items() if distance == 0)
    for (start, end), distance in distances.items():
        overlapping_distances = (
            d for (lo, hi), d in actual.items() if lo < end and start < hi
        )
        assert distance > max_edits or min(overlapping_distances) <= distance


def test_returns_word_counts_and_matches_for_edge_case_rows(spark, no_docs):
    rows = [*EDGE_CASE_ROWS, (11, prose(1, 70_000) + " mit license, MIT LICENSE")]
    notices_df = find_notices(corpus(spark, rows))
    expected_counts = [(doc_id, len(plainly.words(text))) for doc_id, text in rows]
    assert sorted(
        collect_sorted_rows(notices_df, "doc_id", "n_words"), key=str
    ) == sorted(expected_counts, key=str)
    matched = collect_sorted_rows(
        notices_df.filter("size(matches) > 0"), "doc_id", "matches.first_word"
    )
    assert matched == [(11, [70_000, 70_002])]
    assert collect_sorted_rows(find_notices(no_docs)) == []


def test_rejects_notice_not_longer_than_max_edits(no_docs):
    with pytest.raises(ValueError, match="longer than its edits"):
        find_notices(no_docs, [Notice("x", "ab", 2)])


def test_find_notices_ships_package_to_executors(no_docs, monkeypatch):
    sessions = []
    monkeypatch.setattr("logweir.llm.corpus.ship_package", sessions.append)
    find_notices(no_docs)
    assert sessions == [no_docs.sparkSession]
