"""Detect short license notices in text, tolerating a few typos or OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so every match contains at least one
exact seed. A single Aho-Corasick pass finds the seeds of all notices, and the regex library's much
slower fuzzy matching runs only on the few words around each hit.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from logweir.llm import arrays
from logweir.llm.corpus import map_batches, select_texts
from logweir.llm.words import NOT_ALPHANUMERIC, build_translation_table


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int


# Names and standard phrases of common licenses, each with its maximum character edit distance.
LICENSE_NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 3),
    Notice("gpl", "gnu gpl", 0),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by", "cc by 4.0", 0),
    Notice("cc-by-nc", "cc by-nc", 0),
    Notice("cc-by-nc", "attribution-noncommercial", 2),
    Notice("cc-by-nd", "cc by-nd", 0),
    Notice("cc-by-sa", "cc by-sa", 0),
    Notice("cc-by-sa", "attribution-sharealike", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)

_FOLDING = build_translation_table(NOT_ALPHANUMERIC)
_WORD = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")
_MATCH_FIELDS = {"label": pa.string(), "phrase": pa.string()} | dict.fromkeys(
    ("edits", "first_word", "end_word", "start_char", "end_char"), pa.int64()
)
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "matches": pa.list_(pa.struct(_MATCH_FIELDS)),
    }
)


class _Match(NamedTuple):
    """A notice match, with start and end offsets into the normalized text."""

    start: int
    end: int
    notice: int
    edits: int


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = LICENSE_NOTICES
) -> DataFrame:
    """Return one row per input row, with ``n_words`` and all ``matches`` ordered by position.

    Texts and phrases are normalized to words joined by single spaces, ignoring ASCII case and
    punctuation. Matches align to word boundaries. Each has the notice's ``label`` and ``phrase``,
    the edit distance (``edits``), and zero-based, end-exclusive spans in words and in code points.
    All exact matches are reported; a fuzzy match is dropped if it overlaps a better match of the
    same notice. Null and empty texts have no words and no matches.
    """
    if (
        any(
            len(_normalize_text(notice.phrase)) <= notice.max_edits
            for notice in notices
        )
        or not notices
    ):
        raise ValueError(
            "there must be a notice, and each must be longer than its edits"
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices)
        for chunk in arrays.text_chunks(batches):
            word_counts, matches = zip(*map(scanner.scan, chunk["text"].to_pylist()))
            yield pa.record_batch(
                [chunk["doc_id"], word_counts, matches], schema=_SCHEMA
            )

    return map_batches(select_texts(docs), scan_batches, from_arrow_schema(_SCHEMA))


class NoticeScanner:
    """Notice matcher whose seed automaton and fuzzy patterns are built once per task."""

    def __init__(self, notices: Sequence[Notice]):
        normalized = (
            notice._replace(phrase=_normalize_text(notice.phrase)) for notice in notices
        )
        self._notices = list(dict.fromkeys(normalized))
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={n}}}")
                for n in range(max_edits + 1)
            ]
            for _, phrase, max_edits in self._notices
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, (_, phrase, max_edits) in enumerate(self._notices):
            seed_offsets = (
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for start, end in pairwise(seed_offsets):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, ()), (notice_idx, end - 1)]
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches for a text."""
        normalized = _normalize_text(text)
        # Estimate each match's start offset, assuming no insertions or deletions before the seed.
        candidates = {
            (notice_idx, seed_end - end_in_phrase)
            for seed_end, seed_entries in self._seeds.iter(normalized)
            for notice_idx, end_in_phrase in seed_entries
        }
        matches = {
            match
            for candidate in candidates
            for match in self._verified(normalized, *candidate)
        }
        word_count = normalized.count(" ") + bool(normalized)
        return word_count, (
            list(self._described(_select_best_matches(matches), normalized, text))
            if matches
            else []
        )

    def _verified(
        self, normalized: str, notice_idx: int, start: int
    ) -> Iterator[_Match]:
        """Yield matches that start and end on word boundaries near the candidate's offsets."""
        _, phrase, max_edits = self._notices[notice_idx]
        end = start + len(phrase)
        starts = [
            i
            for i in range(start - max_edits, start + max_edits + 1)
            if _is_word_boundary(normalized, i - 1)
        ]
        ends = [
            i
            for i in range(end - max_edits, end + max_edits + 1)
            if _is_word_boundary(normalized, i)
        ]
        for left, right in (
            (left, right) for left in starts for right in ends if left < right
        ):
            for edits, pattern in enumerate(self._patterns[notice_idx]):
                if pattern.fullmatch(normalized[left:right]):
                    yield _Match(left, right, notice_idx, edits)
                    break

    def _described(
        self, matches: list[_Match], normalized: str, text: str
    ) -> Iterator[tuple]:
        word_spans = [word.span() for word in _WORD.finditer(text)]
        first_word = prev_start = 0
        for start, end, notice_idx, edits in matches:
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalized.count(" ", start, end)
            char_span = word_spans[first_word][0], word_spans[last_word][1]
            yield *self._notices[notice_idx][
                :2
            ], edits, first_word, last_word + 1, *char_span


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_FOLDING).split()).decode()


def _is_word_boundary(normalized: str, offset: int) -> bool:
    return offset in (-1, len(normalized)) or (
        0 <= offset < len(normalized) and normalized[offset] == " "
    )


def _select_best_matches(matches: set[_Match]) -> list[_Match]:
    selected, covered = [], set()
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        positions = {(match.notice, offset) for offset in range(match.start, match.end)}
        if not match.edits or covered.isdisjoint(positions):
            selected.append(match)
            covered |= positions
    return sorted(selected)
