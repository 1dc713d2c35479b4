"""Counts tokens per document field or section by tokenizing the full text once.

Tokenizing sections separately would produce different boundary tokens from those a model sees.
Instead, token character spans are joined with section spans in the task that tokenized the text.
A token that overlaps multiple sections is assigned according to one of the ``RULES``:

- ``largest``: to the section with the largest character overlap, with ties going to the earliest;
- ``first``: to the earliest overlapping section.

The output has one row per section, and ``section_no`` is its zero-based index in text order.
``n_tokens`` follows the rule, ``token_share`` prorates each token by character overlap, and
``n_shared`` counts the section's tokens that also overlap another section. Tokens outside all
sections get a row with null section columns, as does a document with no sections. Both ``n_tokens``
and ``token_share`` therefore sum to ``doc_tokens``. Null texts are treated as empty, and rows with
a null or duplicate id are counted independently.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.corpus import map_batches, select_texts, sanitize_text
from logweir.llm.tokenizing import Encoder, Tokens

RULES = ("largest", "first")

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "doc_id long, section_no long, section string, start_char long, end_char long, "
    "n_tokens long, token_share double, n_shared long, doc_tokens long"
)


class _Sections(NamedTuple):
    """Sorted, disjoint sections, as code point offsets into a chunk's concatenated texts."""

    docs: np.ndarray
    names: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def count_by_line(
    docs: DataFrame, tokenizer_path: str, rule: str = "largest"
) -> DataFrame:
    """Count tokens per line. Each line, with its trailing newline, is a section named ``line``."""
    return _count_tokens(select_texts(docs), _line_sections, tokenizer_path, rule)


def count_by_section(
    docs: DataFrame, sections: Column, tokenizer_path: str, rule: str = "largest"
) -> DataFrame:
    """Count tokens per section, given ``sections`` as an array of (name, start, end) structs.

    Offsets are zero-based code points and are clipped to the text. Overlapping characters belong
    to the section that starts first. A null start or end defaults to the start or end of the text,
    and null entries are skipped.
    """
    sections_col = F.array_compact(sections.cast(_SECTIONS_TYPE)).alias("sections")
    texts_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), sections_col
    )
    return _count_tokens(texts_df, _explicit_sections, tokenizer_path, rule)


def count_by_field(
    docs: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate ``fields`` and count tokens per field. Separators belong to no section."""
    values = [sanitize_text(F.col(name).cast("string")) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *values).alias("text")
    concatenated_df = docs.select("doc_id", text, F.array(*sections).alias("sections"))
    return count_by_section(concatenated_df, F.col("sections"), tokenizer_path, rule)


def _count_tokens(
    texts_df: DataFrame,
    get_sections: Callable[[pa.RecordBatch], _Sections],
    tokenizer_path: str,
    rule: str,
) -> DataFrame:
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path, with_spans=True)
        for chunk in arrays.text_chunks(batches, arrays.CHUNK_BYTES // 2):
            yield from _counts(
                chunk, encoder.encode(chunk["text"]), get_sections(chunk), rule
            )

    return map_batches(texts_df, count_partition, _COUNTS_SCHEMA)


def _text_bounds(chunk: pa.RecordBatch) -> np.ndarray:
    return arrays.char_positions(*arrays.bytes_and_offsets(chunk["text"]))


def _line_sections(chunk: pa.RecordBatch) -> _Sections:
    utf8, offsets = arrays.bytes_and_offsets(chunk["text"])
    boundaries = np.union1d(np.flatnonzero(utf8 == ord("\n")) + 1, offsets)
    doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    char_offsets = arrays.char_positions(utf8, boundaries)
    return _Sections(
        doc_idx, pa.repeat("line", len(doc_idx)), char_offsets[:-1], char_offsets[1:]
    )


def _explicit_sections(chunk: pa.RecordBatch) -> _Sections:
    bounds = _text_bounds(chunk)
    names, starts, ends = chunk["sections"].flatten().flatten()
    doc_idx = arrays.run_indices(
        pc.list_value_length(chunk["sections"]).fill_null(0).to_numpy()
    )
    doc_starts = bounds[doc_idx]
    lengths = np.diff(bounds)[doc_idx]
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, lengths)
    ends = np.clip(ends.fill_null(bounds[-1]).to_numpy(), starts, lengths)
    order = np.lexsort([starts, doc_idx])
    ends = np.maximum.accumulate((doc_starts + ends)[order])
    starts = np.maximum((doc_starts + starts)[order], np.append(0, ends)[:-1])
    return _Sections(doc_idx, names.take(order), starts, ends)


def _find_overlaps(
    spans: np.ndarray, sections: _Sections
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interval-join tokens with sections, returning each pair's indices and character overlap."""
    non_empty = np.flatnonzero(sections.ends > sections.starts)
    starts = sections.starts[non_empty]
    ends = sections.ends[non_empty]
    # Both sides are sorted, so a section's tokens are contiguous and the pairs are in token order.
    token_starts, token_ends = np.ascontiguousarray(spans.T)
    first_tokens = np.searchsorted(token_ends, starts, "right")
    counts = np.searchsorted(token_starts, ends) - first_tokens
    token_idx = arrays.concat_ranges(first_tokens, counts)
    overlap_starts = np.maximum(token_starts[token_idx], np.repeat(starts, counts))
    overlap_ends = np.minimum(token_ends[token_idx], np.repeat(ends, counts))
    return (
        token_idx,
        np.repeat(non_empty, counts),
        np.maximum(overlap_ends - overlap_starts, 1),
    )


def _counts(
    chunk: pa.RecordBatch, tokens: Tokens, sections: _Sections, rule: str
) -> Iterator[pa.RecordBatch]:
    token_idx, section_idx, overlap_chars = _find_overlaps(tokens.spans, sections)
    shares = overlap_chars / np.bincount(token_idx, overlap_chars)[token_idx]
    shared = np.flatnonzero(shares < 1)
    if rule == "largest":
        shared = shared[np.lexsort([-overlap_chars[shared], token_idx[shared]])]
    unassigned_pairs = shared[~arrays.is_run_start(token_idx[shared])]

    def count_per_section(pairs: np.ndarray | slice) -> np.ndarray:
        return np.bincount(section_idx[pairs], minlength=len(sections.docs))

    n_tokens = count_per_section(slice(None)) - count_per_section(unassigned_pairs)
    doc_tokens = np.diff(tokens.offsets)
    doc_starts = _text_bounds(chunk)[sections.docs]
    sections_per_doc = np.bincount(sections.docs, minlength=len(chunk))
    section_columns = {
        "doc_id": chunk["doc_id"].take(sections.docs),
        "section_no": arrays.concat_ranges(0, sections_per_doc),
        "section": sections.names,
        "start_char": sections.starts - doc_starts,
        "end_char": sections.ends - doc_starts,
        "n_tokens": n_tokens,
        "token_share": np.bincount(section_idx, shares, len(sections.docs)).astype(
            float
        ),
        "n_shared": count_per_section(shared),
        "doc_tokens": doc_tokens[sections.docs],
    }
    yield pa.record_batch(section_columns)

    n_unmatched = doc_tokens - np.bincount(sections.docs, n_tokens, len(chunk)).astype(
        np.int64
    )
    doc_idx = np.flatnonzero((n_unmatched > 0) | (sections_per_doc == 0))
    null_ints = pa.nulls(len(doc_idx), pa.int64())
    unmatched_columns = {
        "doc_id": chunk["doc_id"].take(doc_idx),
        "section_no": null_ints,
        "section": pa.nulls(len(doc_idx), pa.string()),
        "start_char": null_ints,
        "end_char": null_ints,
        "n_tokens": n_unmatched[doc_idx],
        "token_share": n_unmatched[doc_idx].astype(float),
        "n_shared": np.zeros(len(doc_idx), np.int64),
        "doc_tokens": doc_tokens[doc_idx],
    }
    yield pa.record_batch(unmatched_columns)
