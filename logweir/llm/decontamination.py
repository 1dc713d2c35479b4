"""Detect benchmark contamination in training documents using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words, and searches for all
benchmark windows (word n-grams) in one batch. The corpus is never shuffled. The benchmark is
broadcast in size-bounded blocks, with one pass over the corpus per block.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.corpus import (
    ROW_KEY,
    arrow_function,
    select_keyed_texts,
    map_batches,
    sanitize_text,
    exclude_rows,
)
from logweir.llm.fm_index import SENTINEL, FMIndex
from logweir.llm.words import tokenize
from logweir.session import materialized

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_LEAKS_SCHEMA = (
    "doc_id long, text_hash long, n_words long, item_ids array<string>, "
    "spans array<struct<start: long, end: long>>"
)


class _WindowIndex(NamedTuple):
    """The distinct windows of a benchmark block, stored as rows of ``vocabulary`` indices.

    ``items[item_offsets[i]:item_offsets[i + 1]]`` lists the items that contain window ``i``, as
    indices into ``item_ids``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, sorted ``item_ids`` and merged ``spans`` for each input row.

    Text is split into words on ASCII punctuation, whitespace and control characters, and A-Z is
    lowercased. A window is ``window_words`` consecutive words of a benchmark item (``item_id``,
    ``text``), or the whole item if it is shorter. ``n_hit`` counts the words covered by any window
    match. Spans are zero-based, half-open word ranges; overlapping or adjacent spans are merged.

    Null texts in either input have no words. Items with a null id still match but are omitted from
    ``item_ids``, and duplicate items are listed once. Duplicate documents each produce a row.
    """
    texts = select_keyed_texts(docs)
    first_block, *other_blocks = _blocks(benchmark, block_bytes)
    extra_leaks = []
    for block in other_blocks:
        windows = _broadcast_windows(block, window_words)
        block_leaks = _search_windows(texts, windows, shard_bytes).filter(
            F.size("spans") > 0
        )
        extra_leaks.append(materialized(block_leaks, "leaks"))
        windows.destroy()

    leaks = _search_windows(
        texts, _broadcast_windows(first_block, window_words), shard_bytes
    )
    if extra_leaks:
        leaks = _merge_leaks(leaks, reduce(DataFrame.union, extra_leaks))
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return leaks.withColumns({"item_ids": F.sort_array("item_ids"), "n_hit": n_hit})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark window, preserving all columns."""
    return exclude_rows(
        docs, find_leaks(docs, benchmark, window_words).filter(F.size("spans") > 0)
    )


def remove_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove the contaminated ``spans`` reported by ``find_leaks`` from a text."""

    @arrow_function("string")
    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned = texts.to_pylist()
        for row, row_spans in enumerate(span_lists.to_pylist()):
            if row_spans:
                words, utf8 = tokenize(texts[row : row + 1]), cleaned[row].encode()
                starts = [0, *(words.ends[span["end"] - 1] for span in row_spans)]
                stops = [
                    *(words.starts[span["start"]] for span in row_spans),
                    len(utf8),
                ]
                cleaned[row] = b"".join(
                    utf8[a:b] for a, b in zip(starts, stops)
                ).decode()
        return pa.array(cleaned, pa.string())

    return strip_spans(text, spans)


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    item_id = F.col("item_id").cast("string").alias("item_id")
    items = benchmark.select(item_id, sanitize_text().alias("text")).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + arrays.ROW_BYTES)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _broadcast_windows(block: DataFrame, window_words: int) -> Broadcast:
    table = block.toArrow()
    words = tokenize(table["text"].combine_chunks())
    item_ids = table["item_id"].combine_chunks().dictionary_encode()
    window_lengths = np.minimum(words.counts, window_words)
    window_counts = np.where(words.counts > 0, words.counts - window_lengths + 1, 0)
    rows = arrays.run_indices(window_counts)

    steps = np.arange(window_words)
    positions = arrays.concat_ranges(words.offsets[:-1], window_counts)[:, None] + steps
    padded = np.where(
        steps < window_lengths[rows, None], words.codes.take(positions, mode="clip"), -1
    )
    distinct, window_idx = np.unique(padded, axis=0, return_inverse=True)

    item_idx = item_ids.indices.fill_null(-1).to_numpy()[rows]
    item_windows, items, _ = arrays.pair_counts(
        window_idx.ravel()[item_idx >= 0], item_idx[item_idx >= 0]
    )
    item_offsets = np.searchsorted(item_windows, np.arange(len(distinct) + 1))
    lengths = (distinct >= 0).sum(axis=1)
    windows = _WindowIndex(
        words.vocabulary, distinct, lengths, item_offsets, items, item_ids.dictionary
    )
    return block.sparkSession.sparkContext.broadcast(windows)


def _search_windows(
    texts: DataFrame, windows: Broadcast, shard_bytes: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in arrays.text_chunks(batches, shard_bytes):
            yield _find_shard_leaks(shard, windows.value)

    return map_batches(texts, search_partition, _LEAKS_SCHEMA)


def _find_shard_leaks(shard: pa.RecordBatch, windows: _WindowIndex) -> pa.RecordBatch:
    words = tokenize(shard["text"])
    index = FMIndex(np.insert(words.codes + 1, words.offsets[1:], SENTINEL))
    # Words missing from the shard's vocabulary map to SENTINEL, which never matches.
    symbols = (
        pc.index_in(windows.vocabulary, words.vocabulary).fill_null(-1).to_numpy() + 1
    )
    window_idx, starts = index.occurrences(symbols[windows.words], windows.lengths)

    doc_starts = words.offsets + np.arange(len(words.offsets))
    doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
    columns = {
        "doc_id": shard["doc_id"],
        "text_hash": shard["text_hash"],
        "n_words": words.counts,
        "item_ids": _item_lists(doc_idx, window_idx, windows, len(shard)),
        "spans": _merge_spans(starts, starts + windows.lengths[window_idx], doc_starts),
    }
    return pa.record_batch(columns)


def _item_lists(
    doc_idx: np.ndarray, window_idx: np.ndarray, windows: _WindowIndex, n_docs: int
) -> pa.Array:
    doc_idx, window_idx, _ = arrays.pair_counts(doc_idx, window_idx)
    counts = np.diff(windows.item_offsets)[window_idx]
    items = windows.items[
        arrays.concat_ranges(windows.item_offsets[window_idx], counts)
    ]
    doc_idx, items, _ = arrays.pair_counts(np.repeat(doc_idx, counts), items)
    offsets = np.searchsorted(doc_idx, np.arange(n_docs + 1))
    return arrays.list_array(windows.item_ids.take(items), offsets)


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, doc_starts: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent spans. A gap occurs where all earlier spans have ended."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    offsets = np.searchsorted(starts, doc_starts)
    origins = np.repeat(doc_starts[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    return arrays.list_array(spans, offsets)


def _merge_leaks(leaks: DataFrame, extra_leaks: DataFrame) -> DataFrame:
    """Merge the item ids and spans from the other benchmark blocks into each row of ``leaks``."""
    key = F.struct(*ROW_KEY).alias("row_key")
    array_cols = ("item_ids", "spans")
    aggregated = extra_leaks.groupBy(key).agg(
        *(
            F.flatten(F.collect_set(name)).alias(f"further_{name}")
            for name in array_cols
        )
    )
    item_ids, spans = (
        F.coalesce(F.array_union(name, f"further_{name}"), name) for name in array_cols
    )
    bounds = {"starts": F.sort_array(spans.start), "ends": F.sort_array(spans.end)}
    joined = (
        leaks.select("*", key).join(aggregated, "row_key", "left").withColumns(bounds)
    )

    true_lit = F.lit(True)
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), true_lit)
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(F.get("starts", i + 1) > end, true_lit)
    )
    merged = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    return joined.select(
        *ROW_KEY, "n_words", item_ids.alias("item_ids"), merged.alias("spans")
    )
