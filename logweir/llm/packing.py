"""Pack documents into training sequences of several context lengths and load-balanced steps.

Documents are hash-partitioned into pools of bounded size, which also mixes their sources. Within a
pool, each document is assigned to the shortest tier (context length) that fits it. Tiers are packed
longest first, and space left in a tier's windows is filled from the shorter tiers. Each training
step uses windows from one tier with similar attention cost, to avoid straggler devices.
"""

import math
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.corpus import ROW_KEY, select_keyed_texts, map_batches
from logweir.llm.tokenizing import ID_TYPE, Encoder, Tokens, highest_id
from logweir.session import shuffle_partitions

TIERS = (512, 1024, 2048, 4096)
DEVICES = 8
POOL_BYTES = 24 << 20

_SEQUENCES_PER_BATCH = 64
_SEQUENCE_SCHEMA = (
    "sequence_id long, step_id long, device long, context long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document at pool index ``doc``."""

    length: int
    doc: int
    start: int


class Placement(NamedTuple):
    step: int
    device: int
    context: int
    pieces: list[Piece]


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    devices: int = DEVICES,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per sequence: ``context`` length, ``step_id``, ``device``, ``ids``, ``pieces``.

    Every token, including the ``end_id`` appended to each text, belongs to exactly one piece.
    ``ids`` holds little-endian 32-bit token IDs that fill the context exactly, except in a pool's
    last sequence. Each device gets ``max(tiers)`` tokens per step; only a pool's last step can be
    partial. The result is independent of the input partitioning.

    A null or empty text encodes to just ``end_id``. Rows with null or duplicate IDs are packed
    normally. ``sequence_id`` and ``step_id`` are unique, but not consecutive across pools.
    """
    tiers = sorted(set(tiers))
    if (
        devices < 1
        or not tiers
        or tiers[0] < 1
        or any(tiers[-1] % tier for tier in tiers)
    ):
        raise ValueError(
            "there must be a device, and each tier must divide the longest"
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, doc_ids, tokens in _encode_pools(batches, tokenizer_path, end_id):
            placements = list(
                plan_placements(np.diff(tokens.offsets).tolist(), tiers, devices)
            )
            for batch_start in range(0, len(placements), _SEQUENCES_PER_BATCH):
                batch_placements = placements[
                    batch_start : batch_start + _SEQUENCES_PER_BATCH
                ]
                yield _build_sequence_batch(
                    batch_placements, pool_id << 32, batch_start, doc_ids, tokens
                )

    texts = select_keyed_texts(docs)
    total_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + arrays.ROW_BYTES)
    )
    num_pools = math.ceil((total_bytes.first()[0] or 1) / pool_bytes)
    pooled_texts = texts.withColumn(
        "pool", F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_pools)).cast("int")
    )
    num_partitions = min(num_pools, shuffle_partitions(docs.sparkSession))
    partitioned = pooled_texts.repartitionById(
        num_partitions, "pool"
    ).sortWithinPartitions("pool", *ROW_KEY)
    return map_batches(partitioned, pack_batches, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, each with its slice of ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    token_ids = F.substring(
        "ids", F.col("offset") * bytes_per_id + 1, F.col("length") * bytes_per_id
    )
    return (
        sequences.select("*", F.inline("pieces"))
        .withColumn("ids", token_ids)
        .drop("pieces")
    )


def plan_placements(
    lengths: Sequence[int], tiers: Sequence[int], devices: int
) -> Iterator[Placement]:
    """Assign documents of the given lengths to windows and steps. ``tiers`` must be ascending."""
    max_context = tiers[-1]
    # Sort by length so that each tier's pieces come after those of the shorter tiers.
    pending = sorted(
        Piece(min(max_context, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, max_context)
    )
    step = 0
    for shorter_context, context in reversed(list(zip([0, *tiers], tiers))):
        windows_per_step = devices * max_context // context
        windows = []
        # After placing this tier's pieces, fill its last step with shorter ones.
        while pending and (
            pending[-1].length > shorter_context or len(windows) % windows_per_step
        ):
            windows.append(_fill_window(pending, context))
        windows.sort(key=attention_cost, reverse=True)
        for offset in range(0, len(windows), windows_per_step):
            for device, pieces in _balance_across_devices(
                windows[offset : offset + windows_per_step], devices
            ):
                yield Placement(step, device, context, pieces)
            step += 1


def attention_cost(window: Sequence[Piece]) -> int:
    """Return the sum of squared piece lengths, since each piece attends only to itself."""
    return sum(piece.length**2 for piece in window)


def _fill_window(pending: list[Piece], context: int) -> list[Piece]:
    """Greedily take the longest pieces that fit. If none fits, split the shortest to fill the rest."""
    window, remaining = [], context
    while remaining and pending:
        num_fitting = bisect_right(pending, remaining, key=attrgetter("length"))
        piece = pending.pop(max(0, num_fitting - 1))
        if not num_fitting:
            insort(
                pending,
                Piece(piece.length - remaining, piece.doc, piece.start + remaining),
            )
            piece = piece._replace(length=remaining)
        window.append(piece)
        remaining -= piece.length
    return window


def _balance_across_devices(
    windows: list[list[Piece]], devices: int
) -> Iterator[tuple[int, list[Piece]]]:
    """Assign windows (sorted by descending cost) in rounds of one per device, least loaded first."""
    loads = [0] * devices
    for offset in range(0, len(windows), devices):
        devices_by_load = sorted(range(devices), key=loads.__getitem__)
        for device, window in zip(devices_by_load, windows[offset : offset + devices]):
            loads[device] += attention_cost(window)
            yield device, window


def _encode_pools(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[tuple[int, pa.Array, Tokens]]:
    """Tokenize a task's pools one at a time, yielding the pool ID, document IDs and tokens."""
    encoder = Encoder(tokenizer_path)
    # A pool's tokens dominate task memory, so store them in the smallest dtype that fits.
    token_dtype = np.min_scalar_type(max(end_id, highest_id(tokenizer_path)))
    for pool_id, pool_batches in groupby(
        _split_batches_by_pool(batches), lambda batch: batch["pool"][0].as_py()
    ):
        doc_ids = []
        lengths = []
        token_buffer = bytearray()
        for chunk in arrays.text_chunks(pool_batches):
            tokens = encoder.encode(chunk["text"]).ended_by(end_id)
            doc_ids += chunk["doc_id"].to_pylist()
            lengths += np.diff(tokens.offsets).tolist()
            token_buffer += tokens.ids.astype(token_dtype).tobytes()
        tokens = Tokens(
            np.frombuffer(token_buffer, token_dtype), arrays.lengths_to_offsets(lengths)
        )
        yield pool_id, pa.array(doc_ids, pa.int64()), tokens


def _split_batches_by_pool(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(arrays.is_run_start(batch["pool"].to_numpy()))
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def _build_sequence_batch(
    placements: list[Placement],
    id_base: int,
    batch_start: int,
    doc_ids: pa.Array,
    tokens: Tokens,
) -> pa.RecordBatch:
    steps, devices, contexts, windows = zip(*placements)
    lengths, doc_idx, starts = np.array(
        [piece for window in windows for piece in window]
    ).T
    piece_counts = np.array([len(window) for window in windows])
    piece_offsets = arrays.lengths_to_offsets(piece_counts)
    token_offsets = arrays.lengths_to_offsets(lengths)
    sequence_offsets = token_offsets[piece_offsets]
    fields = {
        "doc_id": doc_ids.take(doc_idx),
        "start": starts,
        "length": lengths,
        "doc_tokens": tokens.offsets[doc_idx + 1] - tokens.offsets[doc_idx],
        "offset": token_offsets[:-1] - np.repeat(sequence_offsets[:-1], piece_counts),
    }
    pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    token_ids = tokens.ids[
        arrays.concat_ranges(tokens.offsets[doc_idx] + starts, lengths)
    ].astype(ID_TYPE)
    columns = {
        "sequence_id": id_base + batch_start + np.arange(len(placements)),
        "step_id": id_base + np.array(steps),
        "device": np.array(devices),
        "context": np.array(contexts),
        "ids": arrays.binary_array(token_ids, sequence_offsets),
        "pieces": arrays.list_array(pieces, piece_offsets),
    }
    return pa.record_batch(columns)
