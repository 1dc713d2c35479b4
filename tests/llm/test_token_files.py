"""Round-trip tests for bit-packed token files."""

import math
import shutil
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm.bit_packing import (
    TokenFile,
    TokenFileWriter,
    pack,
    unpack,
    min_bit_width,
)
from logweir.llm.token_files import (
    to_arrow_uri,
    read_manifest,
    read_token_files,
    write_token_files,
)
from logweir.llm.tokenizing import Tokens
from logweir.session import session_settings
from tests.comparing import collect_sorted_rows
from tests.llm import plainly
from tests.llm.documents import EDGE_CASE_ROWS, corpus, prose

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(width):
    for count in (0, 1, 63, 64, 201):
        ids = (
            np.random.default_rng(count)
            .integers(1 << width, size=count)
            .astype(np.uint32)
        )
        packed_int = sum(int(value) << (i * width) for i, value in enumerate(ids))
        assert pack(ids, width) == packed_int.to_bytes(
            8 * math.ceil(count * width / 64), "little"
        )
        assert unpack(pack(ids, width), width, count).tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [min_bit_width(max_id) for max_id in (0, 1, 2, 32_767, 32_768)] == [
        1,
        1,
        2,
        15,
        16,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_range_read_uses_only_overlapping_blocks():
    ids = np.arange(100, dtype=np.uint32) * 81
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, width=13, block_tokens=7)
    writer.append(pa.array([None, 4]), Tokens(ids[:30], np.array([0, 1, 30])))
    writer.append(pa.array([9]), Tokens(ids[30:], np.array([0, 70])))
    writer.finish()
    file_bytes = stream.getvalue().to_pybytes()

    file = TokenFile(pa.BufferReader(file_bytes))
    assert (file.doc_ids.to_pylist(), file.offsets.tolist()) == (
        [None, 4, 9],
        [0, 1, 30, 100],
    )
    for start, stop in [
        (0, 100),
        (0, 0),
        (6, 8),
        (7, 14),
        (29, 31),
        (99, 100),
        (100, 100),
    ]:
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    corrupted_file = TokenFile(pa.BufferReader(bytes(16) + file_bytes[16:]))
    assert corrupted_file.ids(7, 100).tolist() == ids[7:].tolist()
    with pytest.raises(IndexError):
        file.ids(0, 101)
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(file_bytes[:-1]))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, odd_docs, byte_bpe, folder):
    with session_settings(spark, NO_COALESCE_CONF):
        write_token_files(odd_docs, f"{folder} é", byte_bpe, end_id=2, block_tokens=100)
    stored_rows = collect_sorted_rows(
        read_token_files(spark, f"{folder} é"), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, counts, ids = zip(*stored_rows)

    encoded = (
        (doc_id, plainly.encode(byte_bpe, text).ids) for doc_id, text in EDGE_CASE_ROWS
    )
    expected = Counter(
        (doc_id, plainly.pack_token_ids([*token_ids, 2]))
        for doc_id, token_ids in encoded
    )
    assert Counter(zip(doc_ids, ids)) == expected
    assert list(doc_ids) == [None, *sorted(doc_ids[1:])]
    assert list(starts) == [0, *accumulate(counts[:-1])]
    files = list(Path(f"{folder} é", "data").iterdir())
    assert len(files) > 1
    assert sum(file.stat().st_size for file in files) < 2.2 * sum(counts)


def test_rolls_over_full_files_and_reads_only_files_in_manifest(
    spark, byte_bpe, folder
):
    long_text = "word " * 300_000
    docs_df = corpus(spark, [(1, long_text), (2, long_text), (3, prose(3, 9)), (4, "")])
    write_token_files(docs_df, folder, byte_bpe, end_id=70_000, file_tokens=1)
    first_file, second_file = (
        name for (name,) in collect_sorted_rows(read_manifest(spark, folder), "file")
    )
    # Simulate an orphan file left by a task attempt on a lost executor.
    shutil.copy(
        Path(folder, "data", second_file),
        Path(folder, "data", "000000-0001-lost.tokens"),
    )
    assert read_token_files(spark, folder).count() == 4

    Path(folder, "data", first_file).write_bytes(b"")
    rows_in_range = collect_sorted_rows(
        read_token_files(spark, folder, between=(3, 4)), "doc_id", "ids"
    )
    assert [doc_id for doc_id, _ in rows_in_range] == [3, 4]
    assert rows_in_range[1][1] == plainly.pack_token_ids([70_000])


def test_empty_input_round_trips_and_overwrite_is_rejected(
    spark, no_docs, byte_bpe, folder
):
    write_token_files(no_docs, folder, byte_bpe, end_id=2)
    assert collect_sorted_rows(read_token_files(spark, folder)) == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, folder, byte_bpe, end_id=2)


def test_converts_object_store_uris_to_arrow_schemes():
    # These URIs are placeholders.
    assert to_arrow_uri("s3a://bucket/s3a:tokens") == "s3://bucket/s3a:tokens"
    assert to_arrow_uri("hdfs://names:8020/tokens") == "hdfs://names:8020/tokens"
