"""Writes and reads a corpus as bit-packed token files sorted by ascending ``doc_id``.

The output folder contains the token files under ``data`` and a Parquet ``manifest`` that lists them
in order. Each task attempt uses unique file names, and the manifest is written last, from only the
attempts that Spark accepted. Orphaned files from a lost executor are therefore never read.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir import folders
from logweir.llm import arrays
from logweir.llm.bit_packing import (
    BLOCK_TOKENS,
    TokenFile,
    TokenFileWriter,
    min_bit_width,
)
from logweir.llm.corpus import ROW_KEY, select_keyed_texts, map_batches
from logweir.llm.tokenizing import Encoder, highest_id

FILE_TOKENS = 1 << 25

_TOKENS_PER_READ = 1 << 20
_FILE_FIELDS = (
    "part long, file_no long, file string, documents long, tokens long, "
    "first_doc_id long, last_doc_id long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to ``folder``, which must not exist.

    Files roll over after reaching ``file_tokens`` tokens, but documents are never split across
    files. A null or empty text is stored as just ``end_id``. Null ids sort first, and rows with
    duplicate ids are all written, ordered by text hash. Empty input produces no token files.
    """
    spark = docs.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    data_uri = to_arrow_uri(folders.qualified_uri(spark, f"{folder}/data"))
    bit_width = min_bit_width(max(end_id, highest_id(tokenizer_path)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoder = Encoder(tokenizer_path)
        file_system, data_path = FileSystem.from_uri(data_uri)
        chunks = arrays.text_chunks(batches)
        for file_no, first_chunk in enumerate(chunks):
            file_name = f"{partition_id:06}-{file_no:04}-{uuid.uuid4().hex}.tokens"
            file_system.create_dir(data_path)
            with file_system.open_output_stream(f"{data_path}/{file_name}") as stream:
                writer = TokenFileWriter(stream, bit_width, block_tokens)
                for chunk in chain([first_chunk], chunks):
                    writer.append(
                        chunk["doc_id"], encoder.encode(chunk["text"]).ended_by(end_id)
                    )
                    if writer.token_count >= file_tokens:
                        break
                doc_ids = writer.finish()
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "file_no": [file_no],
                    "file": [file_name],
                    "documents": [len(doc_ids)],
                    "tokens": [writer.token_count],
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                }
            )

    sorted_df = (
        select_keyed_texts(docs)
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
    )
    # This unpartitioned window runs in a single task, but the manifest has only one row per file.
    running_total = F.sum("tokens").over(Window.orderBy("part", "file_no"))
    manifest_df = map_batches(sorted_df, write_partition, _FILE_FIELDS).withColumn(
        "start", running_total - F.col("tokens")
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per file. ``start`` is the file's global token offset."""
    return spark.read.schema(f"{_FILE_FIELDS}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as little-endian
    32-bit integers. If ``between`` is set, only the files and blocks covering that inclusive
    ``doc_id`` range are read.
    """
    data_uri = to_arrow_uri(folders.qualified_uri(spark, f"{folder}/data"))
    manifest_df = read_manifest(spark, folder)
    if between:
        manifest_df = manifest_df.filter(
            (manifest_df.last_doc_id >= between[0])
            & (manifest_df.first_doc_id <= between[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, data_path = FileSystem.from_uri(data_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{data_path}/{entry['file']}") as source:
                yield from _documents(TokenFile(source), entry["start"], between)

    repartitioned_df = manifest_df.select("file", "start").repartition(
        max(1, manifest_df.count())
    )
    return map_batches(
        repartitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent, since tasks use Arrow file systems for I/O."""
    return re.sub("^s3[an]:", "s3:", hadoop_uri)


def _documents(
    token_file: TokenFile, file_start: int, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = token_file.doc_ids
    offsets = token_file.offsets
    if between:
        non_null_ids = doc_ids.drop_null().to_numpy()
        start = doc_ids.null_count + np.searchsorted(non_null_ids, between[0])
        stop = doc_ids.null_count + np.searchsorted(non_null_ids, between[1], "right")
        doc_ids = doc_ids[start:stop]
        offsets = offsets[start : stop + 1]
    for row_slice in arrays.bounded_slices(np.diff(offsets), _TOKENS_PER_READ):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_slice],
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": arrays.binary_array(
                    token_file.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                ),
            }
        )
