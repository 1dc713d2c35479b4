"""Turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last are filters that preserve the
input schema. The last returns one row per document chunk, with its token ids and its position in a
sequence. Null text is treated as empty, and every stage accepts an empty table.

    spark-submit --py-files logweir.zip --conf spark.checkpoint.dir=SHARED_FOLDER \\
        corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER [--work-folder FOLDER]
"""

import argparse
import uuid
from collections.abc import Callable
from functools import partial
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from logweir import folders
from logweir.llm.corpus import read_table
from logweir.llm.decontamination import drop_contaminated
from logweir.llm.exact_dedup import drop_exact_duplicates
from logweir.llm.queries import training_pieces
from logweir.llm.simhash import drop_near_duplicates
from logweir.llm.toxicity import drop_toxic, train_toxicity
from logweir.llm.training import training_labels
from logweir.session import build_session, new_work_folder, temporary_tables

_COMPLETE = "_COMPLETE"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the labeled documents and drop the documents it flags."""
    labels = training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    return drop_toxic(docs, train_toxicity(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Also applies to repeated and empty rows."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences and training steps."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each filter's output in ``work_folder``.

    ``work_folder`` defaults to a new directory under the shared folder. Pass the folder of an
    interrupted run over the same tables to resume after its last completed stage.
    """
    work_folder = work_folder or new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        path = _write_table_once(
            spark, f"{work_folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.schema(docs.schema).parquet(path)
    return final_stage(spark, docs, sf_dir)


def _write_table_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Return a completed table's path under ``folder``, writing to a unique path if none exists."""
    if markers := folders.glob_paths(spark, folder, f"*/{_COMPLETE}"):
        return f"{folder}/{dirname(markers[0])}"
    path = f"{folder}/{uuid.uuid4().hex}"
    with temporary_tables(spark):
        compute().write.parquet(path)
    folders.write_bytes(spark, f"{path}/{_COMPLETE}", b"")
    return path


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-folder", help="where stages are kept; name it again to resume"
    )
    args = parser.parse_args()
    packed_df = run(build_session("corpus-pipeline"), args.tables, args.work_folder)
    packed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
