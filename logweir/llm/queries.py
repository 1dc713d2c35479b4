"""Named queries that each apply one operator, with production parameters, to a directory of tables.

A query takes a SparkSession and the data directory, and returns a DataFrame. If it is expressible
in SQL, the adjacent ``NAME_SQL`` constant holds the DuckDB reference query used by the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import (
    decontamination,
    exact_dedup,
    notices,
    packing,
    quality,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from logweir.llm.corpus import read_table
from logweir.llm.main_text import main_text_column
from logweir.llm.tokenizing import tokenizer_file
from logweir.llm.training import is_held_out, training_labels
from logweir.session import new_work_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
# Phrases whose exact matches are counted separately, equivalent to a plain phrase search.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each one's offset, length and CRC-32."""
    output_dir = new_work_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer_file(BYTE_VOCABULARY), END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY body ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = keep_id AS kept,
       sha256(body) AS text_sha256
FROM texts
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and flag the one to keep."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("text_hash")


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that each line contributes to the encoding of its whole document."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_by_line(docs, tokenizer_file(BYTE_VOCABULARY))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text_column("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "group_size"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model, excluding held-out labels, and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity(docs, training_labels(labels, "toxic"))
    return _score_documents(docs, model.score(), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model, excluding held-out labels, and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_quality(docs, training_labels(labels, "quality"))
    return _score_documents(docs, model.score(), quality.THRESHOLD)


def _score_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scores = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE kind = 'item' AND len(words) > 0
), runs AS (
    SELECT kind, id, place, size, words[place:place + size - 1] AS run
    FROM split, sizes, unnest(range(1, len(words) - size + 2)) AS places(place)
    WHERE kind = 'document' OR size = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.size)) AS word
    FROM runs doc JOIN runs item USING (run) WHERE doc.kind = 'document' AND item.kind = 'item'
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE kind = 'document' GROUP BY id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark n-grams, and the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the placement of each piece."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return pieces.drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of up to 4096 tokens; return pieces with token IDs and CRC-32."""
    sequences = packing.pack_sequences(docs, tokenizer_file(WORD_VOCABULARY), END_ID)
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
        "device",
        "ids",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the exact and fuzzy license matches in each document, with their positions.

    ``score`` is the best match's similarity (1 - edits / phrase length), or 0 if nothing matches.
    """
    doc_matches = notices.find_notices(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    similarities = F.transform(
        "matches", lambda match: 1 - match.edits / F.length(match.phrase)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return doc_matches.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.first_word).alias("first_word"),
        F.array_max(base_matches.first_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        F.size("matches").cast("long").alias("n_matches"),
    )
