"""Tests for the named queries and pipeline on sample tables, against SQL or Python references."""

import html
import re
import zlib
from collections import Counter
from itertools import combinations_with_replacement

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logweir.llm import queries
from logweir.llm.corpus import read_table
from logweir.session import materialized
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.llm import plainly


@pytest.fixture(scope="module")
def data_dir(sample_tables):
    return str(sample_tables / "sf0.001")


def read_column_by_id(data_dir, table, column):
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(sorted(zip(rows[0].to_pylist(), rows[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("name", ["exact_duplicate_groups", "benchmark_leaks"])
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            getattr(queries, f"{name.upper()}_SQL")
        ).to_arrow_table()
    assert_results_equal(getattr(queries, name)(spark, data_dir), expected)


def test_token_files_contain_all_documents_in_order(spark, data_dir, texts, byte_bpe):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*plainly.encode(byte_bpe, text).ids, 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(plainly.pack_token_ids(ids)))
        )
        start += len(ids)
    assert collect_sorted_rows(queries.bit_packed_tokens(spark, data_dir)) == expected
    totals_df = (
        queries.tokens_per_line(spark, data_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert collect_sorted_rows(totals_df) == [
        (doc_id, count - 1) for doc_id, _, count, _ in expected
    ]


def test_packed_pieces_match_token_checksums_and_fill_sequences(
    spark, data_dir, texts, word_bpe
):
    ids_by_doc = {
        doc_id: [*plainly.encode(word_bpe, text).ids, 2]
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, data_dir).collect():
        expected_ids = ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(plainly.pack_token_ids(expected_ids))
        sequence_lengths[piece.sequence_id, piece.context] += piece.length
    assert sequence_lengths.total() == sum(map(len, ids_by_doc.values()))
    assert (
        sum(length != context for (_, context), length in sequence_lengths.items()) <= 1
    )


def test_extracted_main_text_matches_article_element(spark, data_dir):
    expected = []
    for page_id, page in read_column_by_id(data_dir, "pages", "html").items():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in blocks))
        )
        expected.append((page_id, text, len(text)))
    result_df = queries.page_main_texts(spark, data_dir)
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars") == expected


def test_simhash_groups_match_brute_force(spark, data_dir, texts):
    fingerprints = {doc_id: plainly.simhash(text) for doc_id, text in texts.items()}
    pairs = combinations_with_replacement(fingerprints, 2)
    groups = plainly.groups(
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", min(group), len(group))
        for group in groups
        for n in group
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == sorted(
        expected
    )


def test_license_notices_counts_exact_base_phrase_matches(spark, data_dir, texts):
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    actual = collect_sorted_rows(queries.license_notices(spark, data_dir))
    for (doc_id, text), row in zip(texts.items(), actual, strict=True):
        words = plainly.words(text)
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (2, 3)
        )
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = sorted(set(matches.values()))
        assert row[:6] == (
            doc_id,
            len(words),
            len(matches),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row[6].split(",")) and row[7] == bool(row[6])


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_tables, tmp_path, query, label
):
    data_dir = sample_tables / "sf0.01"
    true_labels = read_column_by_id(data_dir, "labels", label)
    flipped_labels = [
        value ^ is_held_out(doc_id) for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    scored_df = query(spark, str(data_dir))
    assert_results_equal(query(spark, str(tmp_path)), scored_df)
    rows = collect_sorted_rows(scored_df, "doc_id", "held_out", "predicted")
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _ in rows)
    confusion = Counter(
        (true_labels[n], predicted)
        for n, held_out, predicted in rows
        if held_out and n in true_labels
    )
    for value in (0, 1):
        assert (
            confusion[value, value] >= 9 * confusion[value, 1 - value]
            and confusion[value, value]
        )


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.simhash_groups]
)
def test_result_survives_loss_of_shuffle_output_and_cache(spark, data_dir, query):
    result_df = query(spark, data_dir)
    expected = collect_sorted_rows(result_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()
    assert collect_sorted_rows(result_df) == expected


def test_pipeline_filters_at_each_stage_and_packs_remaining_docs(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    stage_rows = [set(collect_sorted_rows(docs_df))]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialized(stage(spark, docs_df, data_dir), name)
        stage_rows.append(set(collect_sorted_rows(docs_df)))
        assert stage_rows[-1] < stage_rows[-2] and len(stage_rows[-1]) > 0.8 * len(
            stage_rows[-2]
        )

    text_counts = [
        Counter("".join(row[1].split()) for row in rows) for rows in stage_rows
    ]
    assert text_counts[2] == Counter(set(text_counts[1]))
    contaminated_ids = collect_sorted_rows(
        queries.benchmark_leaks(spark, data_dir).filter("contaminated"), "doc_id"
    )
    assert stage_rows[4] == {
        row for row in stage_rows[3] if row[:1] not in contaminated_ids
    }
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert set(collect_sorted_rows(packed_df, "doc_id")) == {
        row[:1] for row in stage_rows[4]
    }


def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, data_dir, odd_docs, no_docs, tmp_path
):
    def get_packed_doc_ids(name, docs_df):
        docs_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        for table in ("labels.parquet", "benchmark.parquet"):
            pq.write_table(
                pq.read_table(f"{data_dir}/{table}")[:0], tmp_path / name / table
            )
        pieces_df = corpus_pipeline.run(spark, str(tmp_path / name))
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                pieces_df.filter("start = 0"), "doc_id"
            )
        ]

    assert get_packed_doc_ids("odd", odd_docs) == [None, 5, 6, 6, 7, 8, 9, 10, 2**40]
    assert get_packed_doc_ids("none", no_docs) == []


def test_resumed_pipeline_skips_completed_stages(spark, data_dir, folder, monkeypatch):
    calls = []

    def filter_even_ids(spark, docs_df, sf_dir):
        calls.append("even")
        return materialized(docs_df.filter("doc_id % 2 = 0"), "even")

    def filter_low_ids(spark, docs_df, sf_dir):
        calls.append("low")
        is_retry = calls.count("low") > 1
        return docs_df.filter(
            f"doc_id < 6 AND assert_true({is_retry} OR doc_id < 4) IS NULL"
        )

    stages = [
        ("even", filter_even_ids),
        ("low", filter_low_ids),
        ("last", lambda spark, docs_df, sf_dir: docs_df),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, data_dir, folder)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, folder), "doc_id"
    ) == [(0,), (2,), (4,)]
    assert calls == ["even", "low", "low"]
