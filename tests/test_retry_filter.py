"""Deduplicating retried messages processes the payloads only once."""

import pytest

from logweir.operators import joins
from logweir.streaming import deliveries
from logweir.streaming.in_order import MessageDeduplicationJob
from tests.building import NO_RESTARTS, MicroBatchSource, record
from tests.comparing import collect_sorted_rows


def make_message(offset, message_id, **record_fields):
    return record(offset, headers=[("message-id", message_id)], **record_fields)


def test_join_is_cached_before_evaluation_and_output_is_not_cached(
    spark, tmp_path, folder, monkeypatch
):
    is_cached = {}

    def capture_cache_state(joined_df):
        is_cached["joined"] = joined_df.is_cached
        return True

    monkeypatch.setattr(deliveries, "_is_best_left_in_place", capture_cache_state)
    job = MessageDeduplicationJob(
        MicroBatchSource(spark, tmp_path / "feed", [make_message(1, b"a")]), folder
    )
    job.passed.write = lambda df, batch_id: is_cached.update(output=df.is_cached)
    job.run(restart_policy=NO_RESTARTS)
    assert is_cached == {"joined": True, "output": False}


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_duplicates_and_records_without_message_id_are_emitted_once(
    spark, tmp_path, folder, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(deliveries, "_is_best_left_in_place", lambda batch_df: True)
    original = make_message(1, b"a", value=None, key=None)
    retry = make_message(2, b"a")
    other_records = [
        make_message(3, b""),
        make_message(4, None),
        record(5),
        make_message(2, b"a", partition=1),
    ]
    batches = (
        [retry, original, *other_records] * 2,
        [],
        [make_message(6, b"a"), make_message(7, b""), make_message(7, b"")],
        [original, retry, *other_records, make_message(8, b"b")],
    )
    job = MessageDeduplicationJob(
        MicroBatchSource(spark, tmp_path / "feed", *batches), folder
    )
    job.run(restart_policy=NO_RESTARTS)
    assert collect_sorted_rows(
        job.result(), "partition_no", "record_offset", "message_id"
    ) == [
        (0, 1, "a"),
        *((0, offset, None) for offset in (3, 4, 5, 7)),
        (0, 8, "b"),
        (1, 2, "a"),
    ]
