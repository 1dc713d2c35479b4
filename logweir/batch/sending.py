"""Batch delivery of records to the endpoint, to recover from an outage or to simulate one."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir import folders
from logweir.functions.statuses import OK, is_permanent_failure, succeeded
from logweir.operators.envelopes import decode
from logweir.schemas import CALL_ORDER, POSITION, POSITION_KEY
from logweir.session import cached, new_work_folder
from logweir.sinks.endpoint import ClientFactory, EchoClient, RetryPolicy, call_endpoint
from logweir.sinks.tables import BatchTable

# Approximate maximum number of requests sent per core before the responses are persisted.
PART_REQUESTS_PER_CORE = 100_000

_ON_POSITION = list(POSITION_KEY)


def send_new_requests(
    requests: DataFrame,
    folder: str,
    client: ClientFactory = EchoClient,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Send the requests not yet sent by an earlier run on ``folder``, and return all responses.

    Results go to the ``responses`` table, and failures also go to ``undelivered``.
    They are persisted after each chunk, so a rerun after a failure repeats only the in-flight chunk.
    """
    spark = requests.sparkSession
    schema = call_endpoint(requests).schema.toNullable().toDDL()
    responses = BatchTable(spark, f"{folder}/responses", schema)
    undelivered = BatchTable(spark, f"{folder}/undelivered", schema)

    with cached(requests.join(responses.read(), _ON_POSITION, "anti")) as unsent_df:
        for chunk_df in _split_requests(unsent_df):
            responses.append(call_endpoint(chunk_df, client, retry))
    # Include batches from earlier runs, in case one failed between the two writes.
    for batch_id in range(undelivered.next_id(), responses.next_id()):
        undelivered.write(
            responses.read_batch(batch_id).filter(~F.col("delivered")), batch_id
        )
    return responses.read()


def _split_requests(requests: DataFrame) -> Iterator[DataFrame]:
    """Yield request chunks. Multiple chunks are staged as partitions to avoid full rescans."""
    spark = requests.sparkSession
    chunk_size = PART_REQUESTS_PER_CORE * spark.sparkContext.defaultParallelism
    num_chunks = math.ceil(requests.count() / chunk_size)
    if num_chunks <= 1:
        yield requests
        return
    staging_dir = new_work_folder(spark, "requests")
    chunked_df = requests.withColumn(
        "_part", F.pmod(F.xxhash64(*POSITION), F.lit(num_chunks))
    )
    chunked_df.hint("rebalance", "_part").write.partitionBy("_part").parquet(
        staging_dir
    )
    for partition_dir in folders.glob_paths(spark, staging_dir, "_part=*"):
        yield spark.read.schema(requests.schema).parquet(
            f"{staging_dir}/{partition_dir}"
        )
    folders.remove(spark, staging_dir)


def build_requests(
    records: DataFrame, transform: Callable[[Column], Column] = lambda value: value
) -> DataFrame:
    """Build one request per record with a non-null key and value, using the value as ``body``."""
    body = transform(F.col("value_text")).cast("string").alias("body")
    return (
        decode(records, on_null="drop")
        .select(*POSITION, body)
        .dropDuplicates(_ON_POSITION)
    )


def get_unsent_requests(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the requests that, per the call log, neither succeeded nor failed permanently."""
    history_df = (
        _distinct_calls(calls)
        .groupBy(*_ON_POSITION)
        .agg(
            F.count("*").alias("earlier_calls"),
            F.bool_or(succeeded()).alias("got_through"),
            F.max_by(is_permanent_failure(), F.struct(*CALL_ORDER)).alias("refused"),
        )
    )
    was_attempted = F.isnotnull("earlier_calls")
    return (
        requests.join(history_df, _ON_POSITION, "left")
        .filter(~was_attempted | ~(F.col("got_through") | F.col("refused")))
        .select(
            *requests.columns,
            F.coalesce("earlier_calls", F.lit(0)).alias("earlier_calls"),
            F.when(was_attempted, "gave_up").otherwise("never_called").alias("reason"),
        )
    )


def with_logged_statuses(
    requests: DataFrame, calls: DataFrame, retry: RetryPolicy
) -> DataFrame:
    """Add a ``script`` column for ``ScriptedClient``: the logged statuses, padded with 200."""
    max_calls = retry.max_retries + 1
    window = Window.partitionBy(*_ON_POSITION).orderBy(*CALL_ORDER)
    statuses = (
        F.lead("http_status", i, default=OK).over(window) for i in range(max_calls)
    )
    scripts_df = (
        _distinct_calls(calls)
        .withColumn("call_no", F.row_number().over(window))
        # Calls past the retry limit are never replayed. Spark applies this limit before the shuffle.
        .filter(F.col("call_no") <= max_calls)
        .withColumn("script", F.array(*statuses))
        .filter(F.col("call_no") == 1)
        .select(*POSITION, "script")
    )
    joined_df = requests.join(scripts_df, _ON_POSITION, "left")
    return joined_df.withColumn("script", F.coalesce("script", F.lit([OK] * max_calls)))


def _distinct_calls(calls: DataFrame) -> DataFrame:
    return calls.select(*POSITION, *CALL_ORDER, "http_status").distinct()
