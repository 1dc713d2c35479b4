"""Deduplicates redelivered records, no matter how often or how late they arrive.

Without a watermark, streaming ``dropDuplicates`` keeps one state row per record indefinitely and
sends all duplicates of a record to one task. This module instead combines duplicates before the
shuffle and tracks each batch's offsets in a bitmap table, using one bit per offset.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from logweir.errors import OutOfOrderError
from logweir.operators import offsets
from logweir.session import cached, min_shuffle_partitions
from logweir.sinks.tables import BatchTable
from logweir.sources.base import Source


@contextmanager
def first_deliveries(
    batch: DataFrame,
    batch_id: int,
    source: Source,
    folder: str,
    in_order: bool = False,
    read_once: bool = False,
) -> Iterator[tuple[DataFrame, int | None]]:
    """Deduplicate a batch, both within itself and against earlier batches.

    Yields the new rows, cached until the context exits, and the batch's distinct record count
    (``None`` on replay). With ``in_order``, a new row whose offset is below one from an earlier
    batch raises ``OutOfOrderError``. With ``read_once``, the result is not cached separately
    when the cached batch can be reused.
    """
    identity = source.identity
    index = _DeliveredOffsetIndex(batch, source.identity, folder)
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            return stack.enter_context(cached(df))

        if _is_best_left_in_place(batch):
            num_partitions = batch.rdd.getNumPartitions()
            if not source.splits_evenly():
                # There are enough splits for the batch size, but the rows are skewed into a few.
                batch = batch.repartition(num_partitions)
            cached_df = cache(batch)
            record_count = index.add(cached_df, batch_id)
            # With many duplicates, every payload in the batch may be shuffled.
            with min_shuffle_partitions(batch.sparkSession, num_partitions):
                marked = offsets.with_bitmap_membership(
                    batch, index.repeated_within(batch_id), identity
                )
                distinct_candidates = marked.filter("is_marked").distinct()
                deduped = (
                    marked.filter("NOT is_marked")
                    .union(distinct_candidates)
                    .drop("is_marked")
                )
                if not read_once:
                    cache(deduped)
            if read_once:
                # Without a cache, the shuffles are planned only when the caller reads the rows.
                stack.enter_context(
                    min_shuffle_partitions(batch.sparkSession, num_partitions)
                )
        else:
            num_partitions = 1
            deduped = cached_df = cache(batch.distinct())
            record_count = index.add(deduped, batch_id)

        if source.may_repeat() and (
            overlapping := index.batches_overlapping(cached_df, batch_id)
        ):
            seen_bitmaps = cache(index.seen_before(batch_id, overlapping))
            with min_shuffle_partitions(batch.sparkSession, num_partitions):
                marked = offsets.with_bitmap_membership(
                    cache(deduped), seen_bitmaps, identity
                )
                deduped = cache(marked.filter("NOT is_marked").drop("is_marked"))
            if in_order and (overlap := index.overlap(deduped, up_to=batch_id - 1)):
                raise OutOfOrderError(
                    f"records must arrive in offset order, but got {overlap.asDict()}"
                )
        yield deduped, record_count


def _is_best_left_in_place(batch: DataFrame) -> bool:
    """Return whether to shuffle only the duplicate rows instead of the whole batch.

    This is worthwhile for batches with binary payloads and at least one partition per core.
    """
    has_payloads = any(dtype == "binary" for _, dtype in batch.dtypes)
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return has_payloads and batch.rdd.getNumPartitions() >= cores


def _duplicate_candidate_bits(offset: str) -> Column:
    """Aggregate a bitmap word's offsets into a mask of those that occur twice.

    If any offset occurs more than twice, the mask covers every offset present in the word.
    """
    present_bits = F.bit_or(offsets.offset_bit_mask(offset))
    even_count_bits = offsets.bitmap_and_not(
        present_bits, F.bit_xor(offsets.offset_bit_mask(offset))
    )
    at_most_twice = F.count("*") == F.bit_count(present_bits) + F.bit_count(
        even_count_bits
    )
    return F.when(at_most_twice, even_count_bits).otherwise(present_bits)


class _DeliveredOffsetIndex:
    """A bitmap index of the offsets delivered in each batch.

    Each batch also carries forward the previous maximum offset of each series, in a row with a
    null ``word``. History is thus read only as far back as redeliveries go, usually not at all.
    """

    def __init__(self, df: DataFrame, identity: Sequence[str], folder: str):
        self._identity = identity
        *self._series, self._offset = identity
        series_fields = (
            field.simpleString() for field in df.select(self._series).schema
        )
        bitmap_fields = (
            "word: bigint, bits: bigint, repeated: bigint, last_offset: bigint"
        )
        schema = ", ".join([*series_fields, bitmap_fields])
        self._table = BatchTable(df.sparkSession, folder, schema)

    def add(self, df: DataFrame, batch_id: int) -> int | None:
        """Index a batch's offsets and return the distinct count, or ``None`` if already indexed."""
        if self._table.has_batch(batch_id):
            return None
        duplicate_bits = _duplicate_candidate_bits(self._offset).alias("repeated")
        bitmaps = offsets.build_offset_bitmaps(df, self._identity, duplicate_bits)
        if batch_id > 0:
            by_series = self._table.read_batch(batch_id - 1).groupBy(self._series)
            prior_max_offsets = by_series.agg(F.max("last_offset").alias("last_offset"))
            bitmaps = bitmaps.unionByName(prior_max_offsets, allowMissingColumns=True)
        metrics = Observation()
        self._table.write(
            bitmaps.observe(metrics, offsets.count_bits("bits").alias("n")), batch_id
        )
        return metrics.get["n"] or 0

    def repeated_within(self, batch_id: int) -> DataFrame:
        """Return bitmaps whose ``bits`` include every offset duplicated within the batch."""
        bitmaps = self._table.read_batch(batch_id).filter(F.col("repeated") != 0)
        return bitmaps.withColumn("bits", F.col("repeated"))

    def overlap(self, df: DataFrame, up_to: int) -> Row | None:
        """Find a series in ``df`` with an offset at or below its maximum as of batch ``up_to``."""
        prior_offsets = self._table.read_at_least([up_to]).select(
            *self._series, "last_offset"
        )
        return (
            df.select(*self._identity)
            .unionByName(prior_offsets, allowMissingColumns=True)
            .groupBy(self._series)
            .agg(
                F.min(self._offset).alias("offset"),
                F.max("last_offset").alias("after_offset"),
            )
            .filter(F.col("offset") <= F.col("after_offset"))
            .first()
        )

    def batches_overlapping(self, df: DataFrame, batch_id: int) -> range:
        """Find the earlier batches that may contain rows of ``df``, using exponential search."""
        lookback = 0
        while lookback < batch_id and self.overlap(df, up_to=batch_id - lookback - 1):
            lookback = 2 * lookback + 1
        return range(max(batch_id - lookback, 0), batch_id)

    def seen_before(self, batch_id: int, prior_batch_ids: Sequence[int]) -> DataFrame:
        """Return bitmaps of the batch's offsets that also appear in the given earlier batches."""
        keys = [*self._series, "word"]
        bitmaps = self._table.read_batch(batch_id).select(
            *keys, F.col("bits").alias("own_bits")
        )
        intersection = F.col("bits").bitwiseAND(F.col("own_bits"))
        return (
            self._table.read_at_least(prior_batch_ids)
            .join(bitmaps, keys)
            .filter(intersection != 0)
            .groupBy(keys)
            .agg(F.bit_or(intersection).alias("bits"))
        )
