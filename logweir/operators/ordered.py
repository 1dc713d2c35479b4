"""Running aggregates and lag values that scale to large or skewed groups.

A window partitioned by a group sorts the whole group in one task, and a lane, a partition or a hot
key can hold much of a topic. This module splits large groups into slices, evaluates the window
within each slice, and adds the carryover from earlier slices using a per-slice summary table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logweir.functions.records import as_column
from logweir.operators import slices


@dataclass(frozen=True)
class RunningMeasure:
    """Defines how to compute a running value across slices.

    ``within`` evaluates it inside a slice and ``summary`` aggregates a slice, given the sort key.
    ``carried`` accumulates earlier slices' summaries, and ``combine`` merges that with ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, including_current: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if including_current else -1)


def _cumulative_measure(
    aggregate, combine, value: Column | str, including_current: bool
) -> RunningMeasure:
    return RunningMeasure(
        within=lambda window: aggregate(value).over(
            _cumulative_frame(window, including_current)
        ),
        summary=lambda _: aggregate(value),
        carried=lambda summary, window: aggregate(summary).over(
            _cumulative_frame(window, False)
        ),
        combine=combine,
    )


def total(value: Column | str) -> RunningMeasure:
    """Running sum, including the current row. Nulls count as zero."""

    def add(within: Column, carried: Column) -> Column:
        return F.coalesce(within, F.lit(0)) + F.coalesce(carried, F.lit(0))

    return _cumulative_measure(F.sum, add, value, including_current=True)


def count() -> RunningMeasure:
    """Row number within the group, starting at 1."""
    return total(F.lit(1))


def running_min(value: Column | str) -> RunningMeasure:
    """Running minimum, including the current row."""
    return _cumulative_measure(F.min, F.least, value, including_current=True)


def highest_before(value: Column | str) -> RunningMeasure:
    """Running maximum, excluding the current row."""
    return _cumulative_measure(F.max, F.greatest, value, including_current=False)


def previous_value(value: Column | str) -> RunningMeasure:
    """Value of the previous row (lag), even if it is null."""
    return RunningMeasure(
        within=lambda window: F.lag(F.struct(as_column(value).alias("value"))).over(
            window
        ),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carried=lambda summary, window: F.lag(summary).over(window),
        combine=lambda within, carried: F.when(within.isNull(), carried).otherwise(
            within["value"]
        ),
    )


def with_running_measures(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningMeasure],
    distinct: bool = False,
    sample_from: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add a column per measure, computed over each group in ascending ``order``.

    ``order`` should be unique within a group: tied rows share a slice, in nondeterministic order.
    ``distinct`` deduplicates the rows first. This function eagerly counts and samples ``df``.
    If it is expensive to read, pass a cheaper DataFrame with similar keys as ``sample_from``.
    Passing an approximate ``row_count`` skips the count.
    """
    boundaries = slices.sample_slice_boundaries(
        df if sample_from is None else sample_from, group, order, row_count
    )
    sliced = slices.with_slice(df, group, order, boundaries) if boundaries else df
    if distinct:
        sliced = sliced.distinct()

    if boundaries:
        # There are at most two slices per boundary, so slices.MAX_SLICES bounds this broadcast.
        carryover = F.broadcast(
            _compute_slice_carryover(sliced, group, order, measures)
        )
        windowed = _with_window_measures(sliced, [*group, "_slice"], order, measures)
        partials = windowed.join(
            carryover, _slice_key(group).eqNullSafe(F.col("_slice_key")), "left"
        )
    else:
        null_carryover = {f"_carried_{name}": F.lit(None) for name in measures}
        partials = _with_window_measures(sliced, group, order, measures).withColumns(
            null_carryover
        )

    combined = (
        measure.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, measure in measures.items()
    )
    return partials.select(*df.columns, *combined)


def _with_window_measures(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningMeasure],
) -> DataFrame:
    """Evaluate each measure within ``group``, sorting by hash first to avoid string comparisons."""
    window = Window.partitionBy("_hash", *group).orderBy(*order)
    hashed = df.withColumn("_hash", slices.group_hash(group))
    return hashed.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _slice_key(group: Sequence[str]) -> Column:
    # Unsliced groups share the null key, whose single row has no carryover. Filtering them out
    # instead would prevent Spark from reusing the distinct's shuffle in both branches of the plan.
    return F.when(F.isnotnull("_slice"), F.struct(*group, "_slice"))


def _compute_slice_carryover(
    sliced: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningMeasure],
) -> DataFrame:
    """For each slice, compute each measure's carryover from the earlier slices in its group."""
    key = F.col("_slice_key")
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    summaries = sliced.groupBy(_slice_key(group).alias("_slice_key")).agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(key.isNull(), *(key[name] for name in group)).orderBy(
        key["_slice"]
    )
    carryover_cols = (
        measure.carried(F.col(name), window).alias(f"_carried_{name}")
        for name, measure in measures.items()
    )
    return summaries.select(key, *carryover_cols)
