"""Compaction of the small files that frequent batches write to a table."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

from logweir import folders
from logweir.sinks.tables import Batches, BatchTable

TARGET_BYTES = 128 << 20


def merge_small_files(
    table: BatchTable,
    target_bytes: int = TARGET_BYTES,
    committed: int | None = None,
    before_switch: Callable[[], None] = lambda: None,
) -> None:
    """Compact consecutive batches with small files into files of about ``target_bytes``.

    Only batches up to ``committed`` are compacted, since Spark may replay later ones. The default
    is all but the latest, so the job can keep running. ``before_switch`` is called after the new
    files are written but before they become active. An interrupted compaction is safe to rerun.
    """
    table.retire_superseded()
    parts = table.parts()
    committed_parts = (
        parts[:-1] if committed is None else [p for p in parts if p.last <= committed]
    )
    for group, total_bytes in _find_small_file_groups(
        table, committed_parts, target_bytes
    ):
        table.rewrite(group, math.ceil(total_bytes / target_bytes), before_switch)


def _find_small_file_groups(
    table: BatchTable, parts: Sequence[Batches], target_bytes: int
) -> Iterator[tuple[list[Batches], int]]:
    """Yield adjacent parts whose mean file size is at most half the target, with total bytes."""
    file_sizes = {
        part: [
            file.size
            for file in folders.list_data_files(table.spark, table.folder_of(part))
        ]
        for part in parts
    }

    def has_small_files(part: Batches) -> bool:
        return 2 * sum(file_sizes[part]) <= target_bytes * len(file_sizes[part])

    for group in (
        list(group) for is_small, group in groupby(parts, has_small_files) if is_small
    ):
        group_file_sizes = [size for part in group for size in file_sizes[part]]
        if len(group_file_sizes) > 1 and (len(group) > 1 or not group[0].is_merged):
            yield group, sum(group_file_sizes)
