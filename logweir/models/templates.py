"""Mines templates from log lines to help detect new warnings and errors.

Uses frequent-word clustering (Vaarandi and Pihelgas, "LogCluster", 2015). Lines are grouped into
families by their first token. Tokens that are frequent within a family form the template, and
each run of other tokens is replaced with a wildcard.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.aggregates import sum_columns
from logweir.operators import offsets
from logweir.operators.joins import broadcast_or_salted_join, salted_left_join
from logweir.session import materialized

WILDCARD = "<*>"

# Always masked: quoted strings, JSON objects, numbers and timestamps. Lines may be truncated.
_VALUES = "|".join(
    (r"\B'[^']*+'?", r'\{".*\}|\{".*', r'"[^"]*+"?', r"-?\d(?:[\d:.T-]*\d)?")
)


def count_templates_by_attempt(
    log_lines: DataFrame, min_share: float = 0.05, min_lines: int = 2
) -> DataFrame:
    """Count log lines per attempt and template, with each template's totals across attempts.

    A token is kept if it occurs in at least ``min_lines`` lines and ``min_share`` of its family.
    ``is_new`` flags the first attempt with a template, and ``first_line_no`` points to an example.
    """
    shapes = materialized(_mask_line_values(log_lines), "line-shapes")
    distinct_shapes = shapes.groupBy("shape").agg(*sum_columns("lines"))
    templates = _mine_templates(distinct_shapes, min_share, min_lines)
    counts = materialized(
        salted_left_join(shapes, templates, ["shape"], ["attempt_id"])
        .groupBy("attempt_id", F.xxhash64("template").alias("template_id"), "template")
        .agg(*sum_columns("lines"), F.min("first_line_no").alias("first_line_no")),
        "line-templates",
    )
    template_stats = counts.groupBy("template_id").agg(
        F.sum("lines").alias("template_lines"),
        F.count("*").alias("template_attempts"),
        F.min("attempt_id").alias("first_attempt"),
    )
    return broadcast_or_salted_join(
        counts, template_stats, ["template_id"], ["attempt_id"]
    ).select(
        *counts.columns,
        "template_lines",
        "template_attempts",
        (F.col("attempt_id") == F.col("first_attempt")).alias("is_new"),
    )


def _mask_line_values(log_lines: DataFrame) -> DataFrame:
    """Mask variable values, then count lines per attempt and masked text (``shape``)."""
    masked = log_lines.filter(F.isnotnull("line_text")).withColumn(
        "shape", F.regexp_replace("line_text", _VALUES, WILDCARD)
    )
    return (
        offsets.build_offset_bitmaps(masked, ("attempt_id", "shape", "line_no"))
        .groupBy("attempt_id", "shape")
        .agg(
            offsets.count_bits("bits").alias("lines"),
            F.min("first_offset").alias("first_line_no"),
        )
    )


def _words(shape_col: str) -> Column:
    return F.split(F.btrim(shape_col, F.lit(" \t")), r"\s+")


def _mine_templates(shapes: DataFrame, min_share: float, min_lines: int) -> DataFrame:
    """Map each distinct ``shape`` to its ``template``. Families and tokens are keyed by hash."""
    with_family = shapes.withColumn("family", F.xxhash64(_words("shape")[0]))
    family_sizes = with_family.groupBy("family").agg(
        F.sum("lines").alias("family_lines")
    )
    token_counts = (
        with_family.withColumn("word", F.explode(F.array_distinct(_words("shape"))))
        .groupBy("family", F.xxhash64("word").alias("word_hash"))
        .agg(*sum_columns("lines"))
        .filter(F.col("lines") >= min_lines)
    )
    # A family's vocabulary size is bounded by its average tokens per line divided by min_share.
    vocabularies = (
        salted_left_join(token_counts, family_sizes, ["family"], ["word_hash"])
        .filter(F.col("lines") >= min_share * F.col("family_lines"))
        .groupBy("family")
        .agg(F.collect_list("word_hash").alias("kept"))
    )

    def mask_rare_token(token: Column) -> Column:
        return F.when(F.array_contains("kept", F.xxhash64(token)), token).otherwise(
            WILDCARD
        )

    masked = F.array_join(F.transform(_words("shape"), mask_rare_token), " ")
    wildcard_run = "{0}(?: ?{0})++".format(re.escape(WILDCARD))
    return salted_left_join(with_family, vocabularies, ["family"], ["shape"]).select(
        "shape", F.regexp_replace(masked, wildcard_run, WILDCARD).alias("template")
    )
