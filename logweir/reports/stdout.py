"""Parse worker stdout into rows. Lines may be truncated, concatenated or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock, lines
from logweir.functions.aggregates import max_struct, sum_columns
from logweir.operators import offsets, ordered
from logweir.operators.joins import broadcast_or_salted_join
from logweir.session import materialized

LINE = ("attempt_id", "line_no")

_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_TIME_PART = r"-?\d\d?"
_STATUS_FIELDS = ("lane_number", "count", "start", "end", "hours", "minutes", "seconds")
_STATUS_LINE = "(?:{prefix})?{status}".format(
    prefix=lines.template_to_regex(lines.LANE_PREFIX, lane_number=r"(\d{1,9})"),
    status=lines.template_to_regex(
        lines.STATUS_TEMPLATE,
        count=r"(\d{1,18})",
        start=f"({_TIME})",
        end=f"({_TIME})",
        time_taken=lines.template_to_regex(
            lines.TIME_TAKEN_TEMPLATE,
            **dict.fromkeys(("hours", "minutes", "seconds"), f"({_TIME_PART})"),
        ),
    ),
)

# Save lines are not escaped. The headers and key end at the first matching delimiter, and the
# value at the last. Atomic groups limit backtracking so that non-matching lines fail fast.
_SAVE_LINE = lines.template_to_regex(
    lines.stage_template("save"),
    subject=lines.template_to_regex(
        lines.ENVELOPE_TEMPLATE,
        headers="(?>.*?(?=, key='))",
        key="(?>(.*?)(?=', value='))",
        value="(.*)",
        partition=r"(\d{1,9})",
        offset=r"(\d{1,18})",
    ),
)


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A{pattern}\z"


def parse_status_lines(stdout_lines: DataFrame) -> DataFrame:
    """Parse status lines into typed rows, dropping lines that don't match the format exactly."""
    # Extract all fields in one match; none can contain a space. Other lines yield empty fields.
    group_refs = " ".join(f"${i}" for i in range(1, len(_STATUS_FIELDS) + 1))
    fields = F.split(
        F.regexp_replace(
            "line_text", _anchor_pattern(f"(?:{_STATUS_LINE}|.*)"), group_refs
        ),
        " ",
    )
    field_cols = {name: F.col("fields")[i] for i, name in enumerate(_STATUS_FIELDS)}
    hours, minutes, seconds = (
        field_cols[name].cast("bigint") for name in _STATUS_FIELDS[-3:]
    )
    return (
        stdout_lines.select(*LINE, F.explode(F.array(fields)).alias("fields"))
        .filter(field_cols["count"] != "")
        .select(
            *LINE,
            F.coalesce(field_cols["lane_number"].try_cast("int") - 1, F.lit(0)).alias(
                "subtask"
            ),
            field_cols["count"].cast("bigint").alias("record_count"),
            clock.parse_utc(field_cols["start"]).alias("start_time"),
            clock.parse_utc(field_cols["end"]).alias("end_time"),
            (3600 * hours + 60 * minutes + seconds).alias("printed_seconds"),
        )
        .dropna(subset=["start_time", "end_time"])
        .distinct()
        .select(
            *LINE,
            "subtask",
            "record_count",
            "start_time",
            "end_time",
            clock.micros_between("start_time", "end_time").alias("elapsed_us"),
            "printed_seconds",
        )
    )


def attempt_throughput(stdout_lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute records per second and the number of lost status lines per attempt and subtask."""
    subtask_cols = ("attempt_id", "subtask")
    bitmaps = (
        parse_status_lines(stdout_lines)
        .groupBy(*subtask_cols, offsets.bitmap_word_index("record_count"))
        .agg(
            F.count("*").alias("lines_seen"),
            F.bit_or(offsets.offset_bit_mask("record_count")).alias("counts"),
            F.min("record_count").alias("first_count"),
            F.max("record_count").alias("last_count"),
            F.min("end_time").alias("first_time"),
            F.max("end_time").alias("last_time"),
        )
    )
    count_delta = F.max("last_count") - F.min("first_count")
    elapsed_seconds = (
        clock.micros_between(F.min("first_time"), F.max("last_time")) / clock.SECOND
    )
    stats = bitmaps.groupBy(*subtask_cols).agg(
        *sum_columns("lines_seen"),
        F.min("first_count").alias("first_count"),
        F.max("last_count").alias("last_count"),
        (count_delta + 1 - offsets.count_bits("counts")).alias("lines_lost"),
        F.try_divide(count_delta, elapsed_seconds).alias("records_per_second"),
    )
    return stats.join(attempts, "attempt_id", "left").select(
        *subtask_cols, "run_id", *stats.drop(*subtask_cols).columns
    )


def with_saved_envelope(stdout_lines: DataFrame) -> DataFrame:
    """Deduplicate lines with the save prefix and parse the envelope of full matches (``fits``)."""
    text = F.col("line_text")

    def extract_group(index: int) -> Column:
        return F.when(
            F.col("fits"), F.regexp_extract(text, _anchor_pattern(_SAVE_LINE), index)
        )

    return (
        stdout_lines.filter(text.startswith(lines.STAGE_PREFIXES["save"]))
        .distinct()
        .withColumn("fits", text.rlike(_anchor_pattern(_SAVE_LINE)))
        .withColumns(
            {
                "record_key": extract_group(1),
                "record_value": extract_group(2),
                "partition_no": extract_group(3).cast("int"),
                "record_offset": extract_group(4).cast("bigint"),
            }
        )
    )


def get_latest_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return the envelope from the latest save line for each partition and offset."""
    latest = max_struct(*LINE, "record_key", "record_value")
    return envelopes.groupBy("record_offset", "partition_no").agg(
        *(
            latest[name].alias(name)
            for name in ("record_key", "record_value", "attempt_id")
        ),
        F.count("*").alias("times_printed"),
    )


def count_duplicate_saves(stdout_lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count the records saved per run, and how many were saved again in a later attempt."""
    position_cols = ("record_offset", "partition_no")
    saves = (
        with_saved_envelope(stdout_lines)
        .filter("fits")
        .select("attempt_id", *position_cols)
        .distinct()
    )
    save_count = F.col("count")
    return (
        broadcast_or_salted_join(
            saves,
            attempts.select("attempt_id", "run_id"),
            ["attempt_id"],
            position_cols,
        )
        .filter(F.isnotnull("run_id"))
        .groupBy("run_id", *position_cols)
        .count()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(save_count > 1).alias("repeated_records"),
            F.sum(save_count - 1).alias("extra_saves"),
        )
    )


def find_stage_order_violations(
    stdout_lines: DataFrame, *output_id_cols: str
) -> DataFrame:
    """Find records whose stage lines are ``missing`` or ``out_of_order``.

    Only save lines identify their record, so within an attempt the nth occurrence of a value in
    each stage is assumed to be the same record. ``output_id_cols`` distinguish separate outputs.
    """
    key_cols = [*output_id_cols, "attempt_id", "value_text"]
    numbered = ordered.with_running_measures(
        materialized(_parse_stage_lines(stdout_lines), "stage-lines"),
        [*key_cols, "stage"],
        ["line_no"],
        {"occurrence": ordered.count()},
        distinct=True,
    )
    stage_line_nos = {
        f"{stage}_line": F.max(F.when(F.col("stage") == stage, F.col("line_no")))
        for stage in lines.STAGE_PREFIXES
    }
    records = numbered.groupBy(*key_cols, "occurrence").agg(
        *(F.max(name).alias(name) for name in ("partition_no", "record_offset")),
        *(line_no.alias(name) for name, line_no in stage_line_nos.items()),
    )
    save_line, transform_line, call_line = map(F.col, stage_line_nos)
    is_missing = save_line.isNull() | transform_line.isNull() | call_line.isNull()
    is_in_order = (save_line < transform_line) & (transform_line < call_line)
    violation = F.when(is_missing, "missing").when(~is_in_order, "out_of_order")
    return records.withColumn("fault", violation).dropna(subset=["fault"])


def _parse_stage_lines(stdout_lines: DataFrame) -> DataFrame:
    """Parse fully matching stage lines into stage, value and, if present, partition and offset."""
    text = F.col("line_text")
    save_fields = [
        F.regexp_extract(text, _anchor_pattern(_SAVE_LINE), group)
        for group in (2, 3, 4)
    ]
    fields = F.when(
        text.rlike(_anchor_pattern(_SAVE_LINE)), F.array(F.lit("save"), *save_fields)
    )
    for stage in ("transform", "call"):
        pattern = _anchor_pattern(
            lines.template_to_regex(lines.stage_template(stage), subject="(.*)")
        )
        value = F.regexp_extract(text, pattern, 1)
        fields = fields.when(text.rlike(pattern), F.array(F.lit(stage), value))
    # The explode blocks predicate pushdown, so the filter doesn't re-evaluate the regexes.
    parsed = stdout_lines.withColumn("fields", F.explode(F.array(fields))).dropna(
        subset=["fields"]
    )
    field_cols = {
        "stage": F.get("fields", 0),
        "value_text": F.get("fields", 1),
        "partition_no": F.get("fields", 2).cast("int"),
        "record_offset": F.get("fields", 3).cast("bigint"),
    }
    return parsed.withColumns(field_cols).drop("fields", "line_text")


def stage_balance(stdout_lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count the lines each attempt printed at each of its three stages, and the lines lost."""
    stage_prefixes = dict(
        zip(("saved", "transformed", "called"), lines.STAGE_PREFIXES.values())
    )
    bitmaps = stdout_lines.groupBy(
        "attempt_id", offsets.bitmap_word_index("line_no")
    ).agg(
        *(
            offsets.bitmap_agg_if(
                F.col("line_text").startswith(prefix), "line_no"
            ).alias(name)
            for name, prefix in stage_prefixes.items()
        ),
        F.bit_or(offsets.offset_bit_mask("line_no")).alias("present"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    expected_lines = F.max("last_line") - F.min("first_line") + 1
    counts = bitmaps.groupBy("attempt_id").agg(
        *(offsets.count_bits(name).alias(name) for name in stage_prefixes),
        (expected_lines - offsets.count_bits("present")).alias("lines_missing"),
    )
    unfinished = (F.col("saved") - F.col("called")).alias("unfinished")
    return (
        counts.filter(F.greatest(*stage_prefixes) > 0)
        .join(attempts, "attempt_id", "left")
        .select(
            "attempt_id",
            "run_id",
            "end_state",
            *stage_prefixes,
            unfinished,
            "lines_missing",
        )
    )
