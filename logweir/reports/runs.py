"""Job run reports: settings, restarts and scraped metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.aggregates import max_struct, sum_columns
from logweir.operators import ordered
from logweir.schemas import COUNTER, GAUGE, NONE_LABEL
from logweir.settings import MASK, SECRET_WORDS, SOURCE_DEFAULTS
from logweir.streaming.job import RestartPolicy

_LANE = ("run_id", "subtask")
_ATTEMPT_ORDER = ("started_at", "attempt_id")
_LAYERS = ("default", "file", "system")
_CAUSE_MARKER = "Caused by: "
_FAILED = "FAILED"


def effective_settings(
    properties: DataFrame, defaults: Mapping[str, str] = SOURCE_DEFAULTS
) -> DataFrame:
    """Resolve the effective value and source layer of each setting per run, masking credentials.

    Parsing follows the rules of ``settings.parse_properties``. Credentials are masked as soon as
    a line is split, so they are not written to shuffle files either.
    """

    def trim_whitespace(text: Column) -> Column:
        return F.btrim(text, F.lit(" \t"))

    parts = F.split("line_text", "[=:]", limit=2)
    overrides = properties.filter(F.col("layer_name").isin("file", "system")).select(
        "run_id",
        trim_whitespace(parts[0]).alias("setting_name"),
        trim_whitespace(F.coalesce(F.get(parts, 1), F.lit(""))).alias("setting_value"),
        "layer_name",
        "line_no",
    )
    default_pairs = F.explode(
        F.map_from_arrays(F.lit([*defaults]), F.lit([*defaults.values()]))
    )
    runs = properties.select("run_id").distinct()
    default_settings = runs.select("run_id", default_pairs, F.lit("default"), F.lit(0))

    name = F.col("setting_name")
    is_secret = name.rlike(f"(?i){'|'.join(SECRET_WORDS)}")
    effective = max_struct("layer_rank", "line_no", "setting_value", "layer_name")
    return (
        overrides.filter(name.rlike(r"\A[^#!]"))
        .union(default_settings)
        .withColumn(
            "setting_value", F.when(is_secret, MASK).otherwise(F.col("setting_value"))
        )
        .withColumn(
            "layer_rank", F.array_position(F.lit(list(_LAYERS)), F.col("layer_name"))
        )
        .groupBy("run_id", "setting_name")
        .agg(
            effective.setting_value.alias("setting_value"),
            effective.layer_name.alias("layer_name"),
        )
    )


def restart_audit(
    attempts: DataFrame,
    policies: Mapping[str, RestartPolicy],
    default_policy: RestartPolicy = RestartPolicy(),
) -> DataFrame:
    """Audit each run against its job's restart policy, with its downtime and last failure cause."""
    with_previous_end = ordered.with_running_measures(
        attempts.withColumn("cause", _root_cause()),
        ["run_id"],
        _ATTEMPT_ORDER,
        {"previous_end": ordered.previous_value("ended_at")},
    )
    restart_delay_us = clock.micros_between("previous_end", "started_at")
    sort_key = F.struct(*_ATTEMPT_ORDER)

    # A run's job is only known once its attempts are aggregated, so every policy is evaluated.
    def evaluate_policy(policy: RestartPolicy) -> Column:
        early_restarts = F.count_if(
            restart_delay_us < policy.delay_seconds * clock.SECOND
        )
        return F.struct(
            early_restarts.alias("early_restarts"),
            F.lit(policy.max_restarts).alias("limit"),
        )

    job_name = F.min_by("job_name", sort_key)
    policy_check = evaluate_policy(default_policy)
    for name, policy in policies.items():
        policy_check = F.when(job_name == name, evaluate_policy(policy)).otherwise(
            policy_check
        )
    runs = with_previous_end.groupBy("run_id").agg(
        job_name.alias("job_name"),
        (F.count("*") - 1).alias("restarts"),
        policy_check.alias("check"),
        F.sum(F.greatest(restart_delay_us, F.lit(0))).alias("downtime_us"),
        F.max_by("end_state", sort_key).alias("last_state"),
        F.max_by("cause", F.when(F.col("end_state") == _FAILED, sort_key)).alias(
            "last_cause"
        ),
    )

    restarts = F.col("restarts")
    limit = F.col("check.limit")
    state = F.col("last_state")
    verdict = (
        F.when(restarts > limit, "over_limit")
        .when((restarts == limit) & (state == _FAILED), "gave_up")
        .when(state == _FAILED, "down")
        .when(state.isNull(), "unknown")
        .otherwise("ok")
        .alias("verdict")
    )
    return runs.select(
        "run_id",
        "job_name",
        restarts,
        "check.early_restarts",
        "downtime_us",
        verdict,
        "last_cause",
    )


def failure_causes(attempts: DataFrame) -> DataFrame:
    """Count failures per job and exception, and how often the exception recurred after a restart.

    An exception that usually recurs, such as one caused by a poison pill, needs a fix.
    """
    exception = F.coalesce(F.substring_index(_root_cause(), ":", 1), F.lit(NONE_LABEL))
    with_previous_exception = ordered.with_running_measures(
        attempts.withColumn(
            "exception", F.when(F.col("end_state") == _FAILED, exception)
        ),
        ["run_id"],
        _ATTEMPT_ORDER,
        {"exception_before": ordered.previous_value("exception")},
    )
    return (
        with_previous_exception.filter(F.isnotnull("exception"))
        .groupBy("job_name", "exception")
        .agg(
            F.count("*").alias("failures"),
            F.count_if(F.col("exception") == F.col("exception_before")).alias(
                "met_again"
            ),
            F.min("ended_at").alias("first_failed_at"),
            F.max("ended_at").alias("last_failed_at"),
        )
    )


def _root_cause() -> Column:
    """Extract the rest of a stack trace's last "Caused by: " line, or null if there is none."""
    error = F.col("error_text")
    cause = F.substring_index(F.substring_index(error, _CAUSE_MARKER, -1), "\n", 1)
    return F.when(error.contains(_CAUSE_MARKER), cause)


def _filter_metric_samples(samples: DataFrame, metric_name: str) -> DataFrame:
    condition = (F.col("metric_name") == metric_name) & F.isnotnull("metric_value")
    return samples.filter(condition).select(*_LANE, "sample_ts", "metric_value")


def _counter_deltas(samples: DataFrame) -> DataFrame:
    """Compute each counter sample's ``increase``, treating a decrease as a counter reset to 0."""
    with_previous = ordered.with_running_measures(
        _filter_metric_samples(samples, COUNTER),
        _LANE,
        ["sample_ts"],
        {
            "previous_value": ordered.previous_value("metric_value"),
            "previous_ts": ordered.highest_before("sample_ts"),
        },
        distinct=True,
    )
    value = F.col("metric_value")
    previous = F.col("previous_value")
    increase = F.when(value >= previous, value - previous).otherwise(value)
    return with_previous.withColumns(
        {"is_reset": value < previous, "increase": increase}
    )


def metric_totals(samples: DataFrame) -> DataFrame:
    """Sum the records processed per run and subtask, accounting for counter resets on restart.

    The scraped gauge is a signed 32-bit integer, so its last value is also reported as unsigned.
    """
    latest = F.max_by("metric_value", "sample_ts")
    counters = (
        _counter_deltas(samples)
        .groupBy(*_LANE)
        .agg(
            F.count("*").alias("samples"),
            F.count_if("is_reset").alias("resets"),
            F.sum("increase").alias("total_records"),
            latest.alias("last_counter"),
        )
    )
    unsigned = F.when(latest < 0, latest + 2**32).otherwise(latest)
    gauges = (
        _filter_metric_samples(samples, GAUGE)
        .groupBy(*_LANE)
        .agg(latest.alias("last_gauge"), unsigned.alias("last_gauge_unsigned"))
    )
    return counters.join(gauges, list(_LANE), "left")


def counter_rates(samples: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute each subtask's records per second over tumbling windows.

    Each interval between samples is assigned to the window in which it ends.
    """
    window_start = clock.floor_time("sample_ts", window_minutes * clock.MINUTE)
    covered_us = F.sum(clock.micros_between("previous_ts", "sample_ts"))
    return (
        _counter_deltas(samples)
        .filter(F.isnotnull("previous_ts"))
        .groupBy(*_LANE, window_start.alias("window_start"))
        .agg(*sum_columns("increase"), covered_us.alias("covered_us"))
        .withColumn(
            "records_per_second",
            F.col("increase") / (F.col("covered_us") / clock.SECOND),
        )
        .withColumn("stalled", F.col("increase") == 0)
    )
