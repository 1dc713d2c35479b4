"""Builds a job from its settings and runs it. The README lists the settings."""

import logging
import pkgutil
from collections import ChainMap
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logweir.batch import rebuilds, sending, small_files
from logweir.errors import SettingsError
from logweir.operators.status import DEFAULT_LANES
from logweir.reports import consumers
from logweir.schemas import CALL_IDENTITY, TABLE_SCHEMAS
from logweir.settings import SOURCE_DEFAULTS, Settings
from logweir.sinks.endpoint import ClientFactory, EchoClient, RetryPolicy
from logweir.sinks.fanout import Sink
from logweir.sinks.http import HttpClient
from logweir.sinks.printing import print_lines
from logweir.sinks.tables import BatchTable
from logweir.sources.configured import open_topic
from logweir.sources.exports import Export
from logweir.streaming import in_order, keyed, landing, watermarks, windows
from logweir.streaming.deadlines import DeadlineJob
from logweir.streaming.fanout_job import FanOutJob
from logweir.streaming.job import CHECKPOINT_SECONDS, Job, RestartPolicy
from logweir.streaming.staged_job import SeekingJob, StagedJob, StageConfig, unchanged
from logweir.streaming.status_job import StatusJob

log = logging.getLogger(__name__)

_STATUS_DEFAULTS = {"topic": "test-topic", "print.lines": "true"}
_STAGED_DEFAULTS = {**SOURCE_DEFAULTS, "parallelism": "16"}
# Other readers of the input topic must not join the staged job's consumer group.
_READER_DEFAULTS = {**SOURCE_DEFAULTS, "group.id": ""}


class Launcher(NamedTuple):
    function: Callable[[SparkSession, Settings], Job | None]
    purpose: str
    defaults: dict[str, str]


# Streaming launchers build and return a job. Batch launchers run the job directly.
STREAMING_JOBS: dict[str, Launcher] = {}
BATCH_JOBS: dict[str, Launcher] = {}
JOBS = ChainMap(BATCH_JOBS, STREAMING_JOBS)


def launch(
    name: str, spark: SparkSession, settings: Settings, follow: bool = True
) -> None:
    """Run one of ``JOBS``. If ``follow`` is false, a streaming job stops once it has caught up."""
    settings = settings.with_defaults(JOBS[name].defaults)
    log.info("starting %s with %r", name, settings)
    if name in BATCH_JOBS:
        BATCH_JOBS[name].function(spark, settings)
        return

    job = build_job(name, spark, settings)
    policy = RestartPolicy(
        settings.integer("restart.attempts", job.restart_policy.max_restarts),
        settings.number("restart.delay.seconds", job.restart_policy.delay_seconds),
    )
    interval = settings.number("checkpoint.interval.seconds", CHECKPOINT_SECONDS)
    job.run(interval if follow else None, policy)


def build_job(name: str, spark: SparkSession, settings: Settings) -> Job:
    """Build one of ``STREAMING_JOBS``, so the caller can run it or read its result."""
    launcher = STREAMING_JOBS[name]
    job = launcher.function(spark, settings.with_defaults(launcher.defaults))
    job.name = settings.get("job.name") or job.name
    if settings.flag("count.steps"):
        job.count_steps()
    return job


def _register(
    jobs: dict[str, Launcher], name: str, defaults: dict[str, str] = _READER_DEFAULTS
):
    def decorate(function):
        jobs[name] = Launcher(function, function.__doc__, defaults)
        return function

    return decorate


_streaming_job = partial(_register, STREAMING_JOBS)
_batch_job = partial(_register, BATCH_JOBS)


@_streaming_job(StatusJob.name, _STATUS_DEFAULTS)
def _build_status_job(spark: SparkSession, settings: Settings) -> Job:
    """Make a call for each record, and print a status line with its lane's count."""
    print_sinks = [print_lines] if settings.flag("print.lines") else []
    has_endpoint = settings.get("endpoint.client") or settings.get("endpoint.url")
    return _build_topic_job(
        StatusJob,
        spark,
        settings,
        start_time=settings.instant("start.time"),
        lanes=settings.integer("lanes", DEFAULT_LANES),
        sinks=[*print_sinks, *_load_sinks(settings)],
        client=_client(settings) if has_endpoint else None,
    )


@_streaming_job(StagedJob.name, _STAGED_DEFAULTS)
def _build_staged_job(spark: SparkSession, settings: Settings) -> Job:
    """Save each record, transform its value and send that to the REST endpoint."""
    group_id = settings.get("group.id")
    stages = _build_stages(settings)
    return _build_topic_job(
        StagedJob, spark, settings, group_id=group_id, stages=stages
    )


@_streaming_job("resume", _STAGED_DEFAULTS)
def _build_resume_job(spark: SparkSession, settings: Settings) -> Job:
    """Run the staged job from the offsets that group.id has in the log at commits.path."""
    group_id = settings.text("group.id")
    stages = _build_stages(settings)
    commits = _read_table(spark, settings.text("commits.path"), "offset_commits")
    if isinstance(topic := open_topic(spark, settings), Export):
        start_offsets = consumers.resume_offsets(topic.read(), commits, group_id)
    else:
        # The broker validates the offsets against its own log.
        start_offsets = consumers.committed_offsets(commits, group_id)
    return _build_topic_job(
        SeekingJob,
        spark,
        settings,
        starts=start_offsets,
        group_id=group_id,
        stages=stages,
    )


@_streaming_job("replay", {**_STAGED_DEFAULTS, "group.id": "replay"})
def _build_replay_job(spark: SparkSession, settings: Settings) -> Job:
    """Rewind every partition to replay.time, and run the staged job from there."""
    group_id = settings.text("group.id")
    stages = _build_stages(settings)
    replay_time = settings.instant("replay.time", required=True)
    # A broker can seek by timestamp, which avoids reading earlier records.
    settings = Settings(settings, {"starting.time": settings["replay.time"]})
    start_offsets = consumers.offsets_for_time(
        open_topic(spark, settings).read(), replay_time
    )
    return _build_topic_job(
        SeekingJob,
        spark,
        settings,
        starts=start_offsets,
        group_id=group_id,
        stages=stages,
    )


@_streaming_job(FanOutJob.name, _STATUS_DEFAULTS)
def _build_fan_out_job(spark: SparkSession, settings: Settings) -> Job:
    """Read a topic once, and hand its values to each of the functions named in sinks."""
    sinks = [_load_plugin(name) for name in settings.text("sinks").split(",")]
    return _build_topic_job(FanOutJob, spark, settings, sinks=sinks)


@_streaming_job(landing.EnvelopeJob.name)
def _build_decode_job(spark: SparkSession, settings: Settings) -> Job:
    """Decode keys and values as text. null.policy says whether to keep, drop or fail on nulls."""
    on_null = settings.get("null.policy") or "keep"
    return _build_topic_job(landing.EnvelopeJob, spark, settings, on_null=on_null)


@_streaming_job(keyed.LatestValueJob.name)
def _build_latest_values_job(spark: SparkSession, settings: Settings) -> Job:
    """Keep the newest value of each key, starting from the table at store.path if there is one."""
    path = settings.get("store.path")
    initial_state = _read_table(spark, path, "stored_keys") if path else None
    return _build_topic_job(
        keyed.LatestValueJob, spark, settings, initial=initial_state
    )


@_streaming_job(DeadlineJob.name)
def _build_deadlines_job(spark: SparkSession, settings: Settings) -> Job:
    """Match the topic with the call log at calls.path, to flag records not sent in time."""
    records = open_topic(spark, settings)
    calls = _open_call_log(spark, settings)
    return DeadlineJob(records, calls, settings.text("job.folder"))


@_streaming_job(windows.EndpointHealthJob.name)
def _build_endpoint_health_job(spark: SparkSession, settings: Settings) -> Job:
    """Keep the outcomes and latency of the calls in the log at calls.path, hour by hour."""
    return windows.EndpointHealthJob(
        _open_call_log(spark, settings), settings.text("job.folder")
    )


@_streaming_job(watermarks.ClosedWindowsJob.name)
def _build_closed_windows_job(spark: SparkSession, settings: Settings) -> Job:
    """Write each minute's totals once, after waiting watermark.delay.seconds for late rows."""
    delay = settings.integer("watermark.delay.seconds", 0)
    return _build_topic_job(
        watermarks.ClosedWindowsJob, spark, settings, delay_seconds=delay
    )


@_batch_job("backfill")
def _run_backfill(spark: SparkSession, settings: Settings) -> None:
    """Write the status lines of a whole topic from start.time on, counted in order of time."""
    rebuilds.backfill_status_lines(
        open_topic(spark, settings).read(),
        settings.text("job.folder"),
        settings.instant("start.time", required=True),
        settings.integer("lanes", DEFAULT_LANES),
    )


@_batch_job("compact")
def _run_compact(spark: SparkSession, settings: Settings) -> None:
    """Write a copy of the topic with only the last record of each key in each partition."""
    rebuilds.compact(open_topic(spark, settings).read(), settings.text("job.folder"))


@_batch_job("merge-store")
def _run_merge_store(spark: SparkSession, settings: Settings) -> None:
    """Write a copy of the table at store.path, completed and repaired from the topic."""
    rebuilds.merge_into_store(
        open_topic(spark, settings).read(),
        _read_table(spark, settings.text("store.path"), "stored_records"),
        settings.text("job.folder"),
        settings.instant("merge.time", datetime.now(UTC)),
    )


@_batch_job("redrive")
def _run_redrive(spark: SparkSession, settings: Settings) -> None:
    """Send the records that, by the call log at calls.path, never reached the endpoint."""
    requests = sending.build_requests(
        open_topic(spark, settings).read(), _load_transform(settings)
    )
    unsent = sending.get_unsent_requests(
        requests, _open_call_log(spark, settings).read()
    )
    sending.send_new_requests(
        unsent,
        settings.text("job.folder"),
        _client(settings),
        _build_retry_policy(settings),
    )


@_batch_job("recover-saved")
def _run_recover_saved(spark: SparkSession, settings: Settings) -> None:
    """Load the envelopes that the worker output at lines.path shows as saved into a table."""
    stdout_lines = _read_table(spark, settings.text("lines.path"), "stdout_lines")
    rebuilds.recover_saved_lines(stdout_lines, settings.text("job.folder"))


@_batch_job("merge-files")
def _run_merge_files(spark: SparkSession, settings: Settings) -> None:
    """Merge the small files of the table at table.path into files of file.target.bytes."""
    path = settings.text("table.path")
    table = BatchTable(
        spark, path, spark.read.parquet(path).drop("batch").schema.toDDL()
    )
    target_bytes = settings.integer("file.target.bytes", small_files.TARGET_BYTES)
    small_files.merge_small_files(table, target_bytes)


def _build_topic_job(
    job_class: type[Job], spark: SparkSession, settings: Settings, **options
) -> Job:
    folder = settings.text("job.folder")
    return job_class(open_topic(spark, settings), folder, **options)


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def _open_call_log(spark: SparkSession, settings: Settings) -> Export:
    return Export(
        spark, settings.text("calls.path"), TABLE_SCHEMAS["rest_calls"], CALL_IDENTITY
    )


def _build_stages(settings: Settings) -> StageConfig:
    return StageConfig(
        also_save=_load_sinks(settings),
        transform=_load_transform(settings),
        client=_client(settings),
        retry=_build_retry_policy(settings),
        parallelism=settings.integer("parallelism"),
        max_parallelism=settings.integer(
            "max.parallelism", StageConfig.max_parallelism
        ),
        strict=settings.flag("strict"),
        audit=(print_lines,) if settings.flag("print.lines") else (),
    )


def _load_transform(settings: Settings) -> Callable:
    return (
        _load_plugin(settings["transform"]) if settings.get("transform") else unchanged
    )


def _client(settings: Settings) -> ClientFactory:
    if settings.get("endpoint.client"):
        return _load_plugin(settings["endpoint.client"])
    if not settings.get("endpoint.url"):
        log.warning("endpoint.url is not set, so a stand-in echoes each request")
        return EchoClient
    return HttpClient.factory(
        settings["endpoint.url"],
        settings.number("endpoint.timeout.seconds", HttpClient.TIMEOUT_SECONDS),
        settings.integer("endpoint.max.in.flight", HttpClient.MAX_IN_FLIGHT),
    )


def _build_retry_policy(settings: Settings) -> RetryPolicy:
    return RetryPolicy(
        settings.integer("endpoint.retries", RetryPolicy.max_retries),
        settings.number(
            "endpoint.retry.delay.seconds", RetryPolicy.first_delay_seconds
        ),
    )


def _load_sinks(settings: Settings) -> tuple[Sink, ...]:
    return tuple(
        _load_plugin(name) for name in settings.get("sinks", "").split(",") if name
    )


def _load_plugin(name: str) -> Callable:
    """Import the function or class specified as ``package.module:name``."""
    try:
        return pkgutil.resolve_name(name.strip())
    except (ImportError, AttributeError, ValueError) as error:
        raise SettingsError(f"cannot load {name!r}: {error}") from error


# Register the jobs that only require a topic and a folder.
STREAMING_JOBS |= {
    job.name: Launcher(
        partial(_build_topic_job, job), job.__doc__.splitlines()[0], _READER_DEFAULTS
    )
    for job in (
        landing.QuarantineJob,
        landing.ArchiveJob,
        landing.RoutingHeadersJob,
        landing.PayloadJob,
        landing.StageAuditJob,
        in_order.RunningCountJob,
        in_order.LateRecordsJob,
        in_order.MessageDeduplicationJob,
        windows.ThroughputJob,
        windows.RejectRateJob,
        windows.PayloadTotalsJob,
        watermarks.WatermarkJob,
        keyed.SessionJob,
        keyed.DistinctKeysJob,
        keyed.HeavyKeysJob,
    )
}
