"""Scratch space on storage shared by all executors, plus cluster and session utilities.

Each Spark application gets a new directory under `spark.checkpoint.dir`. Intermediate tables are written there so
that they survive executor loss. The directory is deleted when the process that created it exits.
"""

import atexit
import functools
import io
import logging
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path
from queue import SimpleQueue
from urllib.parse import urlparse

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from answermill.sources.files import Files, Storage

logger = logging.getLogger(__name__)

_CLEANUP_TIMEOUT_SECONDS = 30

# Approximate batch size for transferring text between the JVM and Python workers.
BYTES_PER_BATCH = 2 * 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so that Spark readers and task code resolve it to the same location."""
    path = os.fspath(path).rstrip("/")
    if urlparse(path).scheme:
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    return (
        os.path.abspath(path)
        if default_fs.startswith("file:")
        else f"{default_fs.rstrip('/')}/{path.lstrip('/')}"
    )


def get_storage_config(spark: SparkSession, location: str | None = None) -> Storage:
    """Return the session's S3 endpoint and credentials, so that tasks access buckets as Spark readers do.

    They are omitted if `location` is given and is not on S3.
    """
    if location and not location.startswith("s3"):
        return Storage()
    return Storage(
        dict(
            spark._jsparkSession.sessionState()
            .newHadoopConf()
            .getPropsWithPrefix("fs.s3a.")
        )
    )


def open_files(spark: SparkSession, root: str) -> Files:
    """Return a file client for a fully qualified root, for small metadata operations on the driver."""
    return Files(root, get_storage_config(spark, root))


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for request-bound work, which Spark cannot size by input bytes."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def scratch(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared scratch space."""
    return f"{_scope.get() or _get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` to a scratch table, or a new table at `path`, and read it back.

    Use this when a result is read multiple times or must stay stable across task retries.
    """
    path = path or scratch(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Schedule deletion of the block's scratch data on exit. DataFrames backed by it must not outlive the block."""
    scope_dir = scratch(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        _schedule_delete(scope_dir, get_storage_config(spark, scope_dir))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and set an Arrow batch byte limit if unset, since 10,000 documents per batch is too large."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BYTES_PER_BATCH)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    _add_package_archive(spark.sparkContext, _get_app_scratch_dir(spark))


@functools.cache
def _add_package_archive(context: SparkContext, folder: str) -> None:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex[:12]}.zip"
    open_files(SparkSession.active(), folder).put(archive_name, buffer.getvalue())
    context.addPyFile(f"{folder}/{archive_name}")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_app_scratch_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.gettempdir()
    return _allocate_scratch_dir(spark.sparkContext, qualify_path(spark, shared_dir))


@functools.cache
def _allocate_scratch_dir(context: SparkContext, shared: str) -> str:
    scratch_dir = f"{shared}/answermill-{context.applicationId}-{uuid.uuid4().hex[:12]}"
    atexit.register(
        _delete_and_wait,
        scratch_dir,
        get_storage_config(SparkSession.active(), scratch_dir),
    )
    _get_cleanup_queue()
    return scratch_dir


@functools.cache
def _get_cleanup_queue() -> SimpleQueue:
    """Return the queue of a background thread that deletes scratch directories, so jobs do not block on cleanup."""
    queue = SimpleQueue()

    def process_deletes() -> None:
        while True:
            folder, storage, done = queue.get()
            try:
                file_system, path = storage.resolve(folder)
                with suppress(FileNotFoundError):
                    file_system.delete_dir(path)
            except OSError as error:
                logger.warning("scratch folder %s was left behind: %s", folder, error)
            done.set()

    threading.Thread(
        target=process_deletes, name="scratch-removal", daemon=True
    ).start()
    return queue


def _schedule_delete(folder: str, storage: Storage) -> threading.Event:
    """Queue a directory for deletion. Only use for random paths generated by this module in this process."""
    done = threading.Event()
    _get_cleanup_queue().put((folder, storage, done))
    return done


def _delete_and_wait(folder: str, storage: Storage) -> None:
    if not _schedule_delete(folder, storage).wait(_CLEANUP_TIMEOUT_SECONDS):
        logger.warning("scratch folder %s was not removed in time", folder)
