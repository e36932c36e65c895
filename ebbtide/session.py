"""Spark session setup, shared scratch storage and helpers for truncating lineage."""

from __future__ import annotations

import gc
import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib.resources import files
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.sources.files import write_bytes

Item = TypeVar("Item")
Result = TypeVar("Result")

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which a 75-column projection would exceed.
    _HUGE_METHOD_LIMIT_KEY: "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    app_name: str = "ebbtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def configure_codegen_limit(spark: SparkSession) -> None:
    """Limit generated methods to a size the JVM will JIT-compile, unless the session already sets a limit.

    Queries are planned lazily, so the setting is left in place on the session. It does not affect results.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, SESSION_SETTINGS[_HUGE_METHOD_LIMIT_KEY])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ebbtide-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_run_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return the job's output path: ``out_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/ebbtide-{uuid.uuid4().hex}"
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        folders = [(__package__, files(__package__))]
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for prefix, folder in folders:
                for entry in folder.iterdir():
                    if entry.is_dir():
                        folders.append((f"{prefix}/{entry.name}", entry))
                    elif entry.name.endswith(".py"):
                        archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
        sc.addPyFile(
            write_bytes(
                spark, f"{resolve_run_folder(spark)}.zip", zip_buffer.getvalue()
            )
        )
        _shipped_app_ids.add(sc.applicationId)


@cache
def settle_worker() -> None:
    """Exclude loaded modules from cyclic garbage collection, once per worker process. Call this in short tasks.

    A reused Python worker runs GC after every task. With NumPy and Arrow loaded, that takes longer than a short task.
    """
    if TaskContext.get():
        gc.collect()
        gc.freeze()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise as Parquet. Slower to set up than :func:`checkpoint`, but much faster for many narrow rows."""
    path = resolve_run_folder(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow so that Spark knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
