"""Session helpers: the shared work folder and tuned defaults.

Jobs that materialise intermediate tables (the housing snapshot, splits,
streaming state) write them under the folder named by ``spark.checkpoint.dir``,
which on a cluster is a shared, durable location.  When that setting is unset
(a local test session) a fresh folder is created for this process only.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Folders of a partitioned table that one task writes to at the same time.
OPEN_FOLDERS = 8
_LOCAL_DIRS: dict[int, str] = {}


def builder(app_name: str = "tabprep", master: str | None = None, cpus: int | None = None):
    """A ``SparkSession.Builder`` with the settings these jobs are tuned for.

    AQE is on so that shuffle partitions coalesce and skewed join partitions
    (one parcel can hold a large share of sale records) are split at run time.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    parts = str(cpus * 2 if cpus else 16)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", parts)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint
    directory).  Only when neither is set - a local session - is a private
    folder created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; it is unset"
        )
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="tabprep-")
        sc.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, whatever store it is in."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def dataset_tag(spark: SparkSession, *paths: str) -> str:
    """Short fingerprint of input files (path, size, modification time).

    Written tables are stored under this tag so that a table built from one
    version of the inputs is never reused for another.
    """
    h = hashlib.sha1()
    for path in paths:
        p, fs = hadoop_path(spark, path)
        h.update(str(fs.makeQualified(p)).encode())
        found = []
        files = fs.listFiles(p, True) if fs.exists(p) else None
        while files is not None and files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}")
        h.update("|".join(sorted(found)).encode())
    return h.hexdigest()[:16]


_CODE_TAG: list[str] = []


def code_tag() -> str:
    """Fingerprint of this library's source, so tables written by another
    version of the code are never reused."""
    if not _CODE_TAG:
        h = hashlib.sha1()
        root = os.path.dirname(os.path.abspath(__file__))
        for d, _, files in sorted(os.walk(root)):
            for f in sorted(files):
                if f.endswith(".py"):
                    with open(os.path.join(d, f), "rb") as fh:
                        h.update(fh.read())
        _CODE_TAG.append(h.hexdigest()[:8])
    return _CODE_TAG[0]


def table_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """Location of a written table ``name`` derived from ``inputs`` by this code."""
    return f"{work_dir(spark)}/tabprep/{name}-{dataset_tag(spark, *inputs)}-{code_tag()}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` was written to its end."""
    return _exists(spark, f"{path}/_SUCCESS")


def usable_path(spark: SparkSession, path: str) -> str:
    """``path``, or the next numbered one if a failed run left part of a table there."""
    target, number = path, 0
    while _exists(spark, target) and not is_complete(spark, target):
        number += 1
        target = f"{path}-{number}"
    return target


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Run a block with the given SQL settings, and put the former ones back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _unsorted_writes(spark: SparkSession):
    """Let a task keep a file open for each of a few partition folders, instead of sorting its rows by folder."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    return session_settings(spark, {name: str(max(OPEN_FOLDERS, int(spark.conf.get(name))))})


def written_table(spark: SparkSession, name: str, inputs: list[str], build, schema=None, partition_by=None):
    """Read table ``name`` if a complete copy built from ``inputs`` exists, else
    build it with ``build()``, write it, and read it back.

    Both paths return the table as read from storage, so the schema is the
    same either way and the lineage of the build is cut.  An incomplete copy
    left by a failed run is not removed; the next run writes beside it, once.
    A partitioned table without rows has no files, so its schema is kept in a
    table of its own.
    """
    target = usable_path(spark, table_path(spark, name, *inputs))
    if not _exists(spark, target):
        df = build()
        w = df.write.mode("errorifexists")
        if partition_by:
            spark.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").parquet(f"{target}-schema")
            w = w.partitionBy(*partition_by)
        with _unsorted_writes(spark):
            w.parquet(target)
    if schema is None and partition_by:
        schema = spark.read.parquet(f"{target}-schema").schema
    r = spark.read if schema is None else spark.read.schema(schema)
    return r.parquet(target)
