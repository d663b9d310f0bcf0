"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Part of every stored result's key. Raise it when a rule changes what a stored table holds.
RULES_VERSION = "4"

# Settings that every vigil job relies on: UTC timestamps, adaptive execution with
# skew splitting (one stay may hold a large share of all lines) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Per-record model fits run one per Python worker; one BLAS thread each avoids
    # oversubscribing the cores.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def build_session(master: str | None = None, app_name: str = "vigil", conf: dict | None = None) -> SparkSession:
    """Return a session with the defaults above, plus any caller settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. Jobs that
    must survive lost executors write their intermediate tables below it, so it has to
    be a location every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared location")
    return root.rstrip("/")


def ensure_context_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint directory (used by ``DataFrame.checkpoint``) at the
    session's checkpoint folder when the context has none yet."""
    root = checkpoint_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(f"{root}/vigil/rdd")
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the checkpoint root; ``fresh`` adds a unique leaf for one run."""
    path = "/".join([checkpoint_root(spark), "vigil", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of every file below ``paths`` (path, size, time), to key stored results."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256(RULES_VERSION.encode())
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        listed = []
        if fs.getFileStatus(hpath).isFile():
            listed.append(fs.getFileStatus(hpath))
        else:
            files = fs.listFiles(hpath, True)
            while files.hasNext():
                listed.append(files.next())
        for line in sorted(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}" for f in listed):
            digest.update(f"{line}\n".encode())
    return digest.hexdigest()[:16]


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder to a path that doesn't exist yet. If it does exist, it stays as it is."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs = jvm.org.apache.hadoop.fs
    to = fs.Path(target)
    context = fs.FileContext.getFileContext(to.toUri() if to.toUri().getScheme() else fs.FileSystem.getDefaultUri(
        spark.sparkContext._jsc.hadoopConfiguration()), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.Path(source), to, gateway.new_array(getattr(fs, "Options$Rename"), 0))
    except Py4JJavaError:
        if not path_exists(spark, target):
            raise


def stored_table(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                 write: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
    """The table at ``path``; built and written first unless a complete copy exists.

    The table is written in a folder of its own and moved to ``path`` when complete, so no session
    sees or overwrites a part of another's. Of several sessions that build it at once, the first to
    finish provides it. ``write`` may put more folders beside the table; they move before it.
    """
    if not table_complete(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        own = f"{parent}/_writing-{uuid.uuid4().hex}"
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        try:
            (write or (lambda df, to: df.write.parquet(to)))(build(), f"{own}/{name}")
            written = [f.getPath().getName() for f in files.listStatus(folder)]
            for part in sorted(written, key=lambda part: part == name):
                publish(spark, f"{own}/{part}", f"{parent}/{part}")
        finally:
            files.delete(folder, True)
        if not table_complete(spark, path):
            raise RuntimeError(f"{path} holds something other than a complete table")
    return spark.read.parquet(path)
