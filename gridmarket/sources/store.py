"""Where written tables go, and the helpers that write and read them.

Written tables (the panel, stored market results, audit findings) live in the
shared folder that the cluster names in ``spark.checkpoint.dir``. That folder
must be visible to every executor, so a lost executor never loses a table.
When the setting is missing on a local session (tests, a laptop) a fresh
temporary folder is made and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; made on a local session when unset."""
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    if sc.getCheckpointDir():  # Spark adds a folder of the session to the one that was set
        return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="gridmarket-")
    sc.setCheckpointDir(folder)
    return folder


def table_path(spark: SparkSession, name: str, *scope: str) -> str:
    """Path of a written table under the shared folder, scoped by its inputs."""
    tag = hashlib.sha1("|".join(scope).encode()).hexdigest()[:12] if scope else "default"
    return f"{shared_dir(spark)}/gridmarket/{tag}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic: bool = False) -> None:
    """Write a Parquet table. ``dynamic`` overwrites only the partitions present in ``df``."""
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its fixed schema; a missing table reads as empty."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def inputs_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the paths, sizes and modification times of input tables.

    A written table tagged with it is reused only while its inputs are unchanged.
    """
    parts = []
    for path in paths:
        p, fs = _fs(spark, path)
        if fs.exists(p):
            st = fs.getFileStatus(p)
            parts.append(f"{path}|{fs.getContentSummary(p).getLength()}|{st.getModificationTime()}")
        else:
            parts.append(f"{path}|missing")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a written table exists with its success marker."""
    p, fs = _fs(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(p))


def publish(spark: SparkSession, staged: str, final: str, replace: bool = False) -> str:
    """Move a fully written table into place unless another run already did.

    What an unfinished write left there, or with ``replace`` an older table, is
    set aside under a new name. Returns the path to read.
    """
    src, fs = _fs(spark, staged)
    dst, _ = _fs(spark, final)
    if fs.exists(dst) and (replace or not is_complete(spark, f"{final}/rows")):
        fs.rename(dst, _fs(spark, f"{final}.replaced-{uuid.uuid4().hex[:12]}")[0])
    if not fs.exists(dst):
        fs.mkdirs(dst.getParent())
        if fs.rename(src, dst):
            return final
    return final if is_complete(spark, f"{final}/rows") else staged


def staging_path(final: str) -> str:
    """A fresh sibling path to write a table before publishing it."""
    return f"{final}.staging-{uuid.uuid4().hex[:12]}"
