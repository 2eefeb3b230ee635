"""Where jobs may write: folders under the cluster's shared checkpoint folder.

Jobs that persist results (bronze, silver and gold tables, versioned tables,
stream checkpoints) need a folder every executor can reach. The cluster names
one in ``spark.checkpoint.dir``; we read it from the session and never fall
back to a machine-local folder unless Spark itself runs on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for the session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        # Single-machine session: a local folder is shared by every task.
        root = tempfile.mkdtemp(prefix="shoplake-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs need a folder shared by the cluster"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a result feeds several jobs or an iteration: later jobs read
    the saved rows instead of recomputing them, and a lost executor costs a
    re-read, not a replay of the whole lineage.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/shoplake/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Callers pass only folders of their own making."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fails if it exists."""
    write_text(spark, path, text, overwrite=False)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    """Write a small marker or setting file through the Hadoop file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
