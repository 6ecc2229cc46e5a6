"""Versioned Parquet outputs in the shared folder of the cluster.

Jobs never delete or overwrite earlier results, only temporary files of their own. Each run writes a new version folder and
then a commit marker; readers take the newest committed version. A result is therefore
replaced atomically and only when complete, a failed run leaves the previous result in
place, and separately committed datasets (for example one per data size) never touch
each other.

Layout under a dataset root::

    <root>/v=<version>/...            data of one version
    <root>/_commits/version=<version> empty marker file created after the data

The shared folder is the one the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfrank import __version__

_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``. A local-mode session without the setting gets a
    temporary folder of its own; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="shelfrank-")
    return _LOCAL_DIRS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` (used by ALS and by ``DataFrame.checkpoint``) at the
    shared folder and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/checkpoints"
    sc.setCheckpointDir(path)
    return path


def dataset_tag(spark: SparkSession, data_dir: str) -> str:
    """Short name for the present state of a source folder: its path and the name, size and modification time of every file.

    Outputs of different inputs never mix, and a changed input starts with none.
    """
    fs, folder = _file_system(spark, data_dir)
    state, files = [data_dir.rstrip("/")], fs.listFiles(folder, True)
    while files.hasNext():
        file = files.next()
        state.append(f"{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join([state[0], *sorted(state[1:])]).encode()).hexdigest()[:12]


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output root of a job for the present files of one input folder. The library version is part of the path,
    so outputs written by another version (possibly with other semantics) are never reused."""
    return f"{shared_dir(spark)}/shelfrank-{__version__}/{job}/{dataset_tag(spark, data_dir)}"


def new_version() -> str:
    """Versions sort by creation time; the random suffix keeps concurrent runs apart."""
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller's own run has written."""
    fs, folder = _file_system(spark, path)
    fs.delete(folder, True)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions whose commit marker was completely written (its ``_SUCCESS`` file exists).

    A listing of the marker folder through the Hadoop file system; no Spark job runs.
    Markers are created under a temporary name and renamed, so a listed marker is complete.
    """
    fs, marks = _file_system(spark, f"{root}/_commits")
    if not fs.exists(marks):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(marks) if st.isFile()]
    return sorted(n[len("version="):] for n in names if n.startswith("version="))


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def commit(spark: SparkSession, root: str, version: str) -> None:
    """Publish ``version``: an empty marker file, written under a temporary name and renamed."""
    fs, final = _file_system(spark, f"{root}/_commits/version={version}")
    if fs.exists(final):
        raise FileExistsError(f"version {version} of {root} is already committed")
    _, staged = _file_system(spark, f"{root}/_commits/.pending-{version}")
    fs.create(staged, False).close()
    if not fs.rename(staged, final):
        raise OSError(f"could not commit version {version} of {root}")


def version_path(root: str, version: str) -> str:
    return f"{root}/v={version}"


def write_version(df: DataFrame, spark: SparkSession, root: str, partition_by=(), version=None) -> str:
    """Write ``df`` as a new version of ``root`` and commit it; returns the data path."""
    version = version or new_version()
    path = version_path(root, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit(spark, root, version)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed data under {root}")
    return spark.read.parquet(version_path(root, version))


def batch_label(batch: DataFrame, batch_id: int) -> str:
    """Name of a micro-batch within its stream. Numbers start again with every new checkpoint, so the stream's own id, which
    its checkpoint keeps, is part of the name."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def write_batch(df: DataFrame, spark: SparkSession, root: str, label: str) -> None:
    """Write the result of a micro-batch as a version that ends with its label, unless an earlier attempt committed one."""
    if not batch_committed(spark, root, label):
        write_version(df, spark, root, version=f"{new_version()}-{label}")


def batch_committed(spark: SparkSession, root: str, label: str) -> bool:
    return any(version.endswith(f"-{label}") for version in committed_versions(spark, root))


def read_versions(spark: SparkSession, root: str, schema: str, since: str = "") -> DataFrame:
    """All committed versions of ``root`` together, those after ``since`` only."""
    paths = [version_path(root, v) for v in committed_versions(spark, root) if v > since]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
