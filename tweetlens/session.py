"""Session-level helpers: the shared work folder, path checks and table loading."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for models, staged tables and stream checkpoints.

    The folder is the one the cluster names in ``spark.checkpoint.dir`` (or the
    checkpoint folder set on the SparkContext). Only a local-mode session without
    either gets a fresh temporary folder, which is then also registered as the
    checkpoint folder so that ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tweetlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scoped_dir(spark: SparkSession, kind: str, key: str) -> str:
    """A sub-folder of the work folder, stable for one (kind, key) pair.

    ``key`` is usually the input folder of a job, so that reruns over the same
    input share their models and staged tables.
    """
    digest = hashlib.sha1(os.path.abspath(key).encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/tweetlens/{kind}/{digest}"


def run_dir(spark: SparkSession, kind: str, key: str) -> str:
    """Like :func:`scoped_dir`, but private to this application, so that tables
    written there never replace anything an earlier run wrote."""
    return f"{scoped_dir(spark, kind, key)}/{spark.sparkContext.applicationId}"


def scratch_path(spark: SparkSession, prefix: str = "scratch") -> str:
    """A fresh, unused folder name under the work folder."""
    return f"{work_dir(spark)}/tweetlens/{prefix}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system (local, HDFS, object store)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this library wrote itself in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def commit_folder(spark: SparkSession, written: str, final: str) -> bool:
    """Move a folder just written at ``written`` to ``final`` unless ``final`` exists.

    The move is one file-system rename, so readers see either no folder or a whole
    one. When another attempt already committed ``final`` (a replayed batch, a
    concurrent run), that one is kept and the folder written here, which this run
    made, is deleted. Returns True when this attempt was committed.
    """
    fs, src = _fs_path(spark, written)
    _, dst = _fs_path(spark, final)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.exists(dst) and fs.rename(src, dst):
        return True
    fs.delete(src, True)
    return False


def latest_child(spark: SparkSession, path: str, marker: str | None = None) -> str | None:
    """The most recently modified sub-folder of ``path`` (hidden ones skipped), if any.

    With ``marker``, only sub-folders that contain an entry of that name count.
    """
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if marker and not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), marker)):
            continue
        if status.isDirectory() and not name.startswith(("_", ".")):
            if best is None or status.getModificationTime() > best.getModificationTime():
                best = status
    return best.getPath().toString() if best is not None else None


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class StoredFile(NamedTuple):
    path: str
    size: int
    modified: int


def child_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """The files directly inside a folder, without hidden ones."""
    fs, hpath = _fs_path(spark, path)
    return [StoredFile(status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in fs.listStatus(hpath)
            if status.isFile() and not status.getPath().getName().startswith(("_", "."))]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents unless they exist."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that readers of its folder see only when it is whole."""
    parent, name = path.rsplit("/", 1)
    fs, hidden = _fs_path(spark, f"{parent}/_writing-{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(hidden, _fs_path(spark, path)[1]):
        raise FileExistsError(path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file to a new name, where readers of the folder see it only when it is whole."""
    parent, name = target.rsplit("/", 1)
    (from_fs, source_path), (fs, hidden) = _fs_path(spark, source), _fs_path(spark, f"{parent}/_writing-{name}")
    jvm = spark.sparkContext._jvm
    jvm.org.apache.hadoop.fs.FileUtil.copy(
        from_fs, source_path, fs, hidden, False, spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(hidden, _fs_path(spark, target)[1]):
        raise FileExistsError(target)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
