"""Where jobs keep intermediate data, and how a finished directory replaces an old one.

Files are moved with the Hadoop FileSystem of the session, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, SparkSession


#: Renames that wait for the file system at the same time.
MOVES_AT_ONCE = 16

#: Write options for new folders that are moved into place, or read, only once complete: each
#: task puts its own files there, instead of Spark's driver moving those of all tasks in turn.
COMMITTED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for lineage cuts: ``spark.checkpoint.dir``.

    It must be set: intermediate tables have to survive the loss of an executor,
    so they cannot live on one machine's disk. The SparkContext's checkpoint
    folder is aligned with it, so ``DataFrame.checkpoint`` writes there too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session may keep its work on the local disk.
        root = tempfile.mkdtemp(prefix="brewlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; brewlake needs a shared folder for its work")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and continue from the stored copy.

    For small intermediate results that several branches of a plan read:
    they are computed once, and a lost executor re-reads them instead of
    recomputing their whole lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used directory path under :func:`work_root` for one job's own data."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/brewlake/{name}-{stamp}-{uuid.uuid4().hex[:12]}"


def beside(path: str) -> str:
    """A fresh hidden path in the folder that holds ``path``, on the same file system."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staged-{name}-{uuid.uuid4().hex[:12]}" if parent else f"_staged-{name}-{uuid.uuid4().hex[:12]}"


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark reports the files under it."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    return jvm.org.apache.spark.paths.SparkPath.fromPath(fs.makeQualified(p)).urlEncoded()


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small text file, without a line break at its end."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write("\n".join(lines).encode("utf-8"))
    finally:
        out.close()


def publish(spark: SparkSession, staged: str, target: str) -> str | None:
    """Make the complete directory ``staged`` visible as ``target``.

    The previous content of ``target``, if any, is moved aside to a sibling
    ``_superseded/`` folder rather than deleted, so a failure at any point leaves
    either the old or the new version in place. Returns where the old version went.
    """
    jvm = spark.sparkContext._jvm
    fs, tgt = _fs(spark, target)
    _, src = _fs(spark, staged)
    parent = tgt.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    moved = None
    if fs.exists(tgt):
        aside_dir = jvm.org.apache.hadoop.fs.Path(parent, "_superseded")
        fs.mkdirs(aside_dir)
        aside = jvm.org.apache.hadoop.fs.Path(aside_dir, f"{tgt.getName()}-{uuid.uuid4().hex[:12]}")
        if not fs.rename(tgt, aside):
            raise OSError(f"could not move {target} aside")
        moved = aside.toString()
    done = False
    try:
        done = fs.rename(src, tgt)
    finally:  # whether it failed or raised, the old version comes back
        if not done and moved is not None:
            fs.rename(jvm.org.apache.hadoop.fs.Path(moved), tgt)
    if not done:
        raise OSError(f"could not publish {staged} as {target}")
    return moved


def rename_files(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Move files or directories from the first path of each pair to the second, many at a time.

    Each is moved by one rename, so it is always in one of the two places. Those
    that are not there, as after a stopped move, are passed over. Nothing is replaced.
    """
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # finding the class takes longer than a rename
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def move(pair: tuple[str, str]) -> None:
        source, place = map(to_path, pair)
        fs = source.getFileSystem(conf)
        if not fs.exists(source):
            return
        fs.mkdirs(place.getParent())
        if fs.exists(place) or not fs.rename(source, place):
            raise OSError(f"could not move {pair[0]} to {pair[1]}")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        for some in batched(moves, 1000):
            for _ in pool.map(move, some):
                pass


def move_files(spark: SparkSession, names: DataFrame, root: str, target: str) -> None:
    """Move files from ``root`` to ``target``, keeping their paths below it; ``names`` has one column, those paths.

    See :func:`rename_files` for what holds if the move stops midway.
    """
    root, target = root.rstrip("/"), target.rstrip("/")
    rename_files(spark, ((f"{root}/{name}", f"{target}/{name}") for (name,) in names.toLocalIterator()))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (a marker)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def observed_rows(obs, name: str = "rows") -> int | None:
    """The row count an observation collected during a finished action, or None if there is none.

    When Spark proves a part of the plan empty, it can remove the observing node, and no
    metrics arrive; what was observed has to be counted then.
    """
    try:
        return int(obs.get[name])
    except Exception:  # which one depends on how the plan was cut short
        return None
