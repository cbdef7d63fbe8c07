"""Session helpers: shared scratch folders and lineage cuts."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with nothing configured, a fresh temporary folder is
    made and registered as the checkpoint folder; a local master runs on a
    single machine, so that folder is visible to every task. On a cluster
    the setting must be present.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so later stages do not recompute it.

    Uses ``checkpoint()`` into the shared folder, which survives the loss of
    the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(calls: Sequence[Callable[[], DataFrame]]) -> list[DataFrame]:
    """Results of functions that start Spark jobs, run from a thread each, so that their tasks share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, len(calls))) as pool:
        return [done.result() for done in [pool.submit(call) for call in calls]]


def written(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to the new folder ``path`` and returns the rows read back from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers on every executor.

    The package is zipped once per application into the shared folder, through
    Hadoop's file system, so the folder may be on any storage that Spark reads.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    package = io.BytesIO()
    with zipfile.ZipFile(package, "w") as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{scratch_path(spark, 'package')}.zip")
    storage = target.getFileSystem(sc._jsc.hadoopConfiguration())
    out = storage.create(target, False)
    out.write(package.getvalue())
    out.close()
    sc.addPyFile(storage.makeQualified(target).toString())
    _SHIPPED.add(app)
