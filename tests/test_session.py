"""Shipping of the package to Python workers."""

import sys

from pyspark.sql import functions as F

from tessera import session


def test_package_ships_through_a_folder_with_a_scheme(spark, tmp_out, monkeypatch):
    # a mount point stands in for remote storage: only Hadoop's file system can resolve it
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("fs.viewfs.mounttable.store.link./shared", f"file://{tmp_out}")
    monkeypatch.setattr(session, "shared_dir", lambda _: "viewfs://store/shared")
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(sys, "path", list(sys.path))
    session.ship_package(spark)
    [package] = [f.rsplit("/", 1)[1] for f in spark.sparkContext.listFiles if f.startswith("viewfs:")]

    def origin(batches):
        import sys as worker
        for batch in batches:
            yield batch.assign(found=any(p.endswith(package) for p in worker.path))

    rows = spark.range(3).mapInPandas(origin, "id long, found boolean")
    assert rows.filter(F.col("found")).count() == 3
