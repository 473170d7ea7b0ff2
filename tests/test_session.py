"""Tables written between the steps of a job."""

import glob
import time

from pyspark.sql import functions as F

from ledgerflow.session import SHUFFLE_CLEANUP, materialize


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for folder in disk.localDirsString() for path in glob.glob(f"{folder}/**/shuffle_*.data", recursive=True)}


def test_materialize_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    counted = materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counted")
    for _ in range(50):  # executors delete them on their own time
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert sorted(tuple(row) for row in counted.collect()) == [(k, 100) for k in range(10)]
