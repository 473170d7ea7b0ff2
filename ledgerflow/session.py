"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Whether Spark deletes shuffle files when a query ends, or only when its driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerflow") -> SparkSession:
    """Session for running the jobs on one machine.

    Adaptive execution re-plans joins at run time: it turns a join into a
    broadcast only when the measured side is small and splits skewed
    partitions, such as the shared payee account that receives a large share
    of all lines.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a scratch one only in local mode.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a local scratch folder would not survive the
    loss of an executor, so the job refuses to invent one there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once to a new Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but runs the plan only once
    (an eager RDD checkpoint computes it twice), keeps adaptive execution for
    the write, and leaves a plain file scan for every later use. A lost
    executor costs a re-read of the files, never a re-run of the plan.
    ``partition_by`` lays the table out for partition pruning. What the plan
    shuffled is deleted once the table is written, so that a job of many steps
    needs the disk of its largest step, not of all.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    if before != "true":
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        elif before != "true":  # or another thread set it, and unsets it
            spark.conf.set(SHUFFLE_CLEANUP, before)
    # An explicit schema keeps partition values such as '0001' as text.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """No rows, in a form that Spark sees to be empty when it plans a query, so that joins with it cost nothing."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return spark.range(1).filter(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def spark_host(spark: SparkSession) -> str:
    """The machine that runs the job's driver, or the cluster's master if Spark does not say."""
    return spark.sparkContext.getConf().get("spark.driver.host", spark.sparkContext.master)
