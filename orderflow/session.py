"""Session helpers: table loading, shared work folders and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster session should carry for these jobs.  They are applied
# by whoever builds the session (tests and benchmarks do); library code only
# reads the session it is given.
RECOMMENDED_CONF = {
    # re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones, and broadcast a join side only once its measured size is small
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # scan splits and the broadcast limit, both checked against real sizes
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a planning table stored as one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def load_many(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of a data folder."""
    return [load(spark, data_dir, n) for n in names]


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from the session.

    ``spark.checkpoint.dir`` (or the checkpoint folder of the SparkContext)
    names it on a cluster.  Without one the catalog warehouse is used, but a
    warehouse on the local disk serves only a local session: on a cluster each
    executor would write to its own disk, so that raises ``ValueError``.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        master = spark.sparkContext.master
        one_machine = master == "local" or master.startswith("local[")
        if not one_machine and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        found = warehouse + "/_orderflow_work"
    return found.rstrip("/")


_made_folders: list[str] = []


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under :func:`shared_dir` for one run of one job."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _made_folders.append(path)
    return path


def remove_run_folders(spark: SparkSession) -> int:
    """Delete the folders that :func:`run_dir` named in this process; returns how many existed.

    Call it once the results of the finished jobs are read or stored elsewhere:
    DataFrames that read from these folders stop working.
    """
    removed = 0
    while _made_folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(_made_folders.pop())
        removed += bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True))
    return removed


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder, read back.

    Cuts the lineage: a lost executor re-reads the table instead of computing
    it again, and later reads prune columns and see measured sizes.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to shared storage."""
    return written(df, "materialized")


def in_all_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all shuffle partitions of the session.

    Spark merges small shuffle partitions until only a few tasks are left, and each of
    them then sorts a large part of the table.  It leaves partitions of a given number as they
    are, also those of tables that are joined with them, so each task stays small.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def run_table_name(base: str) -> str:
    """A catalog table name unique to one run of a job.

    Runs never collide on a managed table location, whether or not the
    catalog remembers tables between sessions.
    """
    return f"{base}_{uuid.uuid4().hex[:12]}"
