"""Session helpers: UTC event time, reliable lineage cuts and owned output folders."""

from __future__ import annotations

import contextlib
import hashlib
import json
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_MARKER = "_SOCIALSPARK_OUTPUT"

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# at run time (broadcasting sides only once their real size is known), splits
# skewed join partitions (one post can hold a tenth of all likes) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC; days, hours and report text are computed in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder)")
        configured = tempfile.mkdtemp(prefix="socialspark-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame, **options) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a new folder under the shared
    checkpoint folder and read it back, so iterative plans stay short and a
    lost executor recomputes from the table, not from the start.

    One job computes and writes the rows (a reliable ``checkpoint()`` of an
    unpersisted DataFrame computes them twice), and later reads of the table
    prune columns and use its statistics.  ``options`` are those of the Parquet
    writer, such as a stronger ``compression`` for texts.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    made = getattr(_scope, "tables", None)
    if made is not None:
        made.append(path)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # a known schema spares a job that reads it from the files


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """An empty table that is known to be empty, so what is joined with it need not be shuffled."""
    return spark.createDataFrame([], schema).limit(0)


_scope = threading.local()


@contextlib.contextmanager
def temporary_tables(spark: SparkSession):
    """Remove the tables that ``cut_lineage`` makes inside the block, once it ends.

    For work that repeats, such as a stream's batches, and writes its results
    within the block.
    """
    outer, _scope.tables = getattr(_scope, "tables", None), []
    try:
        yield
    finally:
        for path in _scope.tables:
            fs, folder = file_system(spark, path)
            fs.delete(folder, True)
        _scope.tables = outer


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder of job ``name``'s output for the input folder ``root``.

    It lies in the folder ``spark.checkpoint.dir`` names and is the same in every
    run, so a rerun replaces its earlier output.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{shared.rstrip('/')}/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path on it, as Spark's JVM objects."""
    return _fs(spark, path)[:2]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def _marker(spark: SparkSession, path: str):
    """The marker of an output folder lies beside it, so replacing the folder leaves it alone."""
    parent, _, name = path.rstrip("/").rpartition("/")
    fs, hpath, jvm = _fs(spark, f"{parent}/_{name}{OUTPUT_MARKER}")
    return fs, hpath, jvm


def claim_output(spark: SparkSession, path: str, schema: StructType | None = None) -> None:
    """Mark ``path`` as an output of these jobs before anything is written to it.

    Jobs overwrite their own outputs on rerun, also after an interrupted write.
    A folder that exists without a marker is someone else's data and is refused.
    The marker holds the table's schema, so an output without rows can be read.
    """
    fs, marker, jvm = _marker(spark, path)
    if not fs.exists(marker) and fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
        raise RuntimeError(f"{path} exists and was not written by socialspark; refusing to overwrite")
    out = fs.create(marker, True)
    out.write(bytearray(schema.json() if schema else "", "utf-8"))
    out.close()


def output_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema in the marker of an output table, if there is one."""
    fs, marker, jvm = _marker(spark, path)
    if not fs.exists(marker):
        return None
    source = fs.open(marker)
    text = jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return StructType.fromJson(json.loads(text)) if text else None


def write_owned(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, many_keys: bool = False, **options) -> None:
    """Overwrite ``path`` with ``df`` if the folder is absent or ours.

    ``many_keys`` says that no partition key holds a large share of the rows.
    Keys are then dealt over all tasks.
    """
    spark = df.sparkSession
    claim_output(spark, path, df.schema)
    if partition_by:
        # Cluster rows by the partition key so each task writes few files, but
        # let adaptive execution split a key holding a large share of the rows
        # (a topic, a batch) over many tasks instead of funnelling it into one.
        df = (df.repartition(spark.sparkContext.defaultParallelism, *partition_by) if many_keys
              else df.hint("rebalance", *partition_by))
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_by_window(df: DataFrame, path: str) -> DataFrame:
    """Write a report with one folder per ``window_end`` and return it as written."""
    write_owned(df, path, partition_by=["window_end"], many_keys=True)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
