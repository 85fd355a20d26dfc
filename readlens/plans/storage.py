"""Where jobs write, and how they write partitioned tables.

Jobs that materialise a table write under the shared folder the cluster names
in ``spark.checkpoint.dir``, in a fresh sub-folder per run so that nothing an
earlier run wrote is ever removed. A local session without that setting (a
test or a laptop) gets a fresh temporary folder; on a cluster the setting is
required, because a machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return str(path)
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="readlens-"))
    return str(spark.sparkContext.getCheckpointDir())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "readlens", job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    The plan starts anew at the files, so a lost executor costs the tasks that
    it ran, and nothing upstream is computed twice.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Text formats keep every digit of a time and all white space, and CSV tells a null (\N) from an empty text.
TEXT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
CSV_OPTIONS = TEXT_OPTIONS | {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {"parquet": {}, "json": TEXT_OPTIONS, "csv": CSV_OPTIONS}


def write_grouped(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions present in it.

    The rebalance hint brings a partition's rows together, so files stay few and
    large, and lets adaptive execution split a very large one over several writers.
    """
    order = [*keys, *[c for c in ("row_no", "rank") if c in df.columns]]
    (
        df.hint("rebalance", *keys)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .options(**FORMAT_OPTIONS[fmt])
        .format(fmt)
        .save(path)
    )


def write_by_export(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``export_id``, replacing only the exports present in it."""
    write_grouped(df, path, ["export_id"], fmt)


def empty_exports(spark: SparkSession, exports: DataFrame, path: str, schema: StructType, fmt: str) -> None:
    """Overwrite with no rows those of ``exports`` that a table of :func:`write_by_export` still holds.

    An overwrite by partition leaves a partition alone when it gets no rows.
    """
    if not path_exists(spark, path):
        return
    held = read_by_export(spark, path, schema, fmt).select("export_id", F.col("_metadata.file_path").alias("file"))
    folder = F.regexp_extract("file", "^(.*)/[^/]*$", 1)
    stale = held.join(exports, "export_id", "left_semi").select(folder.alias("folder")).distinct()
    columns = StructType([f for f in schema.fields if f.name != "export_id"])
    nothing = spark.createDataFrame([], columns)
    jvm = spark.sparkContext._jvm
    for row in stale.toLocalIterator():
        decoded = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row["folder"])).toString()
        nothing.write.mode("overwrite").options(**FORMAT_OPTIONS[fmt]).format(fmt).save(decoded)


def read_by_export(
    spark: SparkSession, path: str, schema: StructType | str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a table written by :func:`write_by_export`, ``export_id`` restored as text."""
    reader = spark.read.option("basePath", path).options(**FORMAT_OPTIONS[fmt])
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("multiLine", True)
    return reader.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def replace_partitions(
    rows: DataFrame, table: str, partition_cols: list[str], staging_root: str, reads_target: bool = True
) -> None:
    """Make ``rows`` the whole content of every ``table`` partition they touch.

    When ``rows`` are computed from ``table`` itself (``reads_target``), they
    are first written to a fresh staging folder, because a query may not
    overwrite what it reads. A dynamic-partition overwrite then swaps in
    exactly the touched partitions and leaves all others as they are. Running
    it twice with the same rows gives the same table.
    """
    spark = rows.sparkSession
    if reads_target:
        stage = os.path.join(staging_root, uuid.uuid4().hex)
        rows.write.parquet(stage)
        rows = spark.read.parquet(stage)
    write_grouped(rows, table, partition_cols)
