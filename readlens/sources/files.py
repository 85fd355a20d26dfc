"""Read export files straight from storage: CSV and XLSX files below a folder.

Files are listed and read with Spark's ``binaryFile`` source (one row per
file, bytes included) and then go through the same decode-and-bind job as
uploads, so a folder of exports and a table of uploads give the same rows.
An export's identifier is its path below the folder.

Spark takes files whose names, or folders' names, begin with ``_`` or ``.`` for its own and leaves
them out without a word. A client may well use such a name, so those files are listed apart and read by the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlens.sources.uploads import ingest_uploads


def hidden_files(spark: SparkSession, root, glob: str) -> list[tuple[str, int]]:
    """Path and modification time (ms) of the files below ``root`` that Spark's file sources leave out."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    wanted = hadoop.GlobFilter(glob)
    found: dict[str, int] = {}
    level = "*"
    while len(fs.globStatus(hadoop.Path(root, level))):  # one call for each depth of folders
        for entry in fs.globStatus(hadoop.Path(root, level[:-1] + "[_.]*")):
            below = fs.listFiles(entry.getPath(), True)
            while below.hasNext():
                file = below.next()
                if wanted.accept(file.getPath()):
                    found[file.getPath().toString()] = file.getModificationTime()
        level += "/*"
    return sorted(found.items())


def read_contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the ``content`` of each file, one at a time."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.iloc[i : i + 1]
            uri = row["path"].iloc[0]
            scheme, _, rest = uri.partition(":")
            place = (pyarrow.fs.LocalFileSystem(), rest) if scheme == "file" else pyarrow.fs.FileSystem.from_uri(uri)
            with place[0].open_input_stream(place[1]) as file:
                yield row.assign(content=[file.read()])


def file_table(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """One row per file: ``upload_id, export_id, file_name, content, uploaded_at``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    columns = ["path", "modificationTime", "content"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder).select(*columns)
    hidden = hidden_files(spark, root, glob)
    if hidden:
        listed = spark.createDataFrame(hidden, "path string, ms long").repartition(len(hidden))
        listed = listed.select("path", F.timestamp_millis("ms").alias("modificationTime"))
        files = files.unionByName(listed.mapInPandas(read_contents, "path string, modificationTime timestamp, content binary"))
    path = F.substring("path", len(root.toString().rstrip("/")) + 2, 2**31 - 1)
    return files.select(
        F.xxhash64("path").alias("upload_id"),
        path.alias("export_id"),
        F.substring_index(path, "/", -1).alias("file_name"),
        "content",
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
    )


def scan_exports(spark: SparkSession, folder: str, glob: str = "*") -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of every export file below ``folder``: rows bound to canonical columns."""
    return ingest_uploads(file_table(spark, folder, glob))
