"""Landed files as a DataFrame of ``(file_path, content[, modified_at])`` rows.

Files come either from a Parquet table of landed files or from a folder read
with Spark's ``binaryFile`` source; both give one row per file, so the
parsing code downstream is the same for both.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_NAME = r"(?i)\.csv\z"


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed files stored as a Parquet table with file_path and content."""
    return spark.read.parquet(path)


# Marker files written by Spark's own writers, never data.
_MARKERS = ("_SUCCESS",)


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> list[tuple[str, int, int]]:
    """(path, length, modification ms) of the files under ``folder``.

    Names starting with '.' (checksum files) and Spark's ``_SUCCESS`` markers
    are skipped; names starting with '_' are kept, unlike Spark's own file
    sources, which hide them. The listing is metadata only.
    """
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        raise FileNotFoundError(folder)
    out = []
    it = fs.listFiles(root, recursive)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(".") or name in _MARKERS:
            continue
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return out


def open_uri(uri: str):
    """A pyarrow file system and path for a Hadoop path URI (local or remote)."""
    from urllib.parse import unquote, urlparse

    import pyarrow.fs as pafs

    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parsed.path)
    # Hadoop's names for object stores that pyarrow knows as s3.
    return pafs.FileSystem.from_uri(re.sub(r"\As3[an]://", "s3://", uri))


def _read_bytes(batches):
    import pandas as pd

    for b in batches:
        # One file at a time, so that a task never holds all of its files.
        for uri, rel, modified_at in zip(b["path"], b["rel"], b["modified_at"]):
            fs, path = open_uri(uri)
            with fs.open_input_stream(path, compression=None) as f:
                yield pd.DataFrame({"file_path": [rel], "modified_at": [modified_at], "content": [f.read()]})


def read_landing_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Files under ``folder`` as landed-file rows; ``file_path`` is relative to it.

    The folder is listed on the driver and the bytes are read by the tasks,
    one file per row, spread over the cluster.
    """
    from logsift.session import ship_package

    listing = list_files(spark, folder, recursive)
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    base = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/") + "/"

    def relative(uri: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(uri).toUri().getPath()
        return path[len(base):] if path.startswith(base) else path

    rows = [(p, relative(p), int(ms)) for p, _, ms in listing]
    paths = spark.createDataFrame(rows, "path string, rel string, ms long").select(
        "path", "rel", F.timestamp_millis("ms").cast("timestamp_ntz").alias("modified_at")
    )
    n = max(1, min(len(rows), spark.sparkContext.defaultParallelism))
    ship_package(spark)
    return paths.repartition(n).mapInPandas(_read_bytes, "file_path string, modified_at timestamp_ntz, content binary")


def csv_files(landing: DataFrame) -> DataFrame:
    """Landed files whose name ends in .csv, in any case."""
    return landing.where(F.col("file_path").rlike(CSV_NAME))


def files_in_folder(landing: DataFrame, folder: str) -> DataFrame:
    """CSV files directly inside ``folder`` (no subfolders; names with '_' count).

    A folder holding no file at any depth is an error.
    """
    prefix = folder.rstrip("/") + "/"
    inside = landing.where(F.col("file_path").startswith(prefix))
    if inside.limit(1).count() == 0:
        raise FileNotFoundError(f"no such landing folder: {folder}")
    direct = r"\A" + re.escape(prefix) + r"[^/]+\z"
    return csv_files(inside.where(F.col("file_path").rlike(direct)))


def month_files(landing: DataFrame, root: str = "landing/records") -> DataFrame:
    """CSV files directly inside any ``<root>/<month>/`` folder."""
    pattern = r"\A" + re.escape(root.rstrip("/") + "/") + r"[^/]+/[^/]+\z"
    return csv_files(landing.where(F.col("file_path").rlike(pattern)))
