"""Where jobs keep their working files and tables, and other session helpers.

Jobs that write (parts, stages, tables, streaming checkpoints) keep their
files under the folder named by ``spark.checkpoint.dir``, which on a cluster
must be a shared file system that every executor can reach. Each run takes a
fresh sub-folder, so no run ever clears another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# The default database for the tables the jobs store.
DEFAULT_DATABASE = "search_logs"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's working files.

    Uses ``spark.checkpoint.dir``, or the checkpoint folder set on the Spark
    context. When neither is set and Spark runs in local mode (one machine),
    a private temporary folder becomes the context's checkpoint folder; on a
    cluster an unset folder is an error, because a folder local to the
    driver is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on a shared file system")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logsift-"))
        root = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Steps that run Python on executors (``mapInArrow``, ``mapInPandas``,
    pandas UDFs) import this package there. When it is not installed on
    the executors, a zip of it is written to the shared folder and added
    with ``addPyFile``, as ``--py-files`` would.
    """
    if spark.conf.get(_SHIPPED_CONF, None) == "true":
        return
    import os
    import zipfile

    root = shared_root(spark)
    if "://" in root and not root.startswith("file:"):
        # On a cluster file system the package is expected on the executors.
        spark.conf.set(_SHIPPED_CONF, "true")
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    local = f"{root.removeprefix('file:')}/logsift/py/{uuid.uuid4().hex}/logsift.zip"
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(pkg):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(folder, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(local)
    spark.conf.set(_SHIPPED_CONF, "true")


_SHIPPED_CONF = "spark.logsift.packageShipped"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder name for one run of ``job``."""
    return f"{shared_root(spark)}/logsift/{job}/{uuid.uuid4().hex}"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Create ``database`` under the shared folder if it does not exist yet.

    A new database is placed in a folder of its own Spark application, so a
    session whose catalog does not persist never meets table folders left
    by an earlier one.
    """
    app = spark.sparkContext.applicationId
    location = f"{shared_root(spark)}/logsift/warehouse/{app}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Rows of the search log that a grouping or sort holds in one task, at about 250 bytes each.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal a stored table evenly into tasks of at most about ``rows_per_task`` rows, and at least one per core.

    Splits follow the bytes of the files. Well compressed rows make splits of many
    millions, and a row group is read by one task however many splits it spans. A
    grouping would hold all of them in memory before its shuffle, while other cores
    wait.
    """
    return df.repartition(tasks_for(df, rows_per_task))


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks of at most about ``rows_per_task`` rows of a stored table, and at least one per core.

    Counting reads only the footers of the files.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def deal(df: DataFrame, most: int | None = None) -> DataFrame:
    """Deal rows that take long to process into as many tasks as the session shuffles to.

    After other shuffles, adaptive execution merges tasks by their bytes. Texts to be
    parsed or searched take far longer than their bytes suggest, so that a few cores
    would do all the work. ``most`` limits the tasks where rows are known to be few.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(tasks, most) if most else tasks)


# Tables whose rows are few but heavy (one row per landed file): jobs always
# spread them over the cluster. Many such rows share a row group of the file, which
# a single task reads, however many splits the file has.
GROWING_TABLES = ("landing_files",)


def read_input(spark: SparkSession, tables_dir: str, name: str, heavy: bool = False) -> DataFrame:
    """Read a table for a job; tables of heavy rows are spread over the cluster.

    ``heavy`` marks a job whose work on each row (parsing, classification) or
    groups (nearly as many as rows) are large enough to pay for spreading the rows.
    """
    df = read_table(spark, tables_dir, name)
    if name in GROWING_TABLES:
        return df.repartition(max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()))
    return spread(df) if heavy else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so later actions do not recompute it.

    Uses a reliable checkpoint in the shared folder, which survives the loss of
    executors (unlike caching or local checkpoints).
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
