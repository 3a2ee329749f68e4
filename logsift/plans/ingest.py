"""Loading landed CSV files into typed tables, with rejected records set aside.

Plan: files are parsed once (see ``logsift.sources.csv``); column types come
from one profiling aggregation; each record is classified (loaded, or
rejected with a reason) in a single projection. The classified records are
written once to the run folder, which cuts the lineage, and both the typed
table and the rejects are written from that copy. No step shuffles the
records.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.csvtext import split_tokens
from logsift.operators.joins import join_lookup
from logsift.operators.realign import realign_records
from logsift.sinks.files import stage_compressed
from logsift.sinks.tables import replace_table
from logsift.sources import csv as csvsrc
from logsift.sources import linewise
from logsift.sources.landing import csv_files, files_in_folder, month_files
from logsift.sources.schema import (
    classify_records,
    infer_column_types,
    infer_types_per_group,
    typed_columns,
)
from logsift.session import DEFAULT_DATABASE, read_input, read_table, run_folder, shared_root

# The search-log table: six strings, then the two counts.
RECORD_SCHEMA = (
    ("LOCAL_DATE", "STRING"),
    ("COUNTRY", "STRING"),
    ("DEVICE", "STRING"),
    ("SECTION", "STRING"),
    ("LANGUAGE", "STRING"),
    ("SEARCH_QUERY", "STRING"),
    ("SEARCHS", "NUMBER"),
    ("SESSIONS", "NUMBER"),
)

COUNTRY_SCHEMA = (("COUNTRY", "STRING"), ("COUNTRY_ISO", "STRING"))

RECORDS_ROOT = "landing/records"
COUNTRIES_FILE = "landing/countries/countries.csv"


def load_records(files: DataFrame) -> DataFrame:
    """Per data record: SOURCE_FILE, RECORD_NO, FIELDS (trimmed, NULL tokens as null), LINE.

    LINE is the record as the preparation job writes it.
    """
    toks = csvsrc.record_tokens(csvsrc.parsed_files(csv_files(files)))
    return toks.select(
        "SOURCE_FILE",
        "RECORD_NO",
        csvsrc.load_values().alias("FIELDS"),
        csvsrc.prepared_line().alias("LINE"),
    )


def first_file_header(files: DataFrame) -> tuple[str, list[str]]:
    """The first CSV file in path order (code point) and its header fields."""
    first = csv_files(files).select("file_path").orderBy("file_path").limit(1).collect()
    if not first:
        raise FileNotFoundError("no CSV file to take column names from")
    path = first[0]["file_path"]
    head = csvsrc.header_fields(csvsrc.parsed_files(files.where(F.col("file_path") == path))).collect()
    return path, list(head[0]["HEADER"]) if head else []


def infer_schema(
    files: DataFrame,
    sample_rows: int | None = None,
    overrides: dict[str, str] | None = None,
) -> list[tuple[str, str]]:
    """Column names and types for a set of CSV files.

    Names and column count come from the header of the first file in path
    order. By default every record with that many fields counts; with
    ``sample_rows`` only the first records of that first file do (the
    legacy sampling rule). ``overrides`` pins the type of named columns.
    """
    path, names = first_file_header(files)
    if not names:
        raise ValueError(f"{path} has no header")
    pinned = overrides or {}
    if all(n in pinned for n in names):  # no value has to be looked at
        return [(n, pinned[n]) for n in names]
    source = files if sample_rows is None else files.where(F.col("file_path") == path)
    recs = load_records(source)
    if sample_rows is not None:
        recs = recs.where(F.col("RECORD_NO") <= sample_rows)
    types = {r["POSITION"]: r["TYPE"] for r in infer_column_types(recs, len(names)).collect()}
    schema = [(n, types.get(i, "STRING")) for i, n in enumerate(names, start=1)]
    return [(n, pinned.get(n, t)) for n, t in schema]


def classified_records(files: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Load records with REASON and COLUMN_NAME (both null for a loadable record)."""
    return classify_records(load_records(files), schema)


def split_loaded(classified: DataFrame, schema: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """(loaded rows with lineage, rejects) from classified records."""
    rows = classified.where(F.col("REASON").isNull()).select("SOURCE_FILE", "RECORD_NO", *typed_columns(schema))
    rejects = classified.where(F.col("REASON").isNotNull()).select(
        "SOURCE_FILE", "RECORD_NO", "LINE", "REASON", "COLUMN_NAME"
    )
    return rows, rejects


def table_name_for(source: str) -> str:
    """The table name for an input folder or file: its stem."""
    base = posixpath.basename(source.rstrip("/"))
    return base.rsplit(".", 1)[0] if "." in base else base


def ingest_csv(
    files: DataFrame,
    source: str,
    database: str = DEFAULT_DATABASE,
    stage_root: str | None = None,
    schema: Sequence[tuple[str, str]] | None = None,
    sample_rows: int | None = None,
    overrides: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load CSV files into a table named after ``source``, replacing it.

    Steps: stage gzip copies (when ``stage_root`` is given), infer the schema
    (unless given) from all records or the first ``sample_rows``, with the
    types of ``overrides`` pinned by column name, classify every record,
    write loaded rows to table ``<stem>`` and rejects to ``<stem>_rejects``. Rerunning on the same files
    replaces both tables with the same rows. Returns (table, rejects) as read
    back; the table has the schema's columns only.
    """
    spark = files.sparkSession
    if stage_root:
        stage_compressed(files, stage_root)
    schema = list(schema) if schema else infer_schema(files, sample_rows, overrides)
    name = table_name_for(source)
    run = run_folder(spark, f"ingest-{name}")
    classified_records(files, schema).write.mode("overwrite").parquet(f"{run}/classified")
    stored = spark.read.parquet(f"{run}/classified")
    rows, rejects = split_loaded(stored, schema)
    table = replace_table(rows.drop("SOURCE_FILE", "RECORD_NO"), name, database)
    rejected = replace_table(rejects, f"{name}_rejects", database)
    return table, rejected


def ingest_large_csv(
    records: DataFrame,
    name: str,
    schema: Sequence[tuple[str, str]] = RECORD_SCHEMA,
    database: str = DEFAULT_DATABASE,
) -> tuple[DataFrame, DataFrame]:
    """Load CSV files of any size into table ``name``, replacing it.

    ``records`` come from the line-parallel parser (``linewise.read_records`` for
    files on disk, ``linewise.block_records`` for files stored as blocks), so no
    task ever holds a whole file. Records are trimmed, bound by position and
    converted as in ``ingest_csv``; those that cannot load go to ``<name>_rejects``
    with file, record number and reason. Returns (table, rejects) as read back; the
    table keeps each row's SOURCE_FILE and RECORD_NO.
    """
    spark = records.sparkSession
    tokens = records.where(F.col("RECORD_NO") > 0).select("SOURCE_FILE", "RECORD_NO", "DELIMITER", split_tokens(F.col("BODY"), F.col("DELIMITER")).alias("TOKENS"))
    fields = tokens.select("SOURCE_FILE", "RECORD_NO", csvsrc.load_values().alias("FIELDS"), csvsrc.prepared_line().alias("LINE"))
    run = run_folder(spark, f"ingest-{name}")
    classify_records(fields, schema).write.parquet(f"{run}/classified")
    rows, rejects = split_loaded(spark.read.parquet(f"{run}/classified"), schema)
    return replace_table(rows, name, database), replace_table(rejects, f"{name}_rejects", database)


def realign_rejects(files: DataFrame) -> DataFrame:
    """The records of CSV ``files`` with a wrong number of fields, dealt to the log's columns anew.

    One row per such record: SOURCE_FILE, RECORD_NO, the log's typed columns and COST, which
    tells how much had to be assumed (see ``logsift.operators.realign``).
    """
    spark = files.sparkSession
    tokens = csvsrc.record_tokens(csvsrc.parsed_files(csv_files(files)))
    fields = tokens.select("SOURCE_FILE", "RECORD_NO", "DELIMITER", csvsrc.load_values().alias("FIELDS"), csvsrc.flat_values().alias("FLAT"))
    run = run_folder(spark, "realign")
    classify_records(fields, RECORD_SCHEMA).write.parquet(f"{run}/classified")
    stored = spark.read.parquet(f"{run}/classified")
    loaded = stored.where("REASON is null").select(*typed_columns(RECORD_SCHEMA))
    damaged = stored.where("REASON = 'field_count'").select("SOURCE_FILE", "RECORD_NO", "DELIMITER", F.col("FLAT").alias("FIELDS"))
    return realign_records(damaged, loaded).select("SOURCE_FILE", "RECORD_NO", *typed_columns(RECORD_SCHEMA, "VALUES"), "COST")


def reconcile(files: DataFrame, classified: DataFrame) -> DataFrame:
    """Per input file: RECORDS read, LOADED and REJECTED (a header-only file has zeros)."""
    per_file = classified.groupBy("SOURCE_FILE").agg(
        F.count(F.lit(1)).alias("RECORDS"),
        F.count(F.when(F.col("REASON").isNull(), 1)).alias("LOADED"),
        F.count(F.when(F.col("REASON").isNotNull(), 1)).alias("REJECTED"),
    )
    names = csv_files(files).select(F.col("file_path").alias("SOURCE_FILE"))
    return names.join(per_file, "SOURCE_FILE", "left").select(
        "SOURCE_FILE", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("RECORDS", "LOADED", "REJECTED")]
    )


def rejects_by_reason(classified: DataFrame) -> DataFrame:
    """Rejected records counted per file, reason and failing column."""
    return (
        classified.where(F.col("REASON").isNotNull())
        .groupBy("SOURCE_FILE", "REASON", "COLUMN_NAME")
        .agg(F.count(F.lit(1)).alias("RECORDS"))
    )


TARGET_TYPES = tuple(RECORD_SCHEMA)


def schema_drift(files: DataFrame, target: Sequence[tuple[str, str]] = TARGET_TYPES) -> DataFrame:
    """Per file and position where the header name or inferred type differs from ``target``.

    Types are inferred per file from its records with as many fields as its
    header. A file type NUMBER where the table has STRING is not drift. The parsed
    files are written once: widths, headers and types are all read from that copy.
    """
    spark = files.sparkSession
    run = run_folder(spark, "schema-drift")
    csvsrc.parsed_files(csv_files(files)).select("FILE_PATH", "DELIMITER", "RECORDS").write.parquet(f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    headers = csvsrc.header_fields(parsed).select(
        F.col("FILE_PATH").alias("SOURCE_FILE"), "HEADER", F.size("HEADER").alias("WIDTH")
    )
    max_width = max(headers.agg(F.max("WIDTH")).first()[0] or 0, len(target))
    recs = csvsrc.record_tokens(parsed).select("SOURCE_FILE", csvsrc.load_values().alias("FIELDS"))
    recs = join_lookup(recs, headers.select("SOURCE_FILE", "WIDTH"), "SOURCE_FILE")
    types = infer_types_per_group(recs, "SOURCE_FILE", "WIDTH", max_width)
    per_file = types.groupBy("SOURCE_FILE").agg(F.map_from_entries(F.collect_list(F.struct("POSITION", "TYPE"))).alias("T"))
    t_names = F.array(*[F.lit(n) for n, _ in target])
    t_types = F.array(*[F.lit(t) for _, t in target])
    joined = headers.join(per_file, "SOURCE_FILE", "left")
    pos = joined.select(
        "SOURCE_FILE", "HEADER", "WIDTH", "T",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("WIDTH"), F.lit(len(target))))).alias("POSITION"),
    )
    in_file = F.col("POSITION") <= F.col("WIDTH")
    in_table = F.col("POSITION") <= F.lit(len(target))
    file_type = F.when(in_file, F.coalesce(F.element_at(F.col("T"), F.col("POSITION")), F.lit("STRING")))
    out = pos.select(
        F.col("SOURCE_FILE").alias("FILE_PATH"),
        F.col("POSITION").cast("int").alias("POSITION"),
        F.when(in_file, F.element_at(F.col("HEADER"), F.col("POSITION"))).alias("FILE_COLUMN"),
        file_type.alias("FILE_TYPE"),
        F.when(in_table, F.element_at(t_names, F.col("POSITION"))).alias("TABLE_COLUMN"),
        F.when(in_table, F.element_at(t_types, F.col("POSITION"))).alias("TABLE_TYPE"),
    )
    type_drift = ~F.col("FILE_TYPE").eqNullSafe(F.col("TABLE_TYPE")) & ~(
        (F.col("FILE_TYPE") == "NUMBER") & (F.col("TABLE_TYPE") == "STRING")
    )
    drift = (
        F.col("FILE_COLUMN").isNull() | F.col("TABLE_COLUMN").isNull()
        | ~F.col("FILE_COLUMN").eqNullSafe(F.col("TABLE_COLUMN")) | F.coalesce(type_drift, F.lit(True))
    )
    return out.where(drift)


# -- jobs over a folder of Parquet tables ------------------------------------

SAMPLE_FOLDER = "landing/records/2026-01"


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "landing_files")


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classified_records(month_files(_landing(spark, tables_dir), RECORDS_ROOT), RECORD_SCHEMA)


def run_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = files_in_folder(_landing(spark, tables_dir), SAMPLE_FOLDER)
    return _schema_rows(spark, infer_schema(files))


def run_infer_schema_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = files_in_folder(_landing(spark, tables_dir), SAMPLE_FOLDER)
    return _schema_rows(spark, infer_schema(files, sample_rows=100))


def _schema_rows(spark: SparkSession, schema) -> DataFrame:
    rows = [(i, n, t) for i, (n, t) in enumerate(schema, start=1)]
    return spark.createDataFrame(rows, "POSITION int, COLUMN_NAME string, TYPE string")


def run_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = split_loaded(_classified(spark, tables_dir), RECORD_SCHEMA)
    return rows.drop("SOURCE_FILE", "RECORD_NO")


def run_skip_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = split_loaded(_classified(spark, tables_dir), RECORD_SCHEMA)
    return rows


def run_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejects = split_loaded(_classified(spark, tables_dir), RECORD_SCHEMA)
    return rejects


def run_realign_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record files' lines with a missing or an extra delimiter, recovered."""
    return realign_rejects(month_files(_landing(spark, tables_dir), RECORDS_ROOT))


def run_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = month_files(_landing(spark, tables_dir), RECORDS_ROOT)
    return reconcile(files, classified_records(files, RECORD_SCHEMA))


def run_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records each input file loses, by reason and column."""
    return rejects_by_reason(_classified(spark, tables_dir))


def run_stage_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current stage after staging the record files: name, sizes and SHA-256 per file."""
    from logsift.sinks.files import stage_manifest

    files = month_files(_landing(spark, tables_dir), RECORDS_ROOT)
    root = run_folder(spark, "stage")
    stage_compressed(files, root)
    return stage_manifest(spark, root)


def run_replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed rows to table ``records`` twice and read it back."""
    rows = run_typed_load(spark, tables_dir)
    replace_table(rows, "records")
    return replace_table(rows, "records")


def run_ingest_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = month_files(_landing(spark, tables_dir), RECORDS_ROOT)
    table, _ = ingest_csv(files, RECORDS_ROOT, stage_root=f"{shared_root(spark)}/logsift/stages/records", overrides=dict(RECORD_SCHEMA))
    return table


def run_ingest_large_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the exports stored as blocks into table ``large_records``."""
    blocks = read_table(spark, tables_dir, "export_blocks")
    table, _ = ingest_large_csv(linewise.block_records(blocks, run_folder(spark, "large-csv")), "large_records")
    return table


def run_ingest_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _landing(spark, tables_dir).where(F.col("file_path") == COUNTRIES_FILE)
    table, _ = ingest_csv(files, COUNTRIES_FILE, schema=COUNTRY_SCHEMA)
    return table


def run_stage_compressed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the record files twice and read the current stage back."""
    from logsift.sinks.files import read_stage, staged_names

    files = month_files(_landing(spark, tables_dir), RECORDS_ROOT)
    root = run_folder(spark, "stage")
    stage_compressed(files, root)
    stage_compressed(files, root)
    staged = read_stage(spark, root)
    name = F.element_at(F.split("STAGED_NAME", "/"), -1).alias("STAGED_NAME")
    return join_lookup(staged, staged_names(files), "STAGED_NAME").select("FILE_PATH", name, "CONTENT")


def run_schema_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_drift(month_files(_landing(spark, tables_dir), RECORDS_ROOT))
