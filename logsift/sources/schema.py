"""Column types for CSV data, and the typed, tolerant load.

Types are those of the loading target: NUMBER (``decimal(38,0)``), FLOAT
(``double``), BOOLEAN, STRING, and TIMESTAMP on request. Inference is one
aggregation over all values (partial aggregates per task, one row to the
driver): per column, the first type that fits every non-null value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.search import NUMERAL_PATTERN, ZERO_PATTERN, is_numeral

SPARK_TYPES = {
    "NUMBER": "decimal(38,0)",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "TIMESTAMP": "timestamp_ntz",
}

BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,38}\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"

# Types tried in order; the first that fits every value wins.
INFERENCE_ORDER = ("BOOLEAN", "NUMBER", "FLOAT")


def _fits_for_inference(v: Column, kind: str) -> Column:
    if kind == "BOOLEAN":
        return v.rlike(BOOLEAN_PATTERN)
    if kind == "NUMBER":
        return v.rlike(INTEGER_PATTERN)
    if kind == "FLOAT":
        return v.rlike(NUMERAL_PATTERN)
    if kind == "TIMESTAMP":
        return v.rlike(TIMESTAMP_PATTERN) & v.try_cast("timestamp_ntz").isNotNull()
    raise ValueError(kind)


def _profile_aggs(fields: str, width: int, order) -> list[Column]:
    aggs = []
    for i in range(1, width + 1):
        v = F.try_element_at(F.col(fields), F.lit(i))
        for kind in order:
            aggs.append(F.bool_and(F.when(v.isNotNull(), _fits_for_inference(v, kind))).alias(f"{kind}_{i}"))
    return aggs


def _types_from_profile(prof: DataFrame, width: int, order, keys) -> DataFrame:
    per_col = []
    for i in range(1, width + 1):
        t = None
        for kind in order:
            cond = F.coalesce(F.col(f"{kind}_{i}"), F.lit(False))
            t = F.when(cond, F.lit(kind)) if t is None else t.when(cond, F.lit(kind))
        per_col.append(F.struct(F.lit(i).alias("POSITION"), t.otherwise(F.lit("STRING")).alias("TYPE")))
    return prof.select(*keys, F.inline(F.array(*per_col)))


def infer_column_types(records: DataFrame, width: int, fields: str = "FIELDS", with_timestamps: bool = False) -> DataFrame:
    """Per column position: POSITION and TYPE, from records with ``width`` fields.

    A column with no non-null value is STRING.
    """
    order = (("TIMESTAMP",) if with_timestamps else ()) + INFERENCE_ORDER
    rows = records.where(F.size(fields) == F.lit(width))
    return _types_from_profile(rows.agg(*_profile_aggs(fields, width, order)), width, order, [])


def infer_types_per_group(records: DataFrame, group: str, width: str, max_width: int, fields: str = "FIELDS") -> DataFrame:
    """Per group and position up to ``max_width``: the TYPE from records with ``width`` fields.

    ``width`` names a column holding the expected field count of each record.
    """
    rows = records.where(F.size(fields) == F.col(width))
    prof = rows.groupBy(group).agg(*_profile_aggs(fields, max_width, INFERENCE_ORDER))
    return _types_from_profile(prof, max_width, INFERENCE_ORDER, [group])


def value_fits(v: Column, kind: str) -> Column:
    """True when a non-null value converts to ``kind`` at load."""
    if kind == "NUMBER":
        return is_numeral(v)
    if kind == "FLOAT":
        return v.rlike(NUMERAL_PATTERN) & v.try_cast("double").isNotNull()
    if kind == "BOOLEAN":
        return v.rlike(BOOLEAN_PATTERN)
    if kind == "TIMESTAMP":
        return v.try_cast("timestamp_ntz").isNotNull()
    return F.lit(True)


def convert(v: Column, kind: str) -> Column:
    """The value converted to the Spark type of ``kind``.

    NUMBER rounds to the nearest integer, halves away from zero.
    """
    if kind == "NUMBER":
        return F.when(v.rlike(ZERO_PATTERN), F.lit(0).cast("decimal(38,0)")).otherwise(v.try_cast("decimal(38,0)"))
    if kind == "FLOAT":
        return v.try_cast("double")
    if kind == "BOOLEAN":
        return F.lower(v) == F.lit("true")
    if kind == "TIMESTAMP":
        return v.try_cast("timestamp_ntz")
    return v


def classify_records(records: DataFrame, schema: Sequence[tuple[str, str]], fields: str = "FIELDS") -> DataFrame:
    """Add REASON and COLUMN_NAME to records: why a record cannot load, or null.

    REASON is 'field_count' when the record has other than len(schema)
    fields, else 'type' with COLUMN_NAME the first column whose value does
    not convert. One projection, no shuffle.
    """
    n = len(schema)
    size_ok = F.size(fields) == F.lit(n)
    reason = F.when(~size_ok, F.lit("field_count"))
    column = F.when(~size_ok, F.lit(None).cast("string"))
    for i, (name, kind) in enumerate(schema, start=1):
        if kind == "STRING":
            continue
        v = F.try_element_at(F.col(fields), F.lit(i))
        bad = v.isNotNull() & ~value_fits(v, kind)
        reason = reason.when(bad, F.lit("type"))
        column = column.when(bad, F.lit(name))
    return records.withColumn("REASON", reason).withColumn("COLUMN_NAME", column)


def typed_columns(schema: Sequence[tuple[str, str]], fields: str = "FIELDS") -> list[Column]:
    """The record's values bound by position and converted to the schema's types."""
    return [
        convert(F.try_element_at(F.col(fields), F.lit(i)), kind).cast(SPARK_TYPES[kind]).alias(name)
        for i, (name, kind) in enumerate(schema, start=1)
    ]
