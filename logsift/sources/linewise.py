"""Line-parallel CSV parsing for large files on disk.

The whole-file parser (``logsift.sources.csv``) cuts a file's records in the
task that holds the file. This module parses one large file across many
tasks instead, with the same rules and the same results:

1. Each file is split into byte ranges whose lines (cut at LF only) are read
   in parallel; each line is cleaned (NUL bytes removed, UTF-8
   repaired) on its own, which gives the same text as cleaning the whole
   file, since LF is never part of a multi-byte character.
2. Whether a line starts inside a quoted field depends on all lines before
   it. Each line's effect on that state is one of four functions of a
   two-valued state (keep, flip, set open, set closed), found with two
   regular expressions per line. The states follow from prefix sums and a
   prefix maximum in file order, computed in two levels: per block with a
   window, and across blocks from one summary row per block.
3. A record starts at each line that begins outside quotes. Lines of
   records spanning several lines are regrouped by record number (a small
   shuffle of those lines only); all other lines are records as they are.

Delimiter detection works the same way: the double-quoted spans it ignores
are found from the parity of quote characters before each line.

Large files may also arrive as table rows, each holding a block of a file's
bytes (``block_records``). Blocks may end anywhere; only the pieces of lines at
their edges are shuffled, to be put together again.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.csvtext import DELIMITERS, repair_utf8, strip_nul
from logsift.operators.joins import BROADCAST_ROW_LIMIT, join_lookup
from logsift.session import ship_package
from logsift.sources.landing import CSV_NAME, list_files, open_uri

KEYS = ("SOURCE_FILE", "BLOCK")


# Lines handed to Spark at once.
LINES_PER_BATCH = 50_000


def _lines_from(file, start: int, end: int) -> Iterator[bytes]:
    """The lines of an open file that begin at byte ``start`` or later and before ``end``."""
    at = max(0, start - 1)
    file.seek(at)
    if start:
        at += len(file.readline())
    while at < end and (line := file.readline()):
        at += len(line)
        yield line.removesuffix(b"\n")


def _read_ranges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for path, start, end, size in zip(frame["SOURCE_FILE"], frame["BLOCK"], frame["END"], frame["SIZE"]):
            fs, name = open_uri(path)
            with io.BufferedReader(fs.open_input_file(name), 1 << 20) as file:
                lines, first = [], 0
                for line in _lines_from(file, start, end):
                    if len(lines) == LINES_PER_BATCH:
                        yield _place(path, start, first, lines)
                        lines, first = [], first + len(lines)
                    lines.append(line)
                batch = _place(path, start, first, lines)
                if lines and file.tell() == size:
                    file.seek(size - 1)
                    batch.loc[batch.index[-1], ["LAST", "NO_LF"]] = True, file.read(1) != b"\n"
                yield batch


def _place(path: str, start: int, first: int, lines: list[bytes]) -> pd.DataFrame:
    return pd.DataFrame({"SOURCE_FILE": path, "BLOCK": start, "POS": range(first, first + len(lines)), "value": lines, "LAST": False, "NO_LF": False})


def _cleaned(line: Column) -> Column:
    return repair_utf8(strip_nul(line)).alias("LINE")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Cleaned lines of CSV files with their place: SOURCE_FILE, BLOCK, POS, LINE, LAST, NO_LF.

    Takes files whose names end in .csv, in any case, below ``paths``. Names
    starting with '_' count and a byte order mark stays; Spark's own text
    source would hide the first and drop the second. Lines are cut at LF only.
    POS is the line's place within its block, and blocks follow their byte
    offset, so (BLOCK, POS) is file order. LAST marks a file's last line, and
    NO_LF one that no LF ends.
    """
    step = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    files = {f[0]: f[1] for p in ([paths] if isinstance(paths, str) else paths) for f in list_files(spark, p)}
    sizes = spark.createDataFrame(list(files.items()), "SOURCE_FILE string, SIZE long").where(F.col("SOURCE_FILE").rlike(CSV_NAME) & (F.col("SIZE") > 0))
    starts = sizes.select("SOURCE_FILE", "SIZE", F.explode(F.sequence(F.lit(0), F.col("SIZE") - 1, F.lit(step))).alias("BLOCK"))
    ranges = starts.withColumn("END", F.col("BLOCK") + step).repartition(max(spark.sparkContext.defaultParallelism, sum(files.values()) // step + 1))
    ship_package(spark)
    return ranges.mapInPandas(_read_ranges, "SOURCE_FILE string, BLOCK long, POS long, value binary, LAST boolean, NO_LF boolean").select(
        "SOURCE_FILE", "BLOCK", "POS", _cleaned(F.col("value")), "LAST", "NO_LF"
    )


# -- files that arrive as blocks of bytes -------------------------------------------

# Blocks whose lines share one BLOCK number.
BLOCKS_TOGETHER = 1024


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces between line feeds of each block, numbered from 0."""
    for batch in batches:
        for path, block, content in zip(*(batch.column(c).to_pylist() for c in ("file_path", "block_id", "content"))):
            pieces = content.split(b"\n")
            n = len(pieces)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * n), pa.array([block] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array([n] * n, pa.int64()), pa.array(pieces, pa.binary())],
                ["SOURCE_FILE", "block_id", "piece", "pieces", "value"],
            )


def block_lines(blocks: DataFrame, work_dir: str, together: int = BLOCKS_TOGETHER) -> DataFrame:
    """The lines of files that are stored as blocks (file_path, block_id, content), as ``read_lines`` gives them.

    A file is the content of its blocks in ascending block_id. Pieces of lines
    inside a block are whole lines. The first piece of a block goes on with the
    line that the last piece of an earlier block began; those two are joined.
    """
    spark = blocks.sparkSession
    ship_package(spark)
    csv = blocks.where(F.col("file_path").rlike(CSV_NAME) & (F.octet_length("content") > 0))
    csv.mapInArrow(_cut_blocks, "SOURCE_FILE string, block_id long, piece long, pieces long, value binary").write.parquet(f"{work_dir}/pieces")
    pieces = spark.read.parquet(f"{work_dir}/pieces").withColumn("BLOCK", F.floor(F.col("block_id") / together))
    at_edge = (F.col("piece") == 0) | (F.col("piece") == F.col("pieces") - 1)

    # Where the line of each edge piece began: at the latest piece so far that follows a line feed.
    began = F.when(F.col("piece") > 0, F.struct("block_id", "piece"))
    edges = pieces.where(at_edge).withColumn("began", began)
    earlier = Window.partitionBy("SOURCE_FILE").orderBy("BLOCK").rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.groupBy("SOURCE_FILE", "BLOCK").agg(F.max("began").alias("latest")).select("SOURCE_FILE", "BLOCK", F.max("latest").over(earlier).alias("carried"))
    so_far = Window.partitionBy("SOURCE_FILE", "BLOCK").orderBy("block_id", "piece").rowsBetween(Window.unboundedPreceding, 0)
    placed = edges.withColumn("own", F.max("began").over(so_far)).join(carried, ["SOURCE_FILE", "BLOCK"])
    # Casting bytes to a string keeps them as they are.
    part = F.struct("block_id", "piece", F.col("value").cast("string").alias("text"))
    joined = placed.groupBy("SOURCE_FILE", F.coalesce("own", "carried").alias("line")).agg(F.array_sort(F.collect_list(part)).alias("parts"))
    lines = joined.select(
        "SOURCE_FILE",
        F.coalesce("line.block_id", F.col("parts")[0]["block_id"]).alias("block_id"),
        F.coalesce("line.piece", F.lit(0)).alias("piece"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "").cast("binary").alias("value"),
    )
    lines.write.parquet(f"{work_dir}/edges")
    edge_lines = spark.read.parquet(f"{work_dir}/edges")

    # The last line of a file is one at an edge, or the one before it if the file ends with a line feed.
    place = F.struct("block_id", "piece")
    final = edge_lines.groupBy("SOURCE_FILE").agg(F.max(place).alias("end"), F.max_by(F.octet_length("value") == 0, place).alias("ended"))
    every = pieces.where(~at_edge).select("SOURCE_FILE", "block_id", "piece", "value").unionByName(edge_lines)
    before_end = join_lookup(every, final.where("ended"), "SOURCE_FILE").where(place < F.col("end")).groupBy("SOURCE_FILE").agg(F.max(place).alias("last"))
    last = final.where("not ended").select("SOURCE_FILE", F.col("end").alias("last"), F.lit(None).cast(final.schema["end"].dataType).alias("drop"), F.lit(True).alias("open"))
    last = last.unionByName(final.where("ended").join(before_end, "SOURCE_FILE", "left").select("SOURCE_FILE", "last", F.col("end").alias("drop"), F.lit(False).alias("open")))
    last.write.parquet(f"{work_dir}/last")
    flagged = join_lookup(every, spark.read.parquet(f"{work_dir}/last"), "SOURCE_FILE").where(~F.coalesce(place == F.col("drop"), F.lit(False)))
    is_last = F.coalesce(place == F.col("last"), F.lit(False))
    return flagged.select(
        "SOURCE_FILE",
        F.floor(F.col("block_id") / together).alias("BLOCK"),
        (F.pmod("block_id", F.lit(together)) * F.lit(1 << 40) + F.col("piece")).alias("POS"),
        _cleaned(F.col("value")),
        is_last.alias("LAST"),
        (is_last & F.col("open")).alias("NO_LF"),
    )


def _block_window(exclusive: bool = True, keys=KEYS, order: str = "POS"):
    w = Window.partitionBy(*keys).orderBy(order)
    return w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)


def _block_offsets(spark: SparkSession, totals: DataFrame, fold, keys=KEYS) -> list[tuple]:
    """Per block, the state carried in from earlier blocks of the same file.

    ``totals`` has one row per block; ``fold(carry, row) -> carry`` runs in
    file order. One row per block reaches the driver, a number bounded by
    the input size divided by the block size.
    """
    rows = totals.orderBy(*keys).collect()
    out, carry, current = [], None, None
    for r in rows:
        if r[keys[0]] != current:
            current, carry = r[keys[0]], fold(None, None)
        out.append((r[keys[0]], r[keys[1]], *carry))
        carry = fold(carry, r)
    return out


def _with_offsets(rows: DataFrame, offsets: list[tuple], schema: str, keys) -> DataFrame:
    """``rows`` joined to what is carried into each block, which is broadcast unless there are very many blocks."""
    side = rows.sparkSession.createDataFrame(offsets, schema)
    return rows.join(F.broadcast(side) if len(offsets) <= BROADCAST_ROW_LIMIT else side, list(keys))


def file_prefix_sum(lines: DataFrame, value: str, out: str, keys=KEYS, order: str = "POS") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same file.

    ``keys`` are the file and a block column (rows of one block are summed in
    one task, ordered by ``order``); blocks are ordered by their key.
    """
    spark = lines.sparkSession
    totals = lines.groupBy(*keys).agg(F.sum(value).alias("__t"))

    def fold(carry, row):
        if row is None:
            return (0,)
        return (carry[0] + int(row["__t"] or 0),)

    types = dict(lines.dtypes)
    schema = f"{keys[0]} {types[keys[0]]}, {keys[1]} {types[keys[1]]}, __off long"
    local = F.coalesce(F.sum(value).over(_block_window(True, keys, order)), F.lit(0))
    joined = _with_offsets(lines, _block_offsets(spark, totals, fold, keys), schema, keys)
    return joined.withColumn(out, (F.col("__off") + local).cast("bigint")).drop("__off")


# -- delimiter detection ---------------------------------------------------------


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """Per file: its delimiter, by the same rule as the whole-file detection.

    Quoted spans (a quote up to the next quote, across lines) are removed
    using the number of quote characters before each line; then each
    candidate's most common non-zero count per line is found with one
    aggregation (partial aggregation before the shuffle).
    """
    q = F.length("LINE") - F.length(F.replace(F.col("LINE"), F.lit('"'), F.lit("")))
    with_q = file_prefix_sum(lines.withColumn("__q", q), "__q", "__before")
    # One row per file: joining by a shuffle would send all lines of a file to one task.
    totals = lines.groupBy("SOURCE_FILE").agg(F.sum(q).alias("__total"))
    with_q = join_lookup(with_q, totals, "SOURCE_FILE")
    starts_inside = (F.col("__before") % 2) == 1
    # Inside a span at the start: drop through the first quote (or the whole line).
    head_cut = F.when(
        starts_inside,
        F.when(F.instr("LINE", '"') > 0, F.expr("substring(LINE, instr(LINE, '\"') + 1)")).otherwise(F.lit("")),
    ).otherwise(F.col("LINE"))
    inner = F.regexp_replace(head_cut, F.lit('"[^"]*+"'), F.lit(""))
    # A span still open at the end runs on to a later line, unless its quote is
    # the file's last and unmatched one.
    ends_inside = ((F.col("__before") + F.col("__q")) % 2) == 1
    last_unmatched = ends_inside & ((F.col("__before") + F.col("__q")) == F.col("__total"))
    tail_cut = F.when(ends_inside & ~last_unmatched, F.regexp_replace(inner, F.lit('"[^"]*+\\z'), F.lit(""))).otherwise(inner)
    cleaned = with_q.select("SOURCE_FILE", tail_cut.alias("__text"))
    per_line = cleaned.select(
        "SOURCE_FILE",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("cand"),
                        (F.length("__text") - F.length(F.replace(F.col("__text"), F.lit(d), F.lit("")))).alias("cnt"),
                    )
                    for i, d in enumerate(DELIMITERS)
                ]
            )
        ),
    ).where(F.col("cnt") > 0)
    support = per_line.groupBy("SOURCE_FILE", "cand", "cnt").agg(F.count(F.lit(1)).alias("support"))
    best = support.groupBy("SOURCE_FILE").agg(F.max(F.struct("support", "cnt", (-F.col("cand")).alias("neg"))).alias("b"))
    names = F.array(*[F.lit(d) for d in DELIMITERS])
    chosen = best.select("SOURCE_FILE", F.element_at(names, F.lit(1) - F.col("b.neg")).alias("DELIMITER"))
    files = lines.select("SOURCE_FILE").distinct()
    return files.join(chosen, "SOURCE_FILE", "left").select(
        "SOURCE_FILE", F.coalesce("DELIMITER", F.lit(",")).alias("DELIMITER")
    )


# -- quote state per line --------------------------------------------------------


def _open_patterns(d: str) -> tuple[str, str]:
    """Patterns true when a line ends inside an open quoted field, from each start state."""
    e = re.escape(d)
    rest = rf"[^{e}\r\n]*+(?:\r(?!\n)[^{e}\r\n]*+)*+"
    content = r'[^"]*+(?:""[^"]*+)*+'
    closed = rf'(?:"{content}"{rest}|(?:(?:[^"{e}\r\n]|\r(?!\n)){rest})?)'
    tail = rf'"{content}\z'
    from_outside = rf"\A(?:{closed}{e})*+{tail}"
    from_inside = rf'\A(?:{content}\z|{content}"{rest}(?:{e}{closed})*+{e}{tail})'
    return from_outside, from_inside


_OPEN = {d: _open_patterns(d) for d in DELIMITERS}


def _ends_open(line: Column, delimiter: Column, which: int) -> Column:
    expr = None
    for d in DELIMITERS:
        branch = line.rlike(_OPEN[d][which])
        expr = F.when(delimiter == F.lit(d), branch) if expr is None else expr.when(delimiter == F.lit(d), branch)
    return expr


def quote_states(lines: DataFrame) -> DataFrame:
    """Add START_OPEN and END_OPEN: whether each line starts and ends inside quotes.

    ``lines`` needs a DELIMITER column. A line maps the state at its start
    to the state at its end by one of four functions: keep, flip, set open,
    set closed. With W the number of flipping lines before a line and J the
    last setting line before it, the start state is J's value flipped W - W(J)
    times (or W times from the closed file start).
    """
    spark = lines.sparkSession
    o0 = _ends_open(F.col("LINE"), F.col("DELIMITER"), 0)
    o1 = _ends_open(F.col("LINE"), F.col("DELIMITER"), 1)
    df = lines.select("*", o0.alias("__o0"), o1.alias("__o1"))
    df = df.select(
        "*",
        (F.col("__o0") & ~F.col("__o1")).cast("int").alias("__flip"),
        (F.col("__o0") == F.col("__o1")).alias("__set"),
    )
    df = file_prefix_sum(df, "__flip", "__w")
    mark = F.when(F.col("__set"), F.struct(F.col("BLOCK"), F.col("POS"), F.col("__o0").alias("v"), F.col("__w").alias("w")))
    df = df.withColumn("__mark", mark)
    last_in_block = F.max("__mark").over(_block_window())
    totals = df.groupBy(*KEYS).agg(F.max("__mark").alias("__m"))

    def fold(carry, row):
        if row is None:
            return (None, None)
        m = row["__m"]
        return (m["v"], m["w"]) if m is not None else carry

    carried = "SOURCE_FILE string, BLOCK long, __cv boolean, __cw long"
    df = _with_offsets(df, _block_offsets(spark, totals, fold), carried, KEYS).withColumn("__last", last_in_block)
    set_value = F.coalesce(F.col("__last.v"), F.col("__cv"))
    set_w = F.coalesce(F.col("__last.w"), F.col("__cw"))
    flips = F.when(set_value.isNull(), F.col("__w")).otherwise(F.col("__w") - set_w)
    base = F.coalesce(set_value, F.lit(False))
    start_open = base != ((flips % 2) == 1)
    end_open = F.when(start_open, F.col("__o1")).otherwise(F.col("__o0"))
    out = df.withColumn("START_OPEN", start_open).withColumn("END_OPEN", end_open)
    return out.drop("__o0", "__o1", "__flip", "__set", "__w", "__mark", "__last", "__cv", "__cw")


def record_bodies_from_states(states: DataFrame) -> DataFrame:
    """Records from lines with quote states: SOURCE_FILE, DELIMITER, RECORD_NO (header 0), BODY.

    BODY is the record text without its line end, as the whole-file parser
    cuts it. Single-line records need no shuffle; only the lines of
    multi-line records are regrouped, by record number.
    """
    starts = (~F.col("START_OPEN")).cast("int")
    numbered = file_prefix_sum(states.withColumn("__s", starts), "__s", "__before")
    numbered = numbered.withColumn("RECORD_NO", (F.col("__before") + F.col("__s") - 1).cast("bigint"))
    # A CR just before the LF that ends a record belongs to the line end.
    ends_record = ~F.col("END_OPEN") & ~F.col("NO_LF")
    # A quote left open at the end of the file keeps the file's last LF as data.
    open_at_end = F.col("END_OPEN") & F.col("LAST") & ~F.col("NO_LF")
    text = (
        F.when(ends_record, F.regexp_replace("LINE", F.lit("\\r\\z"), F.lit("")))
        .when(open_at_end, F.concat(F.col("LINE"), F.lit("\n")))
        .otherwise(F.col("LINE"))
    )
    numbered = numbered.withColumn("__text", text)
    single = numbered.where(~F.col("START_OPEN") & ~F.col("END_OPEN")).select(
        "SOURCE_FILE", "DELIMITER", "RECORD_NO", F.col("__text").alias("BODY")
    )
    multi = numbered.where(F.col("START_OPEN") | F.col("END_OPEN"))
    joined = multi.groupBy("SOURCE_FILE", "DELIMITER", "RECORD_NO").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("BLOCK", "POS", "__text"))), lambda s: s["__text"]), "\n").alias("BODY")
    )
    return single.unionByName(joined)


def read_records(spark: SparkSession, paths: str | list[str], work_dir: str) -> DataFrame:
    """Records of the CSV files at ``paths``, parsed line-parallel.

    Columns: SOURCE_FILE, DELIMITER, RECORD_NO (header 0), BODY. The cleaned
    lines and their quote states are written under ``work_dir`` once, so the
    passes over them (prefix sums, detection, numbering) do not re-read or
    re-parse the text, and a lost task recomputes the same line positions.
    """
    return line_records(read_lines(spark, paths), work_dir)


def block_records(blocks: DataFrame, work_dir: str, together: int = BLOCKS_TOGETHER) -> DataFrame:
    """``read_records`` for CSV files stored as blocks of bytes (file_path, block_id, content)."""
    return line_records(block_lines(blocks, f"{work_dir}/blocks", together), work_dir)


def line_records(lines: DataFrame, work_dir: str) -> DataFrame:
    """Records from lines as ``read_lines`` gives them."""
    spark = lines.sparkSession
    lines.write.mode("overwrite").parquet(f"{work_dir}/lines")
    lines = spark.read.parquet(f"{work_dir}/lines")
    detect_delimiters(lines).write.mode("overwrite").parquet(f"{work_dir}/delimiters")
    states = quote_states(join_lookup(lines, spark.read.parquet(f"{work_dir}/delimiters"), "SOURCE_FILE"))
    states.write.mode("overwrite").parquet(f"{work_dir}/states")
    return record_bodies_from_states(spark.read.parquet(f"{work_dir}/states"))
