"""Translations put together from the known phrases inside a text.

Every piece of a text that could be a phrase is looked up in the phrase book by a join, so
neither has to fit into memory. What is found for a text then decides how it is divided:
the phrases that together cover the most of it are translated, the rest stays.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.joins import join_lookup
from logsift.session import deal, run_folder, ship_package

# Languages that are written without spaces between words.
UNSPACED = ("zh", "ja")


def phrase_places(text: str, unspaced: bool, longest: int) -> list[tuple[int, int, str]]:
    """Start, end and lower-case form of every piece of ``text`` up to ``longest`` characters that splits no word.

    >>> phrase_places("Red hat", False, 3)
    [(0, 3, 'red'), (3, 4, ' '), (4, 7, 'hat')]
    """
    inside = [unicodedata.category(c)[0] in "LMN" for c in text]
    edges = [k for k in range(len(text) + 1) if unspaced or k in (0, len(text)) or not (inside[k - 1] and inside[k])]
    lower, out = [c.lower() for c in text], []
    # A character may have more than one in lower case.
    whole, place = "".join(lower), [0, *accumulate(map(len, lower))]
    for at, start in enumerate(edges):
        for end in edges[at + 1 :]:
            if end - start > longest:
                break
            out.append((start, end, whole[place[start] : place[end]]))
    return out


def best_cover(length: int, phrases: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The phrases (start, end, anything) that don't overlap and cover the most of ``length`` characters.

    Of several such choices the one with the fewest phrases wins, then the one whose
    first different phrase starts earlier or is longer.

    >>> best_cover(4, [(0, 2, "a"), (2, 4, "b"), (1, 4, "c"), (0, 4, "d")])
    [(0, 4, 'd')]
    """
    starting: dict[int, list] = {}
    for phrase in sorted(phrases, key=lambda p: -p[1]):
        starting.setdefault(phrase[0], []).append(phrase)
    best = [(0, 0)] * (length + 1)  # characters covered from here on, and minus the number of phrases
    chosen: list = [None] * (length + 1)
    for at in range(length - 1, -1, -1):
        best[at] = (-1, 0)
        for phrase in starting.get(at, ()):
            covered, count = best[phrase[1]]
            if (value := (covered + phrase[1] - at, count - 1)) > best[at]:
                best[at], chosen[at] = value, phrase
        if best[at + 1] > best[at]:
            best[at], chosen[at] = best[at + 1], None
    out, at = [], 0
    while at < length:
        if chosen[at]:
            out.append(chosen[at])
        at = chosen[at][1] if chosen[at] else at + 1
    return out


# Pieces handed to Spark at once; a batch for each short text would cost more than the search in it.
PIECES_PER_BATCH = 20_000
PIECES_SCHEMA = "uid long, SOURCE_LANG string, start int, end int, phrase string"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def handed_on(rows: list[tuple]) -> pa.RecordBatch:
        uid, lang, start, end, phrase = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(uid), pa.array(lang), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(phrase)], ["uid", "SOURCE_LANG", "start", "end", "phrase"])

    rows: list[tuple] = []
    for batch in batches:
        for uid, lang, text, longest in zip(*(c.to_pylist() for c in batch.columns)):
            for place in phrase_places(text, lang in UNSPACED, longest):
                rows.append((uid, lang, *place))
                if len(rows) == PIECES_PER_BATCH:
                    yield handed_on(rows)
                    rows = []
    if rows:
        yield handed_on(rows)


def _translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        translated, counts = [], []
        for text, found in zip(batch.column("TEXT").to_pylist(), batch.column("found").to_pylist()):
            cover = best_cover(len(text), [(p["start"], p["end"], p["translated"]) for p in found or ()])
            done, parts = 0, []
            for start, end, to in cover:
                parts += text[done:start], to
                done = end
            translated.append("".join(parts) + text[done:])
            counts.append(len(cover))
        yield pa.RecordBatch.from_arrays([batch.column("SOURCE_LANG"), batch.column("TEXT"), pa.array(translated, pa.string()), pa.array(counts, pa.int32())], ["SOURCE_LANG", "TEXT", "TRANSLATED", "PHRASES"])


def translate_by_phrases(pairs: DataFrame, phrase_book: DataFrame) -> DataFrame:
    """Distinct ``pairs`` (SOURCE_LANG, TEXT) with TRANSLATED and the number of PHRASES it was put together from.

    ``phrase_book`` has source_lang, text and translated. Case is ignored; of several
    translations of a phrase the greatest counts. Without a known phrase a text stays as it is.
    """
    spark = pairs.sparkSession
    ship_package(spark)
    path = run_folder(spark, "phrases")
    # Pieces carry their text's number: with the text itself they would grow with the square of its length.
    pairs.select(F.monotonically_increasing_id().alias("uid"), "SOURCE_LANG", "TEXT").write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    known = phrase_book.where("text <> '' and translated is not null").groupBy(F.col("source_lang").alias("SOURCE_LANG"), F.lower("text").alias("phrase")).agg(F.max("translated").alias("translated"))
    longest = known.agg(F.max(F.length("phrase"))).first()[0] or 0
    pieces = deal(pairs).withColumn("longest", F.lit(longest)).mapInArrow(_pieces, PIECES_SCHEMA)
    found = join_lookup(pieces, known, ["SOURCE_LANG", "phrase"]).groupBy("uid").agg(F.collect_list(F.struct("start", "end", "translated")).alias("found"))
    return deal(pairs.join(found, "uid", "left")).mapInArrow(_translate, "SOURCE_LANG string, TEXT string, TRANSLATED string, PHRASES int")
