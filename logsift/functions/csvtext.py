"""Column expressions that clean bytes and tokenise CSV text on the JVM.

The CSV grammar (one record per match, fields in order):

* outside quotes a record ends at LF; a CR just before that LF belongs to the
  line end, any other CR is data;
* a field starting with '"' is quoted: it runs to the next lone '"', '""'
  stands for one quote, and delimiters, CR and LF inside are data;
  characters after the closing quote, up to the next delimiter or line end,
  are appended; a quote that never closes runs to the end of the text;
* a '"' anywhere else is data;
* a last line without LF is still a record.

The grammar is regular, so records and fields are cut with Java regular
expressions (``regexp_extract_all``). All loops use possessive quantifiers
over single character classes, so matching never backtracks and never
recurses per character, even for fields of many kilobytes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate field delimiters, in order of preference on ties: comma, tab,
# semicolon, pipe, colon.
DELIMITERS = (",", "\t", ";", "|", ":")

REPLACEMENT_CHAR = "�"


def _record_pattern(d: str) -> str:
    e = re.escape(d)
    # An unquoted field may start with anything but a quote, delimiter or line
    # end; a CR counts as data unless it starts a CRLF.
    rest = rf"[^{e}\r\n]*+(?:\r(?!\n)[^{e}\r\n]*+)*+"
    unquoted = rf"(?:(?:[^\"{e}\r\n]|\r(?!\n)){rest})?"
    quoted = rf"\"[^\"]*+(?:\"\"[^\"]*+)*+(?:\"{rest})?"
    field = rf"(?:{quoted}|{unquoted})"
    return rf"(?=[\s\S])({field}(?:{e}{field})*+)(?:\r?\n|\z)", rf"{e}({field})"


_PATTERNS = {d: _record_pattern(d) for d in DELIMITERS}

# A quoted token: content with doubled quotes, optional closing quote, rest.
_QUOTED_TOKEN = r"(?s)^\"([^\"]*+(?:\"\"[^\"]*+)*+)\"?(.*)\z"


def strip_nul(content: Column) -> Column:
    """Content with every 0x00 byte removed, as an unvalidated string of bytes.

    Removal works on bytes, before any decoding, so a NUL inside a
    multi-byte character or before a quote leaves that character intact.
    """
    return F.replace(content.cast("string"), F.lit("\u0000"), F.lit(""))


def repair_utf8(raw_text: Column) -> Column:
    """Decode as UTF-8, replacing each maximal ill-formed subsequence by U+FFFD."""
    return F.make_valid_utf8(raw_text)


def count_char_bytes(text: Column, char: str) -> Column:
    """How many times ``char`` occurs in ``text``, counted on bytes."""
    width = len(char.encode("utf-8"))
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char), F.lit("")))) / width).cast("bigint")


def _pattern_for(delimiter: Column, which: int) -> Column:
    """The record (0) or token (1) pattern for each row's delimiter, as a column.

    The regular-expression functions compile a non-literal pattern once and
    reuse it while it stays the same, and the rows of one file share their
    delimiter, so this costs one compilation per file at most.
    """
    expr = None
    for d in DELIMITERS:
        p = F.lit(_PATTERNS[d][which])
        expr = F.when(delimiter == F.lit(d), p) if expr is None else expr.when(delimiter == F.lit(d), p)
    return expr


def split_records(text: Column, delimiter: Column) -> Column:
    """The records of a text, as an array of record bodies without line ends."""
    return F.regexp_extract_all(text, _pattern_for(delimiter, 0), 1)


def split_tokens(body: Column, delimiter: Column) -> Column:
    """The raw field tokens of one record body, quotes still in place."""
    return F.regexp_extract_all(F.concat(delimiter, body), _pattern_for(delimiter, 1), 1)


def _line_count_mode(lines: Column, d: str) -> Column:
    """(support, count): the most common non-zero count of ``d`` per line, ties to the larger."""
    counts = F.array_sort(
        F.filter(
            F.transform(lines, lambda ln: F.length(ln) - F.length(F.replace(ln, F.lit(d), F.lit("")))),
            lambda c: c > 0,
        )
    )
    start = F.struct(F.lit(-1).alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("cnt"), F.lit(0).alias("support"))

    def step(acc, x):
        run = F.when(x == acc["prev"], acc["run"] + 1).otherwise(F.lit(1))
        better = run >= acc["support"]
        return F.struct(
            x.alias("prev"),
            run.alias("run"),
            F.when(better, x).otherwise(acc["cnt"]).alias("cnt"),
            F.when(better, run).otherwise(acc["support"]).alias("support"),
        )

    return F.aggregate(counts, start, step)


def detect_delimiter(text: Column) -> Column:
    """The field delimiter of a CSV text among comma, tab, semicolon, pipe and colon.

    Quoted spans are removed and the text is cut into lines. For each
    candidate the most common non-zero count per line wins, its support being
    the number of lines with that count; the delimiter is the candidate with
    the largest support, ties going to the larger count, then to the earlier
    candidate. Without any candidate it is a comma. Computed within the
    file's own row: a sort and one fold per candidate, no shuffle.
    """
    lines = F.split(strip_quoted_spans(text), "\n")
    scored = []
    for i, d in enumerate(DELIMITERS):
        m = _line_count_mode(lines, d)
        scored.append(F.struct(m["support"].alias("support"), m["cnt"].alias("cnt"), F.lit(-i).alias("neg")))
    best = F.greatest(*scored)
    names = F.array(*[F.lit(d) for d in DELIMITERS])
    return F.when(best["support"] > 0, F.element_at(names, F.lit(1) - best["neg"])).otherwise(F.lit(","))


def _quoted_parts(token: Column):
    content = F.replace(F.regexp_extract(token, _QUOTED_TOKEN, 1), F.lit('""'), F.lit('"'))
    after = F.regexp_extract(token, _QUOTED_TOKEN, 2)
    return content, after


def token_value(token: Column) -> Column:
    """The value of a raw token: quotes removed and undoubled, the rest appended."""
    content, after = _quoted_parts(token)
    return F.when(token.startswith(F.lit('"')), F.concat(content, after)).otherwise(token)


def trimmed_value(token: Column) -> Column:
    """The value of a raw token with surrounding spaces removed.

    An unquoted token loses leading and trailing spaces; when its first
    non-space character is a quote, spaces outside the quotes go and the
    content between them stays as it is.
    """
    lead = F.ltrim(token, F.lit(" "))
    content, after = _quoted_parts(lead)
    return F.when(lead.startswith(F.lit('"')), F.concat(content, F.trim(after, F.lit(" ")))).otherwise(
        F.trim(token, F.lit(" "))
    )


def flatten_newlines(value: Column) -> Column:
    """Each LF replaced by one space; CR stays."""
    return F.replace(value, F.lit("\n"), F.lit(" "))


def null_token(value: Column, tokens=("NULL", "")) -> Column:
    """Null when the value is exactly one of ``tokens``, else the value."""
    return F.when(~value.isin(*tokens), value)


def quote_field(value: Column, delimiter: Column) -> Column:
    """A field as written: quoted with '"' only when it holds the delimiter, '"' or CR."""
    needs = value.contains(delimiter) | value.contains('"') | value.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)


def join_record(values: Column, delimiter: Column) -> Column:
    """A record's values written as one line (no line end), with the row's delimiter."""
    return F.call_function("array_join", F.transform(values, lambda v: quote_field(v, delimiter)), delimiter)


def strip_quoted_spans(text: Column) -> Column:
    """The text with every double-quoted span removed (for delimiter counting)."""
    return F.regexp_replace(text, F.lit('"[^"]*+"'), F.lit(""))
