"""A plain Python model of the CSV rules, used to check the Spark parser.

It walks the text one character at a time, which is slow but obviously
follows the rules; the library cuts the same records with regular
expressions on the JVM.
"""

from __future__ import annotations

import re
from collections import Counter

DELIMITERS = (",", "\t", ";", "|", ":")


def clean(content: bytes) -> tuple[str, int, int]:
    stripped = content.replace(b"\x00", b"")
    text = stripped.decode("utf-8", errors="replace")
    inserted = text.count("�") - stripped.count("�".encode())
    return text, len(content) - len(stripped), inserted


def detect(text: str) -> str:
    t = re.sub(r'"[^"]*"', "", text)
    best = None
    for i, d in enumerate(DELIMITERS):
        counts = Counter(line.count(d) for line in t.split("\n"))
        counts.pop(0, None)
        if not counts:
            continue
        cnt, support = max(counts.items(), key=lambda kv: (kv[1], kv[0]))
        key = (support, cnt, -i)
        if best is None or key > best[0]:
            best = (key, d)
    return best[1] if best else ","


def _line_end(text: str, i: int) -> bool:
    return text[i] == "\n" or (text[i] == "\r" and i + 1 < len(text) and text[i + 1] == "\n")


def parse(text: str, d: str) -> list[list[tuple[str, str]]]:
    """Records as lists of (raw token, value)."""
    records, fields, i, n = [], [], 0, len(text)
    if n == 0:
        return []
    while True:
        start = i
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while i < n:
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            while i < n and text[i] != d and not _line_end(text, i):
                buf.append(text[i])
                i += 1
            value = "".join(buf)
        else:
            while i < n and text[i] != d and not _line_end(text, i):
                i += 1
            value = text[start:i]
        fields.append((text[start:i], value))
        if i >= n:
            records.append(fields)
            break
        if text[i] == d:
            i += 1
            continue
        i += 2 if text[i] == "\r" else 1
        records.append(fields)
        fields = []
        if i >= n:
            break
    return records


def trimmed(token: str) -> str:
    lead = token.lstrip(" ")
    if lead.startswith('"'):
        # Content between the quotes stays; spaces after the closing quote go.
        body, j = [], 1
        while j < len(lead):
            if lead[j] == '"':
                if j + 1 < len(lead) and lead[j + 1] == '"':
                    body.append('"')
                    j += 2
                    continue
                j += 1
                break
            body.append(lead[j])
            j += 1
        return "".join(body) + lead[j:].strip(" ")
    return token.strip(" ")


def load_value(token: str):
    v = trimmed(token).replace("\n", " ")
    return None if v in ("NULL", "") else v


def prepared_line(values: list[str], d: str) -> str:
    out = []
    for v in values:
        v = v.replace("\n", " ")
        if d in v or '"' in v or "\r" in v:
            v = '"' + v.replace('"', '""') + '"'
        out.append(v)
    return d.join(out)


def landed_records(files):
    """Per CSV file path: (delimiter, header values, [(raw token, value) per field] per record)."""
    out = {}
    for path, content in files:
        if not path.lower().endswith(".csv"):
            continue
        text, _, _ = clean(content)
        d = detect(text)
        recs = parse(text, d)
        out[path] = (d, recs)
    return out
