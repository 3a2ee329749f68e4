"""Small hand-built inputs with known answers: the report, the number test and dirty CSV."""

import os

import pandas as pd
import pytest
from logsift.functions.search import classify_query
from logsift.operators.translate import PhraseBookBackend
from logsift.plans import ingest
from logsift.plans.report import search_report
from logsift.session import run_folder
from logsift.sources.landing import _read_bytes, files_in_folder, read_landing_folder

RECORDS = [
    ("2024-01-01", "UK", "mobile-ios", "HOME", "en_GB", "red widget", 5, 1),
    ("2024-01-01", "United Kingdom", "mobile-ios-17", "HOME", " EN_us", "red widget", 2, 4),
    ("2024-01-01", "Spain", "desktop", "TOYS", "es_ES", "007", 3, 3),
    ("2024-01-01", "Spain", "desktop", "TOYS", "es_ES", "7", 1, 1),
    ("2024-01-01", "Spain", "tablet-android", "HOME", "ca_ES", "red widget", 1, None),
    ("2024-01-01", "France", "mobile-android", "KIDS", "fr_FR", None, 2, 2),
    ("2024-01-01", "Namibia", None, "TOYS", "en-NA", "1234/567", 9, 8),
    ("2024-01-01", "spain", "desktop", "TOYS", "es_ES", "hot gear", 1, 1),
    ("2024-01-01", None, "desktop", "TOYS", "es_ES", "hot gear", 1, 1),
]
COUNTRIES = [("Spain", "ES"), ("France", "FR"), ("France", "FR"), ("UK", "GB"), ("United Kingdom", "GB"), ("Namibia", "NA")]
PHRASES = [("en", "red widget", "artilugio rojo"), ("en", "blue bolt", "perno azul"), ("en", "small ring", "anillo pequeño"),
           ("fr", "red widget", "chisme rojo"), ("ca", "red widget", "unused")]
EXPECTED = {
    ("2024-01-01", "GB", "United Kingdom", "mobile", "ios", "HOME", "en", "TEXT", "red widget", "artilugio rojo", 5, 4),
    ("2024-01-01", "ES", "Spain", "desktop", "", "TOYS", "es", "REFERENCE", "007", "007", 3, 3),
    ("2024-01-01", "ES", "Spain", "desktop", "", "TOYS", "es", "REFERENCE", "7", "7", 1, 1),
    ("2024-01-01", "ES", "Spain", "tablet", "android", "HOME", "ca", "TEXT", "red widget", "red widget", 1, None),
    ("2024-01-01", "FR", "France", "mobile", "android", "KIDS", "fr", "TEXT", None, None, 2, 2),
    ("2024-01-01", "NA", "Namibia", None, None, "TOYS", "en-na", "TEXT", "1234/567", "1234/567", 9, 8),
}


def test_golden_report(spark):
    records = spark.createDataFrame(RECORDS, "LOCAL_DATE string, COUNTRY string, DEVICE string, SECTION string, "
                                             "LANGUAGE string, SEARCH_QUERY string, SEARCHS bigint, SESSIONS bigint")
    countries = spark.createDataFrame(COUNTRIES, "COUNTRY string, COUNTRY_ISO string")
    phrases = spark.createDataFrame(PHRASES, "source_lang string, text string, translated string")
    got = {tuple(r) for r in search_report(records, countries, PhraseBookBackend(phrases)).collect()}
    assert got == EXPECTED


REFERENCE = ["123", " 123 ", "007", "-5", "+5", "1.5", ".5", "5.", "1e5", "1E-2", "9" * 38]
TEXT = [None, "", "-", ".", "1e", "1e40", "1,000", "1_000", "0x1F", "NaN", "Infinity", "12f", "1234/567", "12 34",
        "12\n", "１２", "9" * 39, "1\t"]


def test_number_rule(spark):
    df = spark.createDataFrame([(v,) for v in REFERENCE + TEXT], "q string")
    got = {r.q: r.t for r in df.select("q", classify_query("q").alias("t")).collect()}
    assert {v: got[v] for v in REFERENCE} == {v: "REFERENCE" for v in REFERENCE}
    assert {v: got[v] for v in TEXT} == {v: "TEXT" for v in TEXT}


def _files(spark, named):
    # Made-up landed files with deliberately damaged bytes, for the cleaning rules.
    rows = [(p, bytearray(b)) for p, b in named.items()]
    return spark.createDataFrame(rows, "file_path string, content binary")


DIRTY = {
    b"1,x\x00y": "xy",
    b'2,\x00"p,q"': "p,q",
    b"3,\xc3\x00\xa9": "é",
    b"4,z\xff": "z�",
    b'5,"l1\nl2"': "l1 l2",
    b'6,"c1\r\nc2"': "c1\r c2",
    b'7,"x ""y"", z"': 'x "y", z',
    b'8,"back\\"': "back\\",
    b'9,24" monitor': '24" monitor',
}


LOAD_CASES = [
    ("1,ok,2", ("1", "ok", 2)),
    ("x,bad,2", "type"),
    ("3,short", "field_count"),
    ("4,long,1,9", "field_count"),
    ("5,NULL,NULL", ("5", None, None)),
    ("6,,", ("6", None, None)),
    ('7,"",1', ("7", None, 1)),
    ('8, " pad " , 3', ("8", " pad ", 3)),
    ("9,NA,1", ("9", "NA", 1)),
    ("10,frac,1.5", ("10", "frac", 2)),
]


def test_load_rules(spark):
    content = ("a,b,c\n" + "\n".join(line for line, _ in LOAD_CASES) + "\n").encode()
    files = _files(spark, {"landing/l/load.csv": content})
    schema = [("a", "NUMBER"), ("b", "STRING"), ("c", "NUMBER")]
    rows, rejects = ingest.split_loaded(ingest.classified_records(files, schema), schema)
    loaded = {r.RECORD_NO: (str(r.a), r.b, None if r.c is None else int(r.c)) for r in rows.collect()}
    rejected = {r.RECORD_NO: r.REASON for r in rejects.collect()}
    for no, (_, want) in enumerate(LOAD_CASES, start=1):
        if isinstance(want, str):
            assert rejected[no] == want
        else:
            assert loaded[no] == want


def test_directory_scan_rules(spark):
    folder = run_folder(spark, "fixture-folder").removeprefix("file:")
    os.makedirs(os.path.join(folder, "in", "sub"))
    for name in ("x.csv", "y.CSV", "z.txt", "_h.csv", "sub/k.csv"):
        with open(os.path.join(folder, "in", name), "w") as f:
            f.write("a\n1\n")
    landed = read_landing_folder(spark, folder)
    names = sorted(r.file_path for r in files_in_folder(landed, "in").collect())
    assert names == ["in/_h.csv", "in/x.csv", "in/y.CSV"]
    with pytest.raises(FileNotFoundError):
        files_in_folder(landed, "missing")


def test_a_task_holds_one_of_its_files_at_a_time(spark):
    folder = run_folder(spark, "many-files").removeprefix("file:")
    os.makedirs(folder)
    names = [f"{k}.csv" for k in range(3)]
    for name in names:
        with open(os.path.join(folder, name), "w") as f:
            f.write(name)
    listed = pd.DataFrame({"path": [os.path.join(folder, n) for n in names], "rel": names, "modified_at": pd.Timestamp(0)})
    read = list(_read_bytes(iter([listed])))
    assert [(list(b["file_path"]), list(b["content"])) for b in read] == [([n], [n.encode()]) for n in names]
