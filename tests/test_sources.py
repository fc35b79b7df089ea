"""CSV reading and writing, missing-value tokens and text validation."""

import gzip
import os
import tempfile

from shipshape.sources.csv import (
    MISSING_TOKENS,
    csv_scan,
    csv_sink,
    infer_types,
    null_missing_tokens,
    parse_quality,
    read_csv_text,
    validate_text_table,
)


def _write(folder, name, text, compress=False):
    path = os.path.join(folder, name)
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return path


CSV_TEXT = (
    "id,name,age,flag\n"
    '1,"Peña, Ana ""Anita""",22.5,True\n'
    "2,NA,,False\n"
    "3, padded ,nan,true\n"
)


def test_csv_scan_reads_tokens_quotes_and_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for compress in (False, True):
        path = _write(folder, "t.csv.gz" if compress else "t.csv", CSV_TEXT, compress)
        df = csv_scan(spark, path)
        types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
        assert types == {"id": "bigint", "name": "string", "age": "double", "flag": "boolean"}
        rows = sorted(tuple(r) for r in df.collect())
        assert rows == [
            (1, 'Peña, Ana "Anita"', 22.5, True),
            (2, None, None, False),
            (3, " padded ", None, True),
        ]


def test_csv_round_trip_keeps_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame(
        [(1, 'a, "b"', 1.5), (2, "", None), (3, None, -0.25), (4, " ñ ", 1e7)],
        "id long, s string, x double",
    )
    out = os.path.join(folder, "out")
    csv_sink(df.coalesce(1), out)
    text = read_csv_text(spark, out)
    assert text.columns == ["id", "s", "x"]
    back = {r.id: (r.s, r.x) for r in text.collect()}
    assert back["1"] == ('a, "b"', "1.5")
    assert back["2"][0] in ("", None) and back["3"][0] is None
    assert back["4"][0] == " ñ "
    typed = csv_scan(spark, out, {"id": "bigint", "x": "double"})
    assert {r.id: r.x for r in typed.collect()} == {1: 1.5, 2: None, 3: -0.25, 4: 1e7}


def test_null_missing_tokens_and_inference(spark):
    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [("7",)], "v string")
    cleaned = null_missing_tokens(df)
    assert cleaned.where("v IS NOT NULL").count() == 1
    assert infer_types(cleaned) == {"v": "bigint"}


def test_validation_quarantines_failing_rows(spark):
    # Made-up passenger text rows for the test, with deliberately broken fields.
    rows = [
        ("1", "0", "3", "A, Mr. B", "male", "22", "1", "0", "T1", "7.25", "", "S"),
        (" 2 ", "1", "1", "C, Mrs. D", "female", " NA ", "0", "0", "T2", "71.28", "C85", "C"),
        ("3", "yes", "3", "E, Miss. F", "female", "26", "0", "0", "T3", "7,25", "", "S"),
        ("4", "1", "4", "G, Mr. H", "male", "-3", "0", "0", "T4", "-13", "", "Q"),
        ("nan", "0", "2", "I, Mr. J", "male", "30s", "0", "0", "T5", "10", "", " S"),
        ("6", "0", "2", "K, Mr. L", "male", ".5", "0", "0", "T6", "12.", "", "None"),
    ]
    cols = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    typed, quarantined = validate_text_table(df)
    good = {r.PassengerId: r for r in typed.collect()}
    assert set(good) == {1, 2, 6}
    assert good[2].Age is None and good[2].Fare == 71.28 and good[1].Cabin is None
    assert good[6].Age == 0.5 and good[6].Fare == 12.0 and good[6].Embarked is None
    failed = {r.PassengerId: set(r.failed_columns) for r in quarantined.collect()}
    assert failed == {"3": {"Survived", "Fare"}, "4": {"Pclass"}, "nan": {"PassengerId", "Age"}}
    quality = {r.column_name: r for r in parse_quality(df).collect()}
    assert quality["Age"].n_missing == 1 and quality["Age"].n_invalid == 1
    assert quality["PassengerId"].n_padded == 1 and quality["Embarked"].n_padded == 1
    assert quality["Name"].n_invalid == 0 and quality["Survived"].n_invalid == 1
