import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from shipshape.llm import jobs, periodic


def plain_runs(words):
    """All runs, by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q), q)
            start = max(end, start) + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up_words(rng):
    """Random words from a small vocabulary, with stretches that repeat."""
    words = []
    for _ in range(rng.randint(1, 6)):
        part = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randint(1, 40))]
        words += part * rng.choice([1, 1, 2, 4, 5, 9])
        words += part[: rng.randrange(len(part) + 1)]
    return words


def test_runs_equal_those_found_by_trying_every_period():
    rng = random.Random(5)
    for _ in range(800):
        words = made_up_words(rng)
        got = [tuple(r) for r in periodic.find_runs(np.array(words)).tolist()]
        assert got == plain_runs(words), words


def test_fibonacci_word_and_long_periods():
    a, b = [0], [0, 1]
    while len(b) < 1500:
        a, b = b, b + a
    assert [tuple(r) for r in periodic.find_runs(np.array(b)).tolist()] == plain_runs(b)
    long = [*range(3000)] * 4
    assert periodic.find_runs(np.array([7, *long, 7])).tolist() == [[1, 12000, 3000]]


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_texts_with_odd_rows(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "one", "ha ha ha ha ha ha", "no no no no no", "ä ß " * 7, "x " * 30000 + "y"]
    texts += [" ".join(f"w{n}" for n in made_up_words(rng)) for _ in range(60)] * 2
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, text string, runs string")
    for r in df.select("*", periodic.periodic_runs(F.col("text")).alias("p")).collect():
        words = [w.decode() for w in (r["text"] or "").encode().split()]
        expected = plain_runs(words) if len(words) < 30000 else [(0, 30000, 1)]
        assert r["p"]["n_words"] == len(words)
        assert [tuple(x) for x in r["p"]["runs"]] == expected
        assert r["p"]["collapsed"] == collapse(words, expected)
        assert r["runs"] == "kept"


def test_report_names_the_most_repeated_run(spark):
    text = "a b a b a b a b c c c c c c d d d d d d"
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in jobs.repeated_runs(rows).collect()}
    assert got[1][1:6] == (3, 8, 6, 1, 6000)
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in plain_runs(text.split()))
    assert got[1]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2]) == (2, 0, None, None, None, None, empty, empty)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id bigint, text string")
    assert jobs.repeated_runs(rows).count() == 0
