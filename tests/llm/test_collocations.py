import random
import re
from collections import Counter, defaultdict

import numpy as np

from shipshape.llm import collocations


def plain_collocations(rows, max_words, min_count, limit):
    """The same report from counts in dictionaries."""
    times, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, max_words + 1):
                times[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    report = []
    for lang, f in times.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in candidates.items():
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            inside = any(
                100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in candidates.items() if len(q) > len(p)
            )
            if not inside:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:limit], 1):
            report.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(report)


def made_up_rows(rng, count):
    words = ["New", "new", "york", "a", "B", "ß", "é x", "x\x00", "le", "\U0001f600"]
    marks = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\r", "! "]
    return [
        ("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", "de", None]))
        for _ in range(count)
    ]


def found(df, max_words, min_count, limit):
    scored = collocations.collocations(df, "text", "lang", max_words, min_count)
    return sorted(map(tuple, collocations.best_phrases(scored, limit).collect()))


def test_equal_to_counts_in_dictionaries(spark, monkeypatch):
    rows = made_up_rows(random.Random(1), 300) + [(None, "en"), ("", "en"), ("one " * 5000, "fr"), ("a b", "xx")]
    rows += rows[:40]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, times int, phrase string")
    expected = plain_collocations(rows, 3, 10, 2000)
    assert len(expected) > 100
    assert found(df, 3, 10, 2000) == expected
    assert found(df.repartition(7), 3, 10, 5) == plain_collocations(rows, 3, 10, 5)
    assert found(df, 4, 6, 2000) == plain_collocations(rows, 4, 6, 2000)


def test_suffixes_cut_anywhere_count_the_same(monkeypatch):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 7)
    import pyarrow as pa

    texts = ["a b c a b c, a b", "", "b c a b"] * 5
    total = Counter()
    for words, heads, weights in collocations._heads(pa.array(texts, pa.string()), 3):
        names = [*words.to_pylist(), None]
        for head, weight in zip(heads.tolist(), weights.tolist()):
            total[tuple(names[i] for i in head)] += weight
    assert total[b"a", None, None] == 20 and total[b"a", b"b", None] == 10 and total[b"c", b"a", b"b"] == 10


def test_quicksort_gives_every_frequent_beginning():
    rng = np.random.default_rng(3)
    for size in (0, 1, 5, 3000):
        heads = rng.integers(0, 7, (size, 3)).astype(np.int32)
        weights = rng.integers(1, 4, size)
        expected = Counter()
        for head, weight in zip(heads.tolist(), weights.tolist()):
            for depth in (1, 2, 3):
                expected[tuple(head[:depth])] += weight
        rows, depths, totals = collocations.frequent_beginnings(heads, weights, 12)
        got = {tuple(heads[r, :d].tolist()): t for r, d, t in zip(rows, depths, totals)}
        assert got == {k: v for k, v in expected.items() if v >= 12} and len(got) == len(rows)


def test_exact_beyond_64_bits(spark):
    # 400,000 rows of one phrase: a million times a squared stays exact in wide numbers.
    df = spark.range(400_000).selectExpr("'up to ' || if(id % 3 = 0, 'now', 'then') text", "'en' lang")
    got = {r[2]: r for r in found(df, 3, 10, 2000)}
    assert got["up to then"][3:] == (266666, 400000, 266666, 1200000, 666665)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "text string, lang string"), 3, 10, 10) == []
