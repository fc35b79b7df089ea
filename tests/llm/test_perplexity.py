"""The perplexity model against plain Kneser-Ney smoothing, and on odd rows."""

import hashlib
import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from shipshape.llm import perplexity
from shipshape.llm.perplexity import CODE_POINTS, ORDER

TRUSTED = [
    "the cat sat on the mat", "the dog sat on the log", "a cat and a dog", "der Hund saß auf der Matte",
    "the cat sat on the mat and the dog sat on the log " * 3, "",
]
OTHERS = ["the cat sat on the log", "a", "漢字 and cats", "xq#zz%", "the the the the", "", "the cat sat on the log"]


def ngrams(text):
    padded = "\n" * (ORDER - 1) + text
    return [padded[i : i + ORDER] for i in range(len(text))]


def plain_model(texts):
    """log-probability of an n-gram's last character after the others, by the textbook formulas."""
    counts = {ORDER: Counter(g for text in texts for g in ngrams(text))}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(g[1:] for g in counts[order + 1])
    discounts, totals, given = {}, defaultdict(int), defaultdict(float)
    for order, grams in counts.items():
        n = [sum(c == i for c in grams.values()) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
        discounts[order] = (
            [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)] if all(n[:3]) else [0.5, 0.75, 0.9]
        )
        for gram, count in grams.items():
            totals[order, gram[:-1]] += count
            given[order, gram[:-1]] += discounts[order][min(count, 3) - 1]

    def probability(gram):
        if not gram:
            return 1 / CODE_POINTS
        order, context, lower = len(gram), gram[:-1], probability(gram[1:])
        if (order, context) not in totals:
            return lower
        count = counts[order][gram]
        own = count - discounts[order][min(count, 3) - 1] if count else 0
        return (own + given[order, context] * lower) / totals[order, context]

    return probability


def checkpointed_files(spark):
    return set(Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*/part-*"))


@pytest.mark.parametrize("frequent_share", [0.0, 0.01, 1.0])
def test_texts_score_as_by_plain_smoothing(spark, frequent_share):
    """Wherever n-grams are looked up: all, some or none of them where the text is read."""
    model = perplexity.fit_perplexity(spark.createDataFrame([(t,) for t in TRUSTED], "text string"))
    texts = spark.createDataFrame([(t,) for t in OTHERS + TRUSTED], "text string")
    found = {bytes(r.digest): r.nats for r in perplexity.surprise(texts, model, frequent_share=frequent_share).collect()}
    probability = plain_model(TRUSTED)
    assert len(found) == len(set(OTHERS + TRUSTED))
    for text in OTHERS + TRUSTED:
        expected = -sum(math.log(probability(g)) for g in ngrams(text))
        assert found[hashlib.md5(text.encode()).digest()] == pytest.approx(expected, rel=1e-5, abs=1e-5)


def test_odd_rows_have_a_verdict_each(spark):
    """Missing, empty, repeated and very long texts, columns with clashing names, and no rows at all."""
    long = "the cat sat on the mat " * 130_000
    rows = [(i, f"the cat number {i} sat on the mat", "en", "x") for i in range(60)]
    rows += [(60, None, None, None), (61, "", "en", "x"), (62, long, "en", "x"), (62, long, "en", "x"), (None, "the cat number 7 sat on the mat", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string")
    model = perplexity.fit_quality(docs, docs.where("doc_id < 60"))
    judged = perplexity.judge_quality(docs, model)
    assert judged.columns == docs.columns
    found = [(r.doc_id, r.quality) for r in judged.collect()]
    assert len(found) == len(rows)
    assert all(q.kept for i, q in found if i is None or i < 60)
    assert all(q.perplexity is None and not q.kept for i, q in found if i in (60, 61))
    first, second = (q for i, q in found if i == 62)
    assert first == second and 1 < first.perplexity < 10
    assert perplexity.judge_quality(docs.limit(0), model).count() == 0


def test_language_with_few_trusted_texts_gets_mixed_limits(spark):
    rows = [(i, f"the cat number {i} sat on the mat", "en") for i in range(200)] + [(200, "le chat est sur la table", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = perplexity.fit_quality(docs, docs)
    limits = {r.lang: r for r in model.limits.collect()}
    alone = perplexity.surprise(docs.where("lang = 'fr'"), perplexity.fit_perplexity(docs.where("lang = 'en'"))).first()
    assert model.usual < limits["fr"].usual < alone.nats / len(rows[-1][1])
    assert limits["en"].usual == pytest.approx(model.usual, rel=0.05)


@pytest.mark.parametrize("ngrams_each, most_files", [(100_000, 3), (20, 12)])
def test_tables_have_no_more_files_than_their_rows_need(spark, monkeypatch, ngrams_each, most_files):
    """However many partitions a shuffle has; the probabilities stay those of plain smoothing."""
    monkeypatch.setattr(perplexity, "NGRAMS_EACH", ngrams_each)
    trusted = spark.createDataFrame([(t,) for t in TRUSTED], "text string")
    grams = sorted({g for text in OTHERS + TRUSTED for g in ngrams(text)})
    wanted = spark.createDataFrame([(g,) for g in grams], "ngram string").coalesce(1)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        model = perplexity.fit_perplexity(trusted)
        earlier = checkpointed_files(spark)
        found = perplexity.probabilities(wanted, model)
        written = checkpointed_files(spark) - earlier
        probability = plain_model(TRUSTED)
        assert {r.ngram: r.probability for r in found.collect()} == pytest.approx({g: probability(g) for g in grams})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tables = Counter(path.parent for path in written)
    assert tables and max(tables.values()) <= most_files
