import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shipshape.llm import language_model, recurrent


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*(w.decode() for w in lower.encode().split()), "\n"]


def made_up_texts(rng, count):
    """Two invented tongues, in which each word tells the next."""
    texts = []
    for _ in range(count):
        tongue, n = rng.choice("ab"), rng.randrange(20)
        words = []
        for _ in range(rng.randint(0, 40)):
            n = (3 * n + rng.choice([1, 1, 1, 2])) % 20
            words.append(f"{tongue}{n}" if rng.random() < 0.95 else f"{tongue}x{rng.randrange(10**6)}")
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def fitted(spark):
    texts = made_up_texts(random.Random(1), 12000)
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    return texts, language_model.fit_language_model(df)


def test_counts_and_base_score(spark, fitted):
    texts, model = fitted
    counts = Counter(t for text in texts for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.words) == (total, distinct)
    odd = [None, "", " \t\n", "A1 a4 é", "never seen", "b1 " * 30000, *texts[:30], *texts[:5]]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(odd)], "id int, text string, likelihood string")
    rows = sorted(language_model.score_texts(df, model).collect())
    assert [r.id for r in rows] == list(range(len(odd)))
    for text, r in zip(odd, rows):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r.likelihood.tokens, r.likelihood.known) == (len(own), sum(counts[t] > 0 for t in own))
        assert math.isclose(r.likelihood.base, base, rel_tol=1e-9)
        assert -math.inf < r.likelihood.score < 0


def test_held_out_texts_are_likelier_than_by_counts(spark, fitted):
    held_out = made_up_texts(random.Random(2), 300)
    rows = language_model.score_texts(spark.createDataFrame([(t,) for t in held_out], "text string"), fitted[1]).collect()
    n = sum(r.likelihood.tokens for r in rows)
    assert sum(r.likelihood.score - r.likelihood.base for r in rows) / n > 0.2


def test_probabilities_of_all_words_add_up_to_one(fitted):
    network, table = fitted[1].network, fitted[1].vocabulary.value
    state = np.random.default_rng(0).normal(size=(1, language_model.STATE)).astype(np.float32)
    outputs = np.arange(table.own + language_model.GROUPS)
    logs = network.output(np.repeat(state, len(outputs), 0), outputs)
    assert math.isclose(np.exp(logs.astype(float)).sum(), 1, abs_tol=1e-4)


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    network = recurrent.Network.new(np.array([9.0, 5, 4, 3, 2, 2, 1, 1]), np.array([3.0, 1]), 3, 4)
    network.weights = {k: (w + rng.normal(0, 0.3, w.shape)).astype(np.float64) for k, w in network.weights.items()}
    inputs, targets = rng.integers(0, 10, (5, 3)), rng.integers(0, 10, 15)
    goes_on = np.ones((5, 3))
    goes_on[2, 1] = 0

    def value():
        out, kept = network.run(inputs, goes_on, np.full((3, 4), 0.2), learn=True)
        return out, kept, network.output(out.reshape(-1, 4), targets).sum()

    out, kept, _ = value()
    _, errors, gradients = network.output(out.reshape(-1, 4), targets, learn=True)
    gradients |= network._back(inputs, goes_on, kept, errors.reshape(out.shape).astype(float))
    rows, values = gradients["inputs"]
    gradients["inputs"] = np.zeros_like(network.weights["inputs"])
    gradients["inputs"][rows] = values
    for name, weight in network.weights.items():
        for place in [tuple(rng.integers(0, s) for s in weight.shape) for _ in range(6)]:
            weight[place] += 1e-2
            up = value()[2]
            weight[place] -= 2e-2
            down = value()[2]
            weight[place] += 1e-2
            assert math.isclose((up - down) / 2e-2, gradients[name][place], rel_tol=2e-2, abs_tol=2e-3), name


def test_state_is_carried_through_whole_texts():
    rng = np.random.default_rng(5)
    network = recurrent.Network.new(np.ones(6), np.ones(1), 2, 4)
    network.weights["classes"] = rng.normal(size=network.weights["classes"].shape).astype(np.float32)
    lengths = np.array([3, 200, 1, 70, 5])
    words = rng.integers(0, 7, lengths.sum())
    words[np.cumsum(lengths) - 1] = 0
    together = recurrent.log_likelihoods(network, words, lengths, 0, width=2)
    for end, n in zip(np.cumsum(lengths), lengths):
        alone = recurrent.log_likelihoods(network, words[end - n : end], np.array([n]), 0)
        assert np.allclose(together[end - n : end], alone, atol=1e-5)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "text string")
    model = language_model.fit_language_model(nothing)
    assert language_model.score_texts(nothing, model).count() == 0
    row = language_model.score_texts(spark.createDataFrame([("a b",)], "text string"), model).first().likelihood
    assert (row.tokens, row.known, row.base) == (3, 0, 0.0) and row.score < 0


def test_texts_are_gathered_uncut():
    from shipshape.llm.words import gathered

    batches = [pa.RecordBatch.from_pydict({"t": ["a" * n for n in sizes]}) for sizes in ([1, 50, 2], [3], [4, 4, 4])]
    got = [[len(t) for t in b.column(0).to_pylist()] for b in gathered(iter(batches), 0, 8)]
    assert sum(got, []) == [1, 50, 2, 3, 4, 4, 4] and len(got) > 2
