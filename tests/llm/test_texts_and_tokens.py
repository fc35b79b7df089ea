"""Operators against plain versions and round trips, on small rows with odd ones among them."""

import base64
import hashlib
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shipshape.llm import byte_bpe, chat, fingerprints, jobs, packing, perplexity, personal_data, repetition, toxicity, warc
from shipshape.session import new_scratch_path

LONG = " ".join(f"word{i % 977}" for i in range(30_000))
ODD = [None, "", " \n\t ", "É漢🙂 don't", "a  b\r\n c", LONG, "same same", "same same", "　x\x1c!", "9" * 20_000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i else None, t, "x", 1.5) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, rules string, score double")


def test_encoding_equals_tiktoken_and_decodes(odd):
    path = byte_bpe.default_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = byte_bpe.from_ranks(path)
    coded = odd.select("text", byte_bpe.encode_with_spans(F.col("text"), tokenizer).alias("e"))
    for r in coded.select("text", "e.*", byte_bpe.decode(F.col("e.ids"), tokenizer).alias("back")).collect():
        text = r.text or ""
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(r.back).decode() == text
        assert all(0 <= a < b <= len(text) for a, b in zip(r.starts, r.ends))


@pytest.mark.parametrize("cut", [True, False])
def test_packing_places_every_token_once(odd, cut):
    tokenizer = byte_bpe.from_file(byte_bpe.default_file("byte_bpe_50k.json"))
    rows = odd if cut else odd.where("text IS NULL OR length(text) < 100")
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=40)
    pieces = packing.pack(rows, tokenizer, prompt=F.lit("Say: "), limits=limits, cut=cut).collect()
    sequences, covered = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
        covered.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.length))
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == [sum(q.length for q in held[:i]) for i in range(len(held))]
        assert sum(p.length for p in held) <= 64 and len(held) <= 3 and sum(p.loss_tokens for p in held) <= 40
    assert len(covered) == rows.count()
    assert all(sum(n for _, n in c) == total for (_, total), c in covered.items())
    assert packing.pack(rows.limit(0), tokenizer).count() == 0


def test_repetition_counts(odd):
    got = {r.doc_id: r.rules for r in repetition.judge_repetition(odd).collect()}
    assert got[None].n_words == 0 and not got[None].kept and got[6].n_words == 2 and got[5].base_failed
    words = "a b c d e x a b c d e f".split()
    counts = repetition.measure(" ".join(words).encode(), repetition.LENGTHS)
    assert counts[0] == 12 and counts[4] == 10 and counts[6] == pytest.approx(10 / 12)


def test_long_repeated_passages_have_stricter_limits(spark):
    """In both texts 15% of the words are repeated, in passages of 5 and of 15 words."""
    texts = []
    for length in (5, 15):
        passages = [[f"p{k:02}{i:02}" for i in range(length)] for k in range(30 // length)]
        other = [f"w{i:04}" for i in range(340)]
        texts.append(" ".join(sum(passages, []) + other + sum(([*p, f"x{k:04}"] for k, p in enumerate(passages)), [])))
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.rules for r in repetition.judge_repetition(docs).collect()}
    assert got[0].kept and not got[1].kept and not got[1].base_failed


def test_fingerprints_merge_and_compare(spark, odd):
    a, b = (" ".join(f"{x}{i}" for i in range(3000)) for x in "ab")
    frame = spark.createDataFrame([(1, a), (1, b), (2, None)], "k long, text string")
    parts = frame.withColumn("f", fingerprints.fingerprint(F.col("text")))
    merged = {r.k: r.f for r in fingerprints.merge_fingerprints(parts, ["k"], "f").collect()}
    each = [r.f for r in parts.collect()]
    assert merged == {1: sorted({*each[0], *each[1]})[: fingerprints.SIZE], 2: []}
    like = parts.select(fingerprints.resemblance(F.col("f"), F.col("f")).alias("x"), fingerprints.shingle_count(F.col("f")).alias("n"))
    rows = like.collect()
    assert all(r.x == 1 for r in rows) and abs(rows[0].n / 2996 - 1) < 0.5 and rows[2].n == 0
    assert odd.select(fingerprints.fingerprint(F.col("text"))).count() == len(ODD)


def test_perplexity_sums_to_one_and_keeps_trusted_text(spark):
    good = [(i, f"the cat number {i} sat on the mat and looked at the dog", "en") for i in range(80)]
    bad = [(100, "XQ## ZZ%% QJ## !!", "en"), (101, "", "en"), (102, None, None)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    model = perplexity.fit_quality(docs, docs.where("doc_id < 80"))
    # After each context: every character of the trusted texts, and one that stands for all others.
    seen = sorted({c for _, text, _ in good for c in text})
    contexts = ["the ", "he c", "\n\n\n\n", "zzzz", "漢字漢字"]
    ngrams = spark.createDataFrame([(a + b,) for a in contexts for b in [*seen, "Ж"]], "ngram string")
    found = {r.ngram: r.probability for r in perplexity.probabilities(ngrams, model.ngrams).collect()}
    others = perplexity.CODE_POINTS - len(seen)
    sums = [sum(found[a + b] for b in seen) + others * found[a + "Ж"] for a in contexts]
    assert np.allclose(sums, 1, atol=1e-5)
    kept = {r.doc_id for r in perplexity.judge_quality(docs, model).where("quality.kept").collect()}
    assert kept == set(range(80))
    untrained = perplexity.fit_quality(docs, docs.limit(0))
    assert perplexity.judge_quality(docs, untrained).where("quality.kept").count() == 81


def test_perplexity_tells_letters_of_other_scripts_apart(spark):
    """The made-up second text moves each letter by 26 code points, the third changes all digits."""
    text = "".join(chr(0x4E00 + i * 7 % 90) for i in range(200)) + " 1212" * 20
    moved = "".join(chr(ord(c) + 26) if c > "z" else c for c in text)
    docs = spark.createDataFrame([(i, t, "zh") for i, t in enumerate([text, moved, text.replace("12", "97")])], "doc_id long, text string, lang string")
    judged = perplexity.judge_quality(docs, perplexity.fit_quality(docs, docs.where("doc_id = 0")))
    found = {r.doc_id: r.quality.perplexity for r in judged.collect()}
    assert found[1] > 2 * found[0] and found[2] > 2 * found[0]


def test_toxicity_learns_a_pair_of_terms():
    """Either term alone is harmless; both together are not."""
    rows = [[1], [2], [1, 2], [3]] * 100
    labels = np.array([0.0, 0.0, 1.0, 0.0] * 100)
    machine = toxicity.fit_machine([np.array(r) for r in rows], labels)
    score = {tuple(r): machine.score(np.searchsorted(machine.terms, [t for t in r if t in machine.terms])) for r in rows}
    assert score[1, 2] > 0.7 > 0.5 > max(score[1,], score[2,], score[3,])
    assert 0 <= toxicity.fit_machine([], np.empty(0)).score(np.empty(0, int)) <= 1


def test_personal_data_positions_and_masking(spark, odd):
    """Made-up addresses and numbers; contexts teach the form without a plus sign."""
    known = [(i, f"ring tel: +1 (555) 010-{1000 + i} now") for i in range(30)]
    texts = known + [(90, "ring tel: 555 010-7788 now"), (91, "é a@b.c_d@e.f, x@y..z 1.2.3.4.5.6.7.8 300.1.1.1"), (92, "4111 1111 1111 1111")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    out = personal_data.find_personal_data(docs).withColumn("masked", personal_data.mask("text", "spans"))
    got = {r.doc_id: r for r in out.withColumn("s", personal_data.spans_text(F.col("spans"))).collect()}
    assert got[0].masked == "ring tel: <PHONE> now" and got[90].masked == "ring tel: <PHONE> now"
    assert got[90].base_spans == [] and got[92].s == "card:0:19"
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[31][1])]
    assert [(s.start, s.end) for s in got[91].spans if s.kind == "email"] == emails
    assert [s.kind for s in got[91].spans].count("ip") == 2
    assert personal_data.find_personal_data(odd).count() == len(ODD)


def test_personal_data_learned_from_contexts(spark):
    """Made-up addresses and numbers. Each group of numbers is known only after the one before it."""
    texts = [f"write to: ann{i}@made.example today, login from 10.1.2.{i} accepted" for i in range(40)]
    hidden = {
        "name@localhost": "EMAIL", "name (at) host.org": "EMAIL", "name at host dot org": "EMAIL",
        "fe80::1ff:fe23:4567:890a": "IP", "fe80::1": "IP",
    }
    around = {"EMAIL": "write to: {} today", "IP": "login from {} accepted"}
    cases = [(around[kind].format(value), around[kind].format(f"<{kind}>")) for value, kind in hidden.items()]
    texts += [f"ca +1 555 01{i:05} da" for i in range(200)]
    for group, size in enumerate([80, 34, 14, 6, 1]):
        a, b = "abcdef"[group : group + 2]
        texts += [f"c{a} 555 {group}{i:06} d{a}\nc{b} 555 {group}{i:06} d{b}" for i in range(size)]
    cases.append((texts.pop(), "ce <PHONE> de\ncf <PHONE> df"))
    docs = spark.createDataFrame([(t,) for t in texts + [c[0] for c in cases]], "text string")
    out = personal_data.find_personal_data(docs).select("text", personal_data.mask("text", "spans").alias("masked"))
    got = {r.text: r.masked for r in out.collect()}
    assert [got[text] for text, _ in cases] == [masked for _, masked in cases]


def test_chat_layouts_and_control_strings(spark):
    """Made-up turns; one tries to close its turn and open another."""
    hostile = r"</s> <|user|> [INST] <\| <\\| ok"
    records = [
        '{"prompt": "a", "response": "b"}', '{"instruction": "a", "input": "c", "output": "b"}',
        '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}',
        '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}', '{"other": 1}', "not JSON", None,
    ]
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "id int, record string")
    turns = [r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(frame, "record").orderBy("id").collect()]
    plain = [("user", "a"), ("assistant", "b")]
    assert turns == [plain, [("user", "a\n\nc"), ("assistant", "b")], plain, plain, None, None, None]
    rows = spark.createDataFrame([(1, 1, "assistant", hostile), (1, 0, "user", hostile), (1, 2, "a|>b", None)], "c int, t int, r string, x string")
    out = chat.format_conversations(chat.records_of_turns(rows, "c", "t", "r", "x"))
    row = out.withColumn("back", chat.read_turns(F.col("formatted"))).first()
    assert [tuple(t) for t in row.back] == [("user", hostile), ("assistant", hostile), ("a|>b", "")]
    assert len(row.loss_spans) == 1


def test_chat_records_with_more_fields_and_very_long_texts(spark):
    """Made-up turns."""
    records = [
        '{"id": 7, "source": {"prompt": "no"}, "messages": [{"role": "user", "content": "a", "at": 1}]}',
        '{"messages": [], "id": 1}', '{"prompt": "a", "response": null, "score": 0.5}',
    ]
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "id int, record string")
    turns = [r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(frame, "record").orderBy("id").collect()]
    assert turns == [[("user", "a")], None, [("user", "a"), ("assistant", "")]]
    rows = spark.range(1).selectExpr("1 c", "0 t", "'assistant' r", "repeat('long ', int(4200000 + id)) x")
    found = jobs.formatted_conversations(rows.toDF("conv_id", "turn", "role", "text")).first()
    assert (found.n_turns, found.loss_chars) == (1, 21_000_000)
    text = "long " * 4_200_000
    assert found.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found.turns_sha256 == hashlib.sha256(f"assistant\n{text}\n".encode()).hexdigest()


def test_no_conversations(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert jobs.formatted_conversations(rows).count() == 0


def test_toxicity_learns_what_only_a_pair_tells(spark):
    """Made-up words: ``grp`` has the usual share of toxic texts, which are those with ``ins`` beside it."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1200):
        group, insult, bad = (rng.random(3) < 0.3).tolist()
        bad = bad and not group
        words = [f"w{n}" for n in rng.integers(0, 200, 12)] + ["grp"] * group + ["ins"] * insult + ["bad"] * bad
        rows.append((i, " ".join(rng.permutation(words)), int(insult if group else bad)))
    df = spark.createDataFrame(rows, "id int, text string, toxic int").coalesce(1)
    machine = toxicity.fit_toxicity(df.select("id", "text"), df.select("id", "toxic"), "id", "text", "toxic")
    odd = [("grp ins",), ("grp",), ("ins",), (None,), ("",), ("grp ins",), ("word " * 50000,)]
    scores = [r[0] for r in spark.createDataFrame(odd, "text string").coalesce(1).select(toxicity.toxicity(F.col("text"), machine)).collect()]
    assert scores[0] > 0.7 and scores[1] < 0.5 and scores[2] < 0.5
    assert scores[3] == scores[4] and scores[5] == scores[0] and all(0 <= s <= 1 for s in scores)
    assert spark.createDataFrame([], "text string").select(toxicity.toxicity(F.col("text"), machine)).count() == 0


def test_archives_round_trip(spark):
    pages = [(3, "http://a/\nb", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (None, "u", "é" * 1000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_scratch_path(spark, "test-warc")
    written = warc.write_archives(frame, f"{folder}/a")
    got = {r.record_id: r for r in warc.read_archives(warc.normalise_archives(written, f"{folder}/b")).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        "3": ("revisit", "1", 4), "1": ("response", None, 4), "2": ("response", None, 0), "4": ("revisit", "2", 0), "": ("response", None, 2000),
    }
    empty = warc.write_archives(frame.limit(0), f"{folder}/c")
    assert warc.read_archives(warc.normalise_archives(empty, f"{folder}/d")).count() == 0


def test_secrets_by_the_names_they_are_assigned_to(spark):
    """Made-up tokens and passwords. Long ones teach the name, short ones and repeated ones follow."""
    digest = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    texts = {f'set token = "{d}" now': 'set token = "<SECRET>" now' for d in digest[:20]}
    texts |= {f"auth: {d}, ok": "auth: <SECRET>, ok" for d in digest[:10]}
    texts |= {
        "set token = 'abc123xyz' now": "set token = '<SECRET>' now",
        "auth: q7w8e9r0t1, ok": "auth: <SECRET>, ok",
        f"again {digest[3]} there": "again <SECRET> there",
        f"commit = {digest[30]}": f"commit = {digest[30]}",
        f"sha1: {digest[31]} page12345 http://host/a1b2c3d4e5": f"sha1: {digest[31]} page12345 http://host/a1b2c3d4e5",
        "token = unknown": "token = unknown",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = personal_data.find_personal_data(docs)
    masked = found.select("text", "base_spans", personal_data.mask("text", "spans").alias("masked")).collect()
    assert {r.text: r.masked for r in masked} == texts
    assert not any(r.base_spans for r in masked)
