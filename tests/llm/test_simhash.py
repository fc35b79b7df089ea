import random

import numpy as np
import pytest
import xxhash

from shipshape.llm.components import connected_components
from shipshape.llm.simhash import fingerprint_links, near_duplicates


def components(nodes, links):
    """Smallest reachable node of every node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            for n in (a, b):
                if label[n] != low:
                    label[n], changed = low, True
    return label


def plain_fingerprint(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >= 1 << 63 else value


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (90, 85), (85, 99)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    nodes = {n for link in links for n in link}
    assert got == components(nodes, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance", [1, 3, 4])
@pytest.mark.parametrize("hot_key", [3, 2000])
def test_links_connect_all_pairs_within_the_distance(spark, distance, hot_key):
    """A crowd around one value, chains of small steps and far values, against all pairs."""
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(60)}
    centre = rng.getrandbits(64)
    for _ in range(80):
        values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    for start in list(values)[:20]:
        for _ in range(3):
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(distance, distance + 1)))
            values.add(start)
    signed = sorted(v - (1 << 64) if v >= 1 << 63 else v for v in values)
    bits = np.array(signed, np.int64)
    near = [(a, int(b)) for a in signed for b in bits[np.bitwise_count((bits ^ a).view(np.uint64)) <= distance] if a < b]
    frame = spark.createDataFrame([(v,) for v in signed], "fp long")
    links = {tuple(r) for r in fingerprint_links(frame, distance, hot_key).collect()}
    assert all(bin((a ^ b) & (2**64 - 1)).count("1") <= distance for a, b in links)
    assert components(signed, links) == components(signed, near)


def test_near_duplicates_of_odd_texts(spark):
    words = [f"w{i}" for i in range(400)]
    long = " ".join(words)
    texts = [
        (5, long), (3, long), (9, long.upper()), (8, long.replace("w7 ", "x7 ")), (4, "one two"),
        (6, " one\ttwo\r"), (7, None), (1, ""), (2, " \n"), (2, "É é"), (None, long), (10, "é é"),
    ]
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in texts], "doc_id long, text string, fp string, component_id int")
    got = near_duplicates(frame, width=4, max_distance=4).collect()
    prints = [(i, plain_fingerprint(t, 4)) for i, t in texts]
    assert sorted((r.doc_id or 0, r.fp) for r in got) == sorted((i or 0, f) for i, f in prints)
    kept = {(r.doc_id, r.fp): r.component_id for r in got}
    values = sorted({f for _, f in prints})
    near = [(a, b) for a in values for b in values if bin((a ^ b) & (2**64 - 1)).count("1") <= 4]
    label = components(values, near)
    for (_, f), component in kept.items():
        assert component == min(i for i, g in prints if i is not None and label[g] == label[f])
    assert near_duplicates(frame.limit(0)).count() == 0
