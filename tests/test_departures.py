import random

import pandas as pd
from pyspark.sql import functions as F

from shipshape.functions.text import similarity
from shipshape.operators.joins import latest_before
from shipshape.operators.likeness import closest_matches
from shipshape.plans import departures


def test_latest_before_equals_a_search_of_every_row(spark):
    rng = random.Random(2)
    left = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, *range(12)])) for i in range(200)]
    right = [(rng.choice(["a", "b", "d", None]), rng.choice([None, *range(2, 10)]), i) for i in rng.sample(range(40), 25)]
    got = latest_before(
        spark.createDataFrame(left, "id int, key string, at int"), spark.createDataFrame(right, "key string, at int, number int"),
        F.col("key"), F.col("key"), F.col("at"), F.col("at"), "number", {"number": F.col("number")}, rng.choice([0, 100]),
    )
    expected = []
    for i, key, at in left:
        events = sorted((t, n) for k, t, n in right if k == key and k is not None and t is not None)
        number = None
        if events and at is not None:
            time = max([t for t, _ in events if t <= at], default=events[0][0])
            number = min(n for t, n in events if t == time)
        expected.append((i, key, at, number))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_dates_in_both_forms(spark):
    texts = ["2026-05-18", "13/07/2026", "31/02/2026", "2026-02-29", "1/2/2026", " 2026-05-18", "2026-05-18\n", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(departures.parse_departure(F.col("t"))).collect()
    assert [str(r[0]) for r in rows] == ["2026-05-18", "2026-07-13", *["None"] * 7]


def test_one_departure_for_every_stored_passenger(spark, sf001):
    got = departures.match_departure(spark, sf001).toPandas()
    manifest = pd.read_parquet(f"{sf001}/manifest.parquet")
    weather = pd.read_parquet(f"{sf001}/ship_weather.parquet")
    iso = weather.Fecha_Salida.str.replace(r"^(\d\d)/(\d\d)/(\d{4})$", r"\3-\2-\1", regex=True)
    weather["day"] = pd.to_datetime(iso, errors="coerce")
    ships = {k: g.sort_values(["day", "Ship_ID"]) for k, g in weather.dropna(subset=["day"]).groupby(weather.Nombre_Barco.str.upper())}

    def chosen(ship, loaded):
        events = ships.get(ship.upper()) if isinstance(ship, str) else None
        if events is None:
            return None
        before = events[events.day <= loaded.normalize()]
        day = events.day.min() if before.empty else before.day.max()
        return int(events[events.day == day].Ship_ID.min())

    loaded = manifest.loaded_at.dt.tz_localize(None)
    expected = sorted((p, str(chosen(b, t))) for p, b, t in zip(manifest.PassengerId, manifest.Barco, loaded))
    assert sorted((p, str(None if pd.isna(s) else int(s))) for p, s in zip(got.PassengerId, got.Ship_ID)) == expected


def test_closest_matches_equal_all_pairs(spark):
    rng = random.Random(8)
    names = ["MARISOL QUAY", "ROSAMAR ", "ORBIS", "ÑANDÚ \U0001f6a2", "AURORA", "AURORA II", "AAAA", "A", ""]
    values = {"ROSAMAR", "ORBIS QUAY", "AAA", "AAAAAA", "XYZ", " ", "aurora"}
    for name in names * 8:
        letters = list(name)
        for _ in range(rng.randint(1, 4)):
            letters.insert(rng.randint(0, len(letters)), rng.choice("ABRS \U0001f6a2"))
            del letters[rng.randrange(len(letters))]
        values.add("".join(letters))
    for cutoff in (0.7, 0.4):
        expected = []
        for value in values:
            score, name = max((similarity(w, value), w) for w in names)
            if score >= cutoff and value:
                expected.append((value, name, score))
        frames = [spark.createDataFrame([(t,) for t in texts], "text string") for texts in (sorted(values), names)]
        assert sorted(map(tuple, closest_matches(*frames, cutoff).collect())) == sorted(expected)


def test_ships_of_the_stored_manifest(spark, sf001):
    rows = departures.match_ships_by_likeness(spark, sf001).collect()
    weather = pd.read_parquet(f"{sf001}/ship_weather.parquet").Nombre_Barco.str.upper().unique()
    for r in rows:
        score, name = max((similarity(w, r.ship), w) for w in weather)
        assert (r.suggestion, r.score) == ((name, score) if score >= 0.7 else (None, None))
        assert r.n > 0
    assert rows
