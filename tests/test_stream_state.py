import pathlib

import pytest

from shipshape.plans.tables import MANIFEST_SCHEMA, SHIP_WEATHER_SCHEMA
from shipshape.session import new_scratch_path
from shipshape.streaming import manifest as streams

IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def run_dedup(spark, landing):
    """Rows written, and the settings that the job keeps with its progress."""
    paths = streams.StreamPaths(landing, new_scratch_path(spark, "raw"), new_scratch_path(spark, "progress"))
    streams.start_dedup(spark, paths).awaitTermination()
    return streams.read_dedup_output(spark, paths).count(), pathlib.Path(paths.checkpoint, "offsets", "0").read_text()


def test_state_is_kept_on_disk_unless_the_session_says_otherwise(spark):
    landing = new_scratch_path(spark, "landing")
    rows = spark.createDataFrame([(i % 5, *[None] * 13) for i in range(9)], MANIFEST_SCHEMA)
    rows.write.parquet(landing)
    count, settings = run_dedup(spark, landing)
    assert count == 5 and streams.ROCKSDB in settings
    assert spark.conf.get(streams.STATE_STORE, None) is None

    spark.conf.set(streams.STATE_STORE, IN_MEMORY)
    try:
        count, settings = run_dedup(spark, landing)
        assert count == 5 and IN_MEMORY in settings
        assert spark.conf.get(streams.STATE_STORE) == IN_MEMORY
    finally:
        spark.conf.unset(streams.STATE_STORE)


def start_clean(spark, paths):
    return streams.start_clean(spark, paths, spark.createDataFrame([], SHIP_WEATHER_SCHEMA))


@pytest.mark.parametrize("start", [streams.start_survival_rates, streams.start_dedup, start_clean])
def test_state_has_a_bounded_number_of_partitions(spark, start):
    landing = new_scratch_path(spark, "landing")
    spark.createDataFrame([(i % 5, *[None] * 13) for i in range(9)], MANIFEST_SCHEMA).write.parquet(landing)
    paths = streams.StreamPaths(landing, *(new_scratch_path(spark, label) for label in ("out", "progress", "quarantine")))
    most = max(streams.STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    earlier = spark.conf.get(streams.SHUFFLE_PARTITIONS)
    spark.conf.set(streams.SHUFFLE_PARTITIONS, str(most + 9))
    try:
        start(spark, paths).awaitTermination()
        assert spark.conf.get(streams.SHUFFLE_PARTITIONS) == str(most + 9)
    finally:
        spark.conf.set(streams.SHUFFLE_PARTITIONS, earlier)
    assert len(list(pathlib.Path(paths.checkpoint, "state", "0").glob("[0-9]*"))) == most


def test_cleaning_carries_names_of_quarantined_records_alone(spark, monkeypatch):
    landing = new_scratch_path(spark, "landing")
    # Made-up passengers.
    rows = [(i, 1, 1, f"name {i}", "mael", age, 0, 0, f"ticket {i}", 9.0, f"cabin {i}", "S", "Aurora", None) for i, age in enumerate([-1.0, 0.0, None, 30.0])]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).write.parquet(landing)
    carried, clean = [], streams.clean_batch

    def watched(batch, weather):
        carried.extend(batch.select("PassengerId", "Name", "Ticket", "Cabin").collect())
        return clean(batch, weather)

    monkeypatch.setattr(streams, "clean_batch", watched)
    paths = streams.StreamPaths(landing, *(new_scratch_path(spark, label) for label in ("out", "progress", "quarantine")))
    job = start_clean(spark, paths)
    job.awaitTermination()
    assert sorted(map(tuple, carried)) == [(0, "name 0", "ticket 0", "cabin 0"), *((i, None, None, None) for i in (1, 2, 3))]
    assert {(r.PassengerId, r.Sex) for r in streams.read_clean_output(spark, paths).collect()} == {(i, "male") for i in (1, 2, 3)}
    quarantined, = spark.read.parquet(paths.quarantine).collect()
    assert (quarantined.Name, quarantined.Ticket, quarantined.Cabin, quarantined.reason) == ("name 0", "ticket 0", "cabin 0", "negative age")
    assert job.lastProgress["stateOperators"][0]["numRowsTotal"] == 0  # not counted
    assert spark.conf.get(streams.COUNT_STATE_ROWS, None) is None
