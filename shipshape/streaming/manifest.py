"""Streaming ingestion of passenger records as they land.

Records arrive as parquet files in a landing folder. Three jobs read that folder with
Structured Streaming; each keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off and its final output equals that of an uninterrupted run.

* :func:`start_dedup` appends each passenger's first delivery to a raw table. Copies share a
  PassengerId and may arrive any time later, so the set of seen ids is kept as streaming state
  without a watermark: no late row is ever dropped. As this set can outgrow memory, all jobs keep
  their state in RocksDB on executor disk, unless the session names another state store provider
  (``spark.sql.streaming.stateStore.providerClass``).
* :func:`start_clean` cleans each new row on its own (no table-wide statistics): typo
  correction, age bands and ship weather from a static lookup; negative ages go to a
  quarantine table with the reason. Each micro-batch writes both tables into folders named by
  the batch id, replacing them on replay, so a batch retried after a failure is written once.
* :func:`start_survival_rates` maintains survival counts by class and sex; every micro-batch
  writes the complete, updated counts as a new version, and readers take the newest.
* :func:`start_outlier_fences` maintains the interquartile fences of age and fare by class. Its state
  is one mergeable quantile sketch per class and column, however many records arrive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shipshape.functions.bands import bin_column
from shipshape.functions.text import typo_corrector
from shipshape.operators.clean import PORT_VALUES, SEX_VALUES, TYPO_CUTOFF
from shipshape.operators.joins import lookup_join
from shipshape.plans.tables import MANIFEST_SCHEMA
from shipshape.session import persist

STREAM_CLEAN_COLUMNS = [
    "PassengerId", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
    "AgeGroup", "Barco", "Clima", "TemperaturaMedia", "loaded_at",
]


# Size of the quantile sketches. A quantile's rank is then off by about 0.02% of the values.
SKETCH_SIZE = 32_768

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the rows of the state costs one more lookup for every new one. Without it, a job's progress
# report has no total of state rows.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Partitions of a new job's state, unless the session has fewer or the cluster more cores. Every task
# that updates state reports on all of its partitions, so what the Spark driver receives in a batch
# grows with their square.
STATE_PARTITIONS = 64


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""

    landing: str
    output: str
    checkpoint: str
    quarantine: str | None = None


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Passenger records from parquet files appearing in ``landing``, oldest files first.

    ``files_per_batch`` bounds a batch; by default it takes all new files. Every batch updates the
    state of all partitions, however few its records, so a bound of few small files is slow.
    """
    reader = spark.readStream.schema(MANIFEST_SCHEMA).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Each PassengerId once, whatever the delay between copies."""
    return stream.dropDuplicates(["PassengerId"])


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a job, which takes over the session's settings of that moment."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    earlier = {key: spark.conf.get(key, None) for key in (STATE_STORE, COUNT_STATE_ROWS, SHUFFLE_PARTITIONS)}
    most = max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        spark.conf.set(STATE_STORE, earlier[STATE_STORE] or ROCKSDB)
        spark.conf.set(COUNT_STATE_ROWS, earlier[COUNT_STATE_ROWS] or "false")
        spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(spark.conf.get(SHUFFLE_PARTITIONS)), most)))
        return writer.start()
    finally:
        for key, value in earlier.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_dedup(
    spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Append first deliveries to the raw table at ``paths.output`` (exactly once)."""
    rows = first_deliveries(landing_stream(spark, paths.landing, files_per_batch))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
    )
    return _start(spark, writer, available_now)


def clean_batch(rows: DataFrame, weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Row-wise cleaning of one batch: ``(cleaned, quarantined)``.

    Sex and Embarked are corrected without table statistics, nulls stay null, rows with a
    negative age are quarantined with the reason, and weather comes from the static lookup (a
    ship with two departures yields two rows).
    """
    fixed = rows.withColumns(
        {
            "Sex": typo_corrector(SEX_VALUES, TYPO_CUTOFF)(F.col("Sex")),
            "Embarked": typo_corrector(PORT_VALUES, TYPO_CUTOFF)(F.col("Embarked")),
        }
    )
    negative = F.col("Age") < 0
    quarantined = fixed.where(negative).withColumn("reason", F.lit("negative age"))
    kept = fixed.where(~negative | F.col("Age").isNull()).withColumn("AgeGroup", bin_column(F.col("Age")))
    cleaned = lookup_join(kept, weather, "Barco", "Nombre_Barco", ["Clima", "TemperaturaMedia"])
    return cleaned.select(*STREAM_CLEAN_COLUMNS), quarantined


def cleaning_input(records: DataFrame) -> DataFrame:
    """Records without what :func:`start_clean` doesn't write of them.

    Name, ticket and cabin, most of a record's bytes, are written for quarantined records alone. The
    others go without them to the state's partitions and the batch's cache.
    """
    unused = [c for c in records.columns if c not in STREAM_CLEAN_COLUMNS]
    return records.withColumns({c: F.when(F.col("Age") < 0, F.col(c)) for c in unused})


def start_clean(
    spark: SparkSession,
    paths: StreamPaths,
    weather: DataFrame,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean first deliveries as they land into ``paths.output`` and ``paths.quarantine``."""
    rows = first_deliveries(cleaning_input(landing_stream(spark, paths.landing, files_per_batch)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = persist(batch)
        try:
            cleaned, quarantined = clean_batch(batch, weather)
            cleaned.write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")
            quarantined.write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint)
    return _start(spark, writer, available_now)


def survival_counts(rows: DataFrame) -> DataFrame:
    """Running counts by class and sex, as spelled, over first deliveries.

    Rows with NULL class or outcome or a negative age are left out; a NULL age is kept.
    """
    kept = rows.where(
        F.col("Pclass").isNotNull()
        & F.col("Survived").isNotNull()
        & (F.col("Age").isNull() | (F.col("Age") >= 0))
    )
    return kept.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Survived") == 1).alias("survivors")
    )


def corrected_counts(counts: DataFrame) -> DataFrame:
    """Counts by spelling added up by corrected sex; only ``male`` and ``female`` are kept."""
    fixed = counts.withColumn("Sex", typo_corrector(SEX_VALUES, TYPO_CUTOFF)(F.col("Sex")))
    return (
        fixed.where(F.col("Sex").isin(*SEX_VALUES))
        .groupBy("Pclass", "Sex")
        .agg(F.sum("n").alias("n"), F.sum("survivors").alias("survivors"))
    )


def start_survival_rates(
    spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep the table at ``paths.output`` equal to the current survival counts."""
    counts = survival_counts(first_deliveries(landing_stream(spark, paths.landing, files_per_batch)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A few rows in one file, which appears whole: readers see the last version or this one.
        version = f"{paths.output}/version={batch_id}"
        corrected_counts(batch).coalesce(1).write.mode("overwrite").parquet(version)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", paths.checkpoint)
    )
    return _start(spark, writer, available_now)


def outlier_sketches(rows: DataFrame) -> DataFrame:
    """Per class and column (Age, Fare): how many possible values arrived, and a sketch of them.

    Ages from 0 to 100 and fares of 0 or more count, of records with a class.
    """
    age, fare = F.col("Age"), F.col("Fare")
    values = F.array(
        F.struct(F.lit("Age").alias("column_name"), F.when(age.between(0, 100), age).alias("value")),
        F.struct(F.lit("Fare").alias("column_name"), F.when((fare >= 0) & ~F.isnan(fare), fare).alias("value")),
    )
    kept = rows.where(F.col("Pclass").isNotNull()).select("Pclass", F.inline(values)).where(F.col("value").isNotNull())
    return kept.groupBy("Pclass", "column_name").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def start_outlier_fences(
    spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep the table at ``paths.output`` equal to the current quartiles of age and fare by class."""
    sketches = outlier_sketches(first_deliveries(landing_stream(spark, paths.landing, files_per_batch)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(q) for q, p in (("q1", 0.25), ("q3", 0.75))]
        rows = batch.select("Pclass", "column_name", "n", *quartiles)
        rows.coalesce(1).write.mode("overwrite").parquet(f"{paths.output}/version={batch_id}")

    writer = (
        sketches.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", paths.checkpoint)
    )
    return _start(spark, writer, available_now)


def read_outlier_fences(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The newest quartiles, with the fences 1.5 interquartile ranges beyond them."""
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return newest_version(spark, paths).select(
        "Pclass", "column_name", "n", "q1", "q3", (F.col("q1") - reach).alias("lower"), (F.col("q3") + reach).alias("upper")
    )


def newest_version(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The rows that the last finished batch wrote."""
    versions = spark.read.parquet(paths.output)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest))


def read_dedup_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The raw table written by :func:`start_dedup`, committed files only."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(paths.output)


def read_clean_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The cleaned rows written by :func:`start_clean`, across all batches."""
    return spark.read.parquet(paths.output).select(*STREAM_CLEAN_COLUMNS)


def read_survival_rates(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The counts of the newest version, with the survival percentage."""
    return newest_version(spark, paths).select(
        "Pclass", "Sex", "n", "survivors",
        (F.col("survivors") * F.lit(100.0) / F.col("n")).alias("pct_survived"),
    )
