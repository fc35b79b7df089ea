"""From raw documents to packed training sequences, in stages over whole tables.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. It is written as Parquet and read
again before the next stage, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm import byte_bpe, packing, perplexity, personal_data, repetition, simhash
from shipshape.llm.storage import stored
from shipshape.llm.texts import in_small_batches
from shipshape.session import join_small
from shipshape.sources.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose perplexity under a model of the texts labelled as good is acceptable."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    judged = perplexity.judge_quality(docs, perplexity.fit_quality(in_small_batches(docs), trusted))
    return judged.where("quality.kept").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that neither are too short nor repeat themselves too much."""
    return repetition.judge_repetition(in_small_batches(docs)).where("rules.kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Rows without an id and rows that repeat the kept document's id stay.
    """
    groups = simhash.near_duplicates(in_small_batches(docs), width=4, max_distance=4)
    repeats = groups.where("doc_id <> component_id").select("doc_id")
    return join_small(docs, repeats, "doc_id", "left_anti").select(*docs.columns)


def personal_data_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    found = personal_data.find_personal_data(docs)
    masked = found.withColumn("text", personal_data.mask("text", "spans"))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece of a document, with its token ids."""
    return packing.pack(in_small_batches(docs), byte_bpe.from_file(byte_bpe.default_file("byte_bpe_50k.json")))


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data_masking),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
