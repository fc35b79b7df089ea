"""Ready-made jobs over stored tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm import byte_bpe, chat, collocations, fingerprints, language_model, packing, periodic, perplexity, personal_data, repetition, simhash, toxicity, warc
from shipshape.llm.texts import in_small_batches
from shipshape.session import new_scratch_path
from shipshape.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, by a model that has not seen a third of the labels.

    ``held_out`` marks the documents of that third, on which the model can be judged.
    """
    documents = in_small_batches(read_table(spark, data_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    machine = toxicity.fit_toxicity(documents, labels, "doc_id", "text", "toxic")
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the texts labelled as good, and whether it is kept."""
    documents = in_small_batches(read_table(spark, data_dir, "documents")).select("doc_id", "text", "lang")
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    judged = perplexity.judge_quality(documents, perplexity.fit_quality(documents, trusted))
    return judged.select("doc_id", "lang", "quality.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over 4-word shingles, and its near-duplicate group.

    Fingerprints of up to 4 differing bits are linked; a group is named by its smallest doc_id.
    """
    found = simhash.near_duplicates(in_small_batches(read_table(spark, data_dir, "documents")), width=4, max_distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's repetition counts and shares, and whether it is kept."""
    judged = repetition.judge_repetition(in_small_batches(read_table(spark, data_dir, "documents")).select("doc_id", "text"))
    return judged.select("doc_id", "rules.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 1024 tokens: one row per piece."""
    tokenizer = byte_bpe.from_file(byte_bpe.default_file("byte_bpe_50k.json"))
    pieces = packing.pack(in_small_batches(read_table(spark, data_dir, "documents")), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that decoding them gives."""
    tokenizer = byte_bpe.from_ranks(byte_bpe.default_file("byte_bpe_50k.tiktoken"))
    encoded = in_small_batches(read_table(spark, data_dir, "documents")).select(
        "doc_id", byte_bpe.encode(F.col("text"), tokenizer).alias("ids")
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, as read back from archives that were written, then normalised.

    Pages with a payload that another page has too are stored as revisits of the first of them.
    """
    folder = new_scratch_path(spark, "warc")
    written = warc.write_archives(in_small_batches(read_table(spark, data_dir, "pages")), f"{folder}/streams")
    records = warc.read_archives(warc.normalise_archives(written, f"{folder}/records"))
    return records.select(
        F.expr("try_cast(record_id AS bigint)").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(refers_to AS bigint)").alias("refers_to"),
        "uri",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and how many finds of each kind it has."""
    documents = in_small_batches(read_table(spark, data_dir, "documents")).select("doc_id", "text")
    found = personal_data.find_personal_data(documents)
    base = F.col("base_spans")
    counts = [personal_data.count_spans(base, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts,
        F.sha2(personal_data.spans_text(base), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
        personal_data.count_spans(F.col("spans"), "secret").alias("n_secret"),
    )


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """What formatting conversations (conv_id, turn, role, text) gives, as read back from the output.

    Digests cover every turn's role and text, and all text under the loss mask.
    """
    records = chat.records_of_turns(rows, "conv_id", "turn", "role", "text")
    out = chat.format_conversations(records).select("conv_id", "formatted", "loss_spans")
    out = out.withColumn("turns", chat.read_turns(F.col("formatted")))
    masked = F.transform(
        "loss_spans", lambda s: chat.unbroken(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))
    )
    out = out.withColumn("loss_text", F.array_join(masked, ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of documents and of an edited version, and how alike the fingerprints are.

    ``texts`` has doc_id, text, edited and next_text. ``near_edited`` compares the document with
    its edited version, ``near_next`` with the next document.
    """
    sketches = in_small_batches(texts).select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *(fingerprints.fingerprint(F.col(c)).alias(f"_{c}") for c in ("text", "edited", "next_text")),
    )
    own, edited = F.col("_text"), F.col("_edited")
    return sketches.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(edited).alias("edited_fingerprint"),
        fingerprints.resemblance(own, edited).alias("near_edited"),
        fingerprints.resemblance(own, F.col("_next_text")).alias("near_next"),
        fingerprints.containment(own, edited).alias("contained_in_edited"),
        fingerprints.shingle_count(own).alias("n_shingles"),
    )


def repeated_runs(documents: DataFrame) -> DataFrame:
    """What repeats with a period in each document (doc_id, text): its most repeated run, and digests.

    ``exponent_milli`` is a thousand times the run's length in periods. Digests cover all runs, and
    the text with only the first period of each.
    """
    found = in_small_batches(documents).select("doc_id", periodic.periodic_runs(F.col("text")).alias("found"))
    runs = F.col("found.runs")
    line = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", periodic.most_repeated(runs)).select(
        "doc_id",
        F.size(runs).cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, of 2 or 3 words."""
    documents = in_small_batches(read_table(spark, data_dir, "documents")).select("text", "lang")
    return collocations.best_phrases(collocations.collocations(documents), limit=2000)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a language model that has not seen a seventh of them.

    ``base_score`` is that by word counts alone, and ``held_out`` marks the documents not learned from.
    """
    documents = in_small_batches(read_table(spark, data_dir, "documents")).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.fit_language_model(documents.where(~held_out))
    found = F.col("likelihood")
    return language_model.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), found["tokens"].alias("n_tokens"), found["known"].alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), found["base"].alias("base_score"), found["score"].alias("score"),
    )
