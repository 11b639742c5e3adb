"""Jobs that apply the corpus operators to a folder of tables.

Each takes the session and a folder with ``documents``, ``labels``, ``pages``,
``benchmark`` and ``conversations`` as Parquet, and returns one result over the
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import (
    alignment,
    chat,
    decontamination,
    language_model,
    lines,
    packing,
    pages,
    personal_data,
    sharding,
    simhash,
    syncmers,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names, the same on
    every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: doc_id,
    fingerprint (16 hex digits), component_id (the smallest doc_id in reach)."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of at most 4096:
    doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return packing_plan(_table(spark, folder, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """As ``packed_documents``, for ``documents`` (doc_id, text)."""
    pieces = packing.token_pieces(documents, tokenizer_file(), max_tokens=4096, end_id=1)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.assign_sequences(digests, max_tokens=4096)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document with few edits, and where: doc_id,
    item_id, distance, start, end."""
    return decontamination.contaminated(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled ones outside the held-out
    fifth: doc_id, held_out, score, predicted."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(documents, _table(spark, folder, "labels"), ~held_out)
    return toxicity.toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats one of an earlier document, exactly or nearly:
    doc_id, line, and the key of its normalised text."""
    return lines.repeated_lines(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a language model and by word shares,
    both learnt outside the held-out seventh: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = language_model.score_documents(_table(spark, folder, "documents"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of near equal bytes: doc_id, size,
    text_crc32, law (what holds for the shards), shard, slot, grown_shard (null:
    shards don't follow from doc_id alone)."""
    placed = sharding.sharded(_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def maximal_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations rendered for training, without those that a longer one
    starts with: conv_id, part (0, more only for very long ones), n_turns, text."""
    return chat.maximal_transcripts(_table(spark, folder, "conversations"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well a fingerprint survives an edit: every document against itself with the
    second half replaced by the start of the next document, and against that one.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next."""
    rows = syncmers.with_next_text(_table(spark, folder, "documents"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next_text", half))
    prints = rows.withColumn("edited", edited).select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *[syncmers.fingerprint(F.col(c)).alias(f"{c}_print") for c in ("text", "edited", "next_text")],
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256",
        F.array_join(F.transform("text_print", lambda h: h.cast("string")), " ").alias("fingerprint"),
        F.array_join(F.transform("edited_print", lambda h: h.cast("string")), " ").alias("edited_fingerprint"),
        syncmers.likeness(F.col("text_print"), F.col("edited_print")).alias("near_edited"),
        syncmers.likeness(F.col("text_print"), F.col("next_text_print")).alias("near_next"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page: page_id, url, text, n_chars."""
    found = pages.extracted(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how common the
    pairs of tokens that end together are: doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256."""
    return alignment.token_links(
        _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers of every document: doc_id, n_email,
    n_ip, n_card, n_phone, base_sha256, spans."""
    return personal_data.personal_data(_table(spark, folder, "documents"))
