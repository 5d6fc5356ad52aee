"""Corpus jobs ``(spark, tables_dir) -> DataFrame``: each operator over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.llm import byte_bpe, mixing, near_dedup, partition_search, passage_dedup, private_data, quality_rules
from servicelens.llm import chat_windows, exact_dedup, lexical_search, license_scan, token_files, whitening
from servicelens.session import scratch_path
from servicelens.sources.tables import read_table

#: A document is predicted good from this score on.
QUALITY_THRESHOLD = 0.3


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows and digest what can be read back from them."""
    read = chat_windows.read_windows(chat_windows.chat_windows(turns))
    said = F.concat_ws("", F.flatten(F.transform("turns", lambda t: F.array(t["role"], F.lit("\n"), t["text"], F.lit("\n")))))
    loss = F.concat_ws("", "targets")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long").alias("formatted_chars"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), words_each=2, percent=80)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal apart from white space."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after removal of every passage of 35 words that occurs again."""
    cut = passage_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"), span=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in documents: counts by kind and positions."""
    found = private_data.find_private_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, private_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by rules learned from labelled ones."""
    scored = quality_rules.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the multilingual ranks, decode the ids, and digest both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return partition_search.nearest(read_table(spark, tables_dir, "embeddings"), every=20, k=20)


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                     path: str | None = None) -> DataFrame:
    """Write all documents as token files and return the position and checksum of each, read from them."""
    path = path or scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path,
                                  _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return token_files.token_checksums(token_files.read_token_files(spark, path)).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their sixteen main directions, each scaled to unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").cast("long"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, by weighted terms."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names by phrase or quotes a notice of.

    ``score`` is 1 for a phrase, else the largest share of a notice's words found in one place.
    """
    found = license_scan.find_licenses(read_table(spark, tables_dir, "documents"))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    named = F.col("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"), listed(named).alias("base_labels"),
        listed(F.concat(named, F.col("notices.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
