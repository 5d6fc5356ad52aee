"""Prepare a corpus for language-model training, one stored table after the other.

Low-quality documents go first, then exact copies and near copies; the rest is
mixed by source and encoded.  Each stage takes the documents that the one
before it kept and returns them with the same columns, the last one with
token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality_rules
from servicelens.llm.common import stored
from servicelens.llm.jobs import QUALITY_THRESHOLD
from servicelens.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``_row``, stored so that it stays; ids may be missing or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered", "zstd")


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    return docs.join(stored(rejected.select("_row"), name), "_row", "left_anti").drop("_row")


def _first_of_each(docs: DataFrame, groups: DataFrame, name: str, *order: Column) -> DataFrame:
    """The first document of each group (_row, _group) by ``order``, then by id with NULL last."""
    place = F.struct(*order, F.col("doc_id").isNull(), F.col("doc_id"), F.col("_row").alias("row"))
    first = groups.join(docs.select("_row", place.alias("_place")), "_row").groupBy("_group").agg(
        F.min("_place")["row"].alias("_row"))
    return _without(docs, docs.select("_row").join(first, "_row", "left_anti"), name)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text scores below the quality threshold."""
    docs = _numbered(docs)
    scores = quality_rules.score_quality(docs, read_table(spark, sf_dir, "labels"), row_col="_row")
    return _without(docs, scores.filter(F.col("score") < QUALITY_THRESHOLD), "rejected")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the longest original."""
    docs = _numbered(docs)
    groups = exact_dedup.exact_duplicates(docs, "_row").select("_row", F.col("keep_id").alias("_group"))
    return _first_of_each(docs, groups, "copies", -F.length(F.coalesce("text", F.lit(""))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    docs = _numbered(docs)
    groups = near_dedup.near_duplicates(docs, "_row").select("_row", F.col("component_id").alias("_group"))
    return _first_of_each(docs, groups, "near-copies")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target sizes."""
    return mixing.repeat_mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining document as little-endian 32-bit integers."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
