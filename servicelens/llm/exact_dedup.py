"""Exact deduplication of an incoming batch against an immutable snapshot.

A snapshot holds one row per distinct text, in buckets of the digest, and a
static filter for each bucket.  New texts are first grouped among themselves.
Those that a filter rules out are new; the others are looked up in their exact
bucket and compared byte by byte with the stored text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm import fuse_filter
from servicelens.llm.common import join_sized, stored

#: Distinct texts that one filter covers on average.
FILTER_KEYS = 100_000


@dataclass
class Snapshot:
    """Distinct texts (digest, bucket, best, group_size) and one filter row per bucket."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def normalised(text: Column) -> Column:
    """The text without spaces and ASCII control spaces; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, length in code points, digest of the normalised text)."""
    return docs.select(F.col(id_col).alias("id"), F.length(F.coalesce(text_col, F.lit(""))).alias("length"),
                       F.sha2(normalised(F.col(text_col)), 256).alias("digest"))


def _grouped(rows: DataFrame) -> DataFrame:
    """One row per digest; ``best`` is the longest original text, then the smallest id."""
    return rows.groupBy("digest").agg(F.max_by(F.struct("length", "id"), F.struct("length", -F.col("id"))).alias("best"),
                                      F.count("*").alias("group_size"))


def _key(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _bucket(digest: Column, buckets: int) -> Column:
    return F.pmod(F.conv(F.substring(digest, 17, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def build_snapshot(rows: DataFrame) -> Snapshot:
    """Freeze the texts behind ``digests`` rows; at most two digests in 2^60 share a filter key."""
    groups = stored(_grouped(rows), "snapshot-groups")
    buckets = max(1, groups.count() // FILTER_KEYS)

    def built(bucket: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(frame["key"].to_numpy(np.int64))
        return pd.DataFrame([{"bucket": bucket[0], **fuse_filter.build(keys)}])

    keyed = groups.select(_bucket(F.col("digest"), buckets).alias("bucket"), _key(F.col("digest")).alias("key"))
    filters = keyed.groupBy("bucket").applyInPandas(
        built, "bucket int, seed int, segments int, width int, slots binary")
    return Snapshot(groups, stored(filters, "snapshot-filters"), buckets)


def screen(snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
    """Distinct incoming digests that the snapshot may hold."""

    def checked(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if keys.empty or filters.empty:
            return keys[["digest"]].head(0)
        return keys.loc[fuse_filter.may_hold(filters.iloc[0].to_dict(), keys["key"].to_numpy(np.int64)), ["digest"]]

    keyed = incoming.select("digest", _key(F.col("digest")).alias("key"),
                            _bucket(F.col("digest"), snapshot.buckets).alias("bucket"))
    return keyed.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInPandas(checked, "digest string")


def merge_batch(snapshot: Snapshot, incoming: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups of the snapshot and the incoming ``digests`` rows together.

    ``texts`` has (id, text) of both and is read only for representatives of
    texts that occur on both sides.  A representative without a confirmed
    equal text stays a group of its own.
    """
    new = stored(_grouped(incoming), "incoming-groups")
    old = snapshot.groups
    maybe = screen(snapshot, new)
    hits = stored(
        new.join(maybe, "digest", "left_semi").select("digest", F.col("best.id").alias("new_id"))
        .join(old.select("digest", F.col("best.id").alias("old_id")), "digest"), "digest-hits")
    ids = stored(hits.select(F.explode(F.array("new_id", "old_id")).alias("id")).distinct(), "hit-ids")
    bodies = stored(join_sized(texts, ids, "id").select("id", normalised(F.col("text")).alias("body")), "hit-texts")
    same = (hits.join(bodies.toDF("new_id", "new_body"), "new_id").join(bodies.toDF("old_id", "old_body"), "old_id")
            .filter("new_body = old_body").select("digest").distinct())
    both = old.unionByName(new.join(same, "digest", "left_semi")).groupBy("digest").agg(
        F.max_by("best", F.struct("best.length", -F.col("best.id"))).alias("best"),
        F.sum("group_size").alias("group_size"))
    return both.unionByName(new.join(same, "digest", "left_anti"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Half of the documents, chosen by a hash of the id, form the snapshot and
    the others arrive as a batch; the result does not depend on the cut.
    Texts are equal if they are identical without white space; NULL is an
    empty text.  The longest original stays, then the smallest id.  Rows that
    repeat an id and its text are members of the same group and all carry
    ``kept``.  Ids must not be NULL for a row to be kept before another one.
    """
    rows = stored(digests(docs, id_col, text_col), "digests")
    early = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    snapshot = build_snapshot(rows.filter(early))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = merge_batch(snapshot, rows.filter(~early), texts)
    return rows.join(groups, "digest").select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), F.col("group_size"),
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), F.col("digest").alias("text_sha256"))
