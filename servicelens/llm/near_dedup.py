"""Near-duplicate groups: MinHash bands propose links, full shingle sets confirm them.

Texts with equal shingle sets form one class, so exact copies never meet in
pairs.  Within a band bucket every class is first compared with a central
one only.  After the links so found are joined to components, classes of a bucket
that lie in different components are compared as well if they differ from the
centre in common shingles, which all pairs that could still join two components do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from servicelens.llm.common import join_sized, stored
from servicelens.llm.components import components

#: 32 bands of 5 minima miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 32, 5
#: Shingles that one block of the MinHash computation covers.
BLOCK = 2048
#: Texts whose shingle sets a task holds at once.
SLICE = 500

_random = np.random.default_rng(20_240_229)
_FACTORS = (_random.integers(0, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1))[:, None]
_OFFSETS = _random.integers(0, 2**32, BANDS * ROWS, np.uint32)[:, None]
_MIX = _random.integers(0, 2**63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, words_each: int) -> np.ndarray:
    """Distinct 64-bit hashes of the shingles; a shorter text is one shingle, no words give none."""
    words = text.lower().split()
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(h):
        return h
    size = min(words_each, len(h))
    found = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        found = (found ^ h[i:i + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return np.unique(found)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the MinHash signature."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), BLOCK):
        low = np.minimum(low, (short[at:at + BLOCK] * _FACTORS + _OFFSETS).min(axis=1))
    keys = ((low.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * _MIX).sum(axis=1, dtype=np.uint64)
    return ((keys ^ (keys >> np.uint64(31))) * _MIX[:, 0]).view(np.int64)


def _signed(docs: DataFrame, words_each: int) -> DataFrame:
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                rows = []
                for text in batch.column(1):
                    found = shingles(text.as_py() or b"", words_each)
                    rows.append((len(found), *((xxh3_128_digest(found.tobytes()), band_keys(found)) if len(found) else (None, None))))
                sizes, keys, bands = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "set_key", "bands"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(
        run, "id long, n_shingles long, set_key binary, bands array<long>")


def _sets(docs: DataFrame, words_each: int) -> DataFrame:
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0),
                    pa.array([shingles(t.as_py() or b"", words_each).view(np.int64) for t in batch.column(1)],
                             pa.list_(pa.int64()))], names=["id", "hashes"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(run, T.StructType([
        T.StructField("id", T.LongType()), T.StructField("hashes", T.ArrayType(T.LongType(), False))]))


def _confirmed(pairs: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-ids")
    sets = stored(_sets(join_sized(docs, ids, "id", max_rows=1_000_000), words_each), "near-sets")
    both = pairs.join(sets.toDF("b", "y"), "b").join(sets.toDF("a", "x"), "a").select(
        "a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("sum"))
    return both.filter(100 * F.col("shared") >= percent * (F.col("sum") - F.col("shared"))).select("a", "b")


def _with_centres(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes, with the centre of their bucket.

    The centre is the class that meets most others over all its buckets.  In a
    group of edited copies that is the text nearest to the original, which
    most copies resemble more than they resemble each other.
    """
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(members.join(sizes, "band"), "band-members")
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    ranked = members.join(met, "id")
    centres = ranked.groupBy("band").agg(F.max(F.struct("met", (-F.col("id")).alias("last"))).alias("top"))
    return stored(members.select("band", "id").join(
        centres.select("band", (-F.col("top.last")).alias("centre")), "band"), "band-centres")


def _open_pairs(members: DataFrame, found: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Pairs (a, b) of classes in different components that share a centre and may still be similar.

    At least one of them, say a, is not similar to the centre c.  Then a and b
    differ from c in common shingles, and in more than half of those in which b differs
    (corrected for the sizes of b and c): else b would be no nearer to a than c is.
    So one of these is among b's rarest differences.  Edited copies mostly
    differ from the original in shingles of their own, which join with nothing.
    """
    rows = members.join(found, F.col("id") == F.col("node"), "left").select(
        "band", "id", "centre", F.coalesce("component", "id").alias("component"))
    mixed = rows.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                     F.count("*").alias("n")).filter("lo < hi and n > 2")
    near = stored(rows.join(mixed, "band", "left_semi").select("id", "centre", "component").distinct(), "open-members")
    ids = stored(near.select(F.explode(F.array("id", "centre")).alias("id")).distinct(), "open-ids")
    sets = stored(_sets(join_sized(docs, ids, "id", max_rows=1_000_000), words_each), "open-sets")

    centres = near.filter("id = centre").select("centre", F.col("component").alias("centre_component"))
    own = near.filter("id <> centre").join(centres, "centre").join(sets.toDF("id", "x"), "id").join(sets.toDF("centre", "y"), "centre")
    differences = F.concat(F.array_except("x", "y"), F.array_except("y", "x"))
    # The number of common differences is above (differences + (100 - percent) / (100 + percent) * (size of c - size of b)) / 2.
    least = F.floor(((100 + percent) * F.col("differ") + (100 - percent) * (F.size("y") - F.size("x"))) / (2 * (100 + percent))) + 1
    listed = stored(own.withColumn("differences", differences).withColumn("differ", F.size("differences")).select(
        "centre", "id", "component", (F.col("component") != F.col("centre_component")).alias("apart"), "differ",
        F.size("x").alias("size"), (F.col("differ") - least + 1).alias("prefix"), F.explode("differences").alias("hash")),
        "open-differences")
    often = listed.groupBy("centre", "hash").agg(F.count("*").alias("often")).filter("often > 1")
    # Differences that no other member has come first in the order and need no place of their own.
    shared = listed.join(often, ["centre", "hash"]).withColumn("from_end", F.row_number().over(
        Window.partitionBy("centre", "id").orderBy(F.desc("often"), F.desc("hash"))))
    shared = stored(shared.withColumn("place", F.col("differ") - F.col("from_end") + 1), "open-shared")

    def side(name: str) -> DataFrame:
        return shared.select("centre", "hash", *[F.col(c).alias(f"{c}_{name}") for c in (
            "id", "component", "apart", "differ", "size", "prefix", "place", "from_end")])

    limit = (100 - percent) / (100 + percent) * (F.col("size_a") + F.col("size_b")) + 1e-6
    enough = 2 * F.least("from_end_a", "from_end_b") >= F.col("differ_a") + F.col("differ_b") - limit
    pairs = side("a").filter("apart_a").join(side("b").filter("place_b <= prefix_b"), ["centre", "hash"]).filter(
        (F.col("component_a") != F.col("component_b")) & enough)
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_each: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept): the near-duplicate group of every row.

    Words are lower-cased in ASCII.  A text shorter than a shingle is one
    shingle; texts without words (also NULL) are linked with nothing.  The
    component is named by its smallest id, and that document is kept.  Ids
    are integers and should be unique; repeated ids share a component.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signed(docs, words_each), "signatures")
    classes = stored(signed.filter("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("id", "bands")).alias("first")).select("set_key", "first.*"), "set-classes")
    members = _with_centres(classes.select("id", F.explode("bands").alias("band")))
    tried = stored(members.select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b"))
                   .filter("a < b").distinct(), "near-pairs")
    links = stored(_confirmed(tried, docs, words_each, percent), "near-links")
    found = stored(components(links), "near-components")
    rest = _open_pairs(members, found, docs, words_each, percent).join(tried, ["a", "b"], "left_anti")
    more = stored(_confirmed(stored(rest, "open-pairs"), docs, words_each, percent), "open-links")
    if more.limit(1).count():
        found = stored(components(links.unionByName(more)), "near-components")

    groups = classes.select("set_key", "id").join(found, F.col("id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    return signed.join(groups, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
