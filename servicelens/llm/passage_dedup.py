"""Remove long passages that occur more than once, found in a graph of word k-mers.

Sampled k-mers (the smallest hash in each stretch of a text) are nodes;
an edge leads to the next sampled k-mer of the same text.  Where every
occurrence of a node has the same successor, and that one the same
predecessor, the edges compact to one path, and its whole span repeats
wherever it occurs.  Spans that reach beyond a path are checked exactly by
their words, at their coordinates in the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from servicelens.llm.common import join_sized, stored

_U = np.uint64
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def kmer_words(span: int) -> int:
    """So long that neighbouring sampled k-mers of a text leave no word between them."""
    return span // 2 + 1


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), _U, len(words))


def _runs(h: np.ndarray, size: int, base: int = _BASES[0]) -> np.ndarray:
    """A hash for every ``size`` consecutive words, built by doubling."""
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    total, done, power, block = np.zeros(n, _U), 0, h, 1
    while True:
        if size & block:
            total = (total ^ power[done:done + n]) * _U(base)
            total ^= total >> _U(32)
            done += block
        if 2 * block > size:
            return total
        power = (power[:-block] * _U(base) ^ (power[block:] >> _U(31))) * _U(_BASES[1]) + power[block:]
        block *= 2


def _least(x: np.ndarray, size: int, combine=np.minimum) -> np.ndarray:
    """Minimum (or maximum) of every ``size`` consecutive entries, by doubling."""
    block = 1
    while 2 * block <= size:
        x = combine(x[:-block], x[block:])
        block *= 2
    return combine(x[:len(x) - (size - block)], x[size - block:]) if size > block else x


def sampled(h: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of k-mers that are smallest in some span; every span holds one."""
    if len(h) < span:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    kmers, width = _runs(h, kmer_words(span)), span - kmer_words(span) + 1
    low = _least(kmers, width)
    edge = np.zeros(width - 1, _U)
    at = np.flatnonzero(_least(np.concatenate([edge, low, edge]), width, np.maximum) == kmers)
    return at, kmers[at]


def _nodes(texts: DataFrame, span: int) -> DataFrame:
    """(row, at, kmer, before, after); ``before`` and ``after`` name the neighbours and their distance."""
    def run(batches):
        for batch in batches:
            rows, places, kmers, before, after = [], [], [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                at, found = sampled(_word_hashes(text.as_py().split()), span)
                if len(at):
                    joined = ((found[:-1] * _U(3) ^ found[1:]) * _U(_BASES[1]) + np.diff(at).astype(_U)) * _U(_BASES[0])
                    edge = (joined >> _U(33)).astype(np.int32) | 1
                    rows.append(np.full(len(at), row, np.int64))
                    places.append(at.astype(np.int32))
                    kmers.append(found.view(np.int64))
                    before += [[0], edge]
                    after += [edge, [0]]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(t)) for c, t in (
                        (rows, np.int64), (places, np.int32), (kmers, np.int64), (before, np.int32), (after, np.int32))],
                    names=["row", "at", "kmer", "before", "after"])

    return texts.select("row", F.col("text").cast("binary")).mapInArrow(
        run, "row long, at int, kmer long, before int, after int")


def _paths(marks: list[dict], kmer: int) -> np.ndarray:
    """Start and end (exclusive) of each compacted path of a text."""
    at = np.array([m["at"] for m in marks], np.int64)
    solid = np.array([m["one_after"] for m in marks][:-1], bool) & np.array([m["one_before"] for m in marks][1:], bool)
    first = np.concatenate([[True], ~solid])
    last = np.concatenate([~solid, [True]])
    return np.stack([at[first], at[last] + kmer])


def _settled(marks: list[dict], n: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """For each span start: whether a path proves it repeated, and whether it needs a check."""
    windows, kmer = n - span + 1, kmer_words(span)
    proven, near = np.zeros(windows + 1, np.int64), np.zeros(windows + 1, np.int64)
    for start, end in _paths(marks, kmer).T:
        if end - start >= span:
            proven[start] += 1
            proven[end - span + 1] -= 1
    for m in marks:
        near[max(0, m["at"] + kmer - span)] += 1
        near[min(windows, m["at"] + 1)] -= 1
    proven = np.cumsum(proven[:-1]) > 0
    return proven, (np.cumsum(near[:-1]) > 0) & ~proven


def _open_spans(marked: DataFrame, span: int) -> DataFrame:
    """(row, at, x, y): 128-bit hashes of the spans that hold a repeated k-mer outside a path."""
    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                out = []
                for row, text, marks in zip(*(c.to_pylist() for c in whole.slice(start, 500).columns)):
                    h = _word_hashes(text.split())
                    at = np.flatnonzero(_settled(marks, len(h), span)[1])
                    out.append((np.full(len(at), row, np.int64), at.astype(np.int32),
                                _runs(h, span)[at].view(np.int64),
                                _runs(h ^ (h << _U(7)), span, _BASES[1])[at].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 names=["row", "at", "x", "y"])

    return marked.select("row", F.col("text").cast("binary"), "marks").mapInArrow(
        run, "row long, at int, x long, y long")


def _cut(marked: DataFrame, span: int) -> DataFrame:
    """(id, n_words, n_removed, text) of texts with ``marks`` and ``starts`` of repeated spans."""
    schema = f"id {marked.schema['id'].dataType.simpleString()}, n_words long, n_removed long, text binary"

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch, out = whole.slice(start, 500), []
                for text, marks, starts in zip(*(c.to_pylist() for c in batch.columns[1:])):
                    words = text.split()
                    repeated = _settled(marks, len(words), span)[0]
                    repeated[starts or []] = True
                    change = np.zeros(len(words) + 1, np.int64)
                    change[:len(repeated)] += repeated
                    change[span:] -= repeated
                    keep = np.cumsum(change[:-1]) == 0
                    out.append((len(words), int(len(words) - keep.sum()),
                                b" ".join([words[i] for i in np.flatnonzero(keep)])))
                counts, removed, texts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(texts, pa.binary())], names=["id", "n_words", "n_removed", "text"])

    return marked.select("id", F.col("text").cast("binary"), "marks", "starts").mapInArrow(run, schema)


def _unchanged(docs: DataFrame) -> DataFrame:
    text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return docs.select("id", text.alias("text")).select(
        "id", F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", " "))).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_removed"), F.col("text").cast("binary").alias("text"))


def remove_repeated_passages(docs: DataFrame, span: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, text): each text without words of repeated passages.

    A word goes if any ``span`` consecutive words that hold it also start
    somewhere else, in another row or the same one; all copies go.  ``text``
    has the remaining words, as UTF-8 bytes, joined by one space.  NULL texts
    have no words.  Rows that repeat an id and text repeat each other's words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("id", "text"))
    nodes = stored(_nodes(texts, span), "kmer-nodes")
    repeated = nodes.groupBy("kmer").agg(
        F.count("*").alias("n"), (F.min("before") == F.max("before")).alias("one_before"),
        (F.min("after") == F.max("after")).alias("one_after")).filter("n > 1").drop("n")
    marks = stored(nodes.join(repeated, "kmer").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("at", "one_before", "one_after"))).alias("marks")), "kmer-marks")
    touched = stored(marks.select("row"), "marked-rows")
    marked = join_sized(texts, touched, "row", "left_semi", max_rows=1_000_000).join(marks, "row")
    spans = stored(_open_spans(marked, span), "open-spans")
    again = spans.groupBy("x", "y").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    starts = spans.join(again, ["x", "y"]).groupBy("row").agg(F.collect_set("at").alias("starts"))
    plain = join_sized(texts, touched, "row", "left_anti", max_rows=1_000_000)
    return _cut(marked.join(starts, "row", "left"), span).unionByName(_unchanged(plain)).withColumnRenamed("id", id_col)
