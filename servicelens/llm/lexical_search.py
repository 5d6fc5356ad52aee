"""Ranked lexical search: the documents whose words match each item best.

Every document is read once and reduced to the counts of the items' terms.  For
each item, the documents of a block are grouped by their presence mask, the set
of the item's terms that they hold.  A mask bounds the score of its documents, so
masks are evaluated from the highest bound down, until no other can reach the
item's best list.  Only the best documents of each task are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.common import stored

#: Bytes of terms to themselves, A-Z to lower case, all others to a space.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Items are searched together while they have at most so many terms in total.
PASS_TERMS = 20_000
#: Scores of terms in documents that a task holds at once.
BLOCK_SCORES = 8 << 20


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_TERM_BYTES).split()


def _passes(items: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The items with their distinct terms, in groups of about ``PASS_TERMS`` terms."""
    held, size = [], 0
    for row in items.toLocalIterator():
        found = sorted({t for text in row["texts"] for t in terms(text)})
        if found:
            if held and size + len(found) > PASS_TERMS:
                yield held
                held, size = [], 0
            held.append((row["id"], found))
            size += len(found)
    if held:
        yield held


def _postings(docs: DataFrame, place_of: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts): the length of each text that has terms, and its counts of the wanted terms."""
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    found = terms(text.as_py())
                    if found:
                        counts = [(place_of[t], c) for t, c in Counter(found).items() if t in place_of]
                        rows.append((doc, len(found), *(zip(*counts) if counts else ((), ()))))
                ids, sizes, places, counts = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())),
                    pa.array(counts, pa.list_(pa.int32()))], names=["id", "n", "terms", "counts"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(
        run, "id long, n long, terms array<int>, counts array<int>")


class BestList:
    """The ``k`` highest-scoring documents of one item so far; equal scores by ascending id."""

    def __init__(self, k: int):
        self.k = k
        self.ids = self.scores = np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document must reach to enter the list."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least()
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def evaluate_masks(scores: np.ndarray, highest: np.ndarray, ids: np.ndarray, best: BestList) -> int:
    """Enter the documents of a block into ``best``; returns how many were evaluated.

    ``scores`` holds what each of the item's terms (rows) adds to each document
    (columns), and ``highest`` the most that each term adds to any of them.
    """
    bits = np.packbits(scores > 0, axis=0)
    wide = np.zeros((-(-len(bits) // 8) * 8, bits.shape[1]), np.uint8)
    wide[:len(bits)] = bits
    keys = np.ascontiguousarray(wide.T).view(np.uint64 if len(wide) == 8 else np.dtype((np.void, len(wide)))).ravel()
    masks, mask_of, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    present = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(scores))
    bounds = present.astype(np.int64) @ highest
    order = np.argsort(-bounds, kind="stable")
    documents = np.argsort(np.argsort(order)[mask_of], kind="stable")
    ends, bounds = np.cumsum(sizes[order]), bounds[order]
    at = done = 0
    while at < len(order) and bounds[at] >= best.least():
        # At least as many documents as the list holds, and more each time.
        to = min(int(np.searchsorted(ends, max(2 * done, best.k))) + 1, len(order))
        to = max(at + 1, min(to, int(np.searchsorted(-bounds, -best.least(), side="right"))))
        chosen = documents[done:ends[to - 1]]
        best.add(ids[chosen], scores[:, chosen].sum(axis=0))
        at, done = to, int(ends[to - 1])
    return done


def _search(docs: DataFrame, items: list[tuple[object, list[bytes]]], k: int) -> DataFrame:
    """(item, id, score): candidates for the best list of each item, numbered by its place in ``items``."""
    vocabulary = sorted({t for _, found in items for t in found})
    place_of = {t: i for i, t in enumerate(vocabulary)}
    asked = [np.array([place_of[t] for t in found]) for _, found in items]
    postings = stored(_postings(docs, place_of), "postings")
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in held:
        weights[row["term"]] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    block = max(64, BLOCK_SCORES // len(vocabulary))

    def run(batches):
        best = [BestList(k) for _ in asked]
        for whole in batches:
            for at in range(0, whole.num_rows, block):
                batch = whole.slice(at, block).filter(pc.is_valid(whole.slice(at, block).column(0)))
                ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                spread = 50 + np.array([50 * int(s) * n_docs // n_terms for s in sizes], np.int64)
                doc = np.repeat(np.arange(len(ids)), pc.list_value_length(batch.column(2)).to_numpy())
                term, count = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
                scores = np.zeros((len(vocabulary), len(ids)), np.int64)
                scores[term, doc] = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * spread[doc]))
                highest = scores.max(axis=1, initial=0)
                for wanted, so_far in zip(asked, best):
                    if highest[wanted].sum() >= so_far.least():
                        evaluate_masks(scores[wanted], highest[wanted], ids, so_far)
        for item, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), item)), pa.array(found.ids),
                                                  pa.array(found.scores)], names=["item", "id", "score"])

    return postings.mapInArrow(run, "item long, id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``k`` highest-scoring documents of each item, best first.

    A term of the item that occurs ``tf`` times in a document adds a weight for its
    rarity times ``tf / (tf + m / 50)``, where ``m`` grows with the document's
    length, all in whole numbers.  Documents that hold none of the terms are not
    returned.  Equal scores are ranked by id.

    NULL and empty texts have no terms.  Documents count in the statistics whatever
    their id, but those without one are not returned.  Items that share an id, or
    have none, are searched as one.  The items are read in groups of bounded
    size, each of which is one pass over the documents.
    """
    spark = docs.sparkSession
    item_type = items.schema[item_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.groupBy(F.col(item_col).alias("id")).agg(F.collect_list(item_text_col).alias("texts"))
    found = spark.createDataFrame([], f"{item_col} {item_type}, id long, score long")
    for group in _passes(items):
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], f"item long, {item_col} {item_type}")
        found = found.unionByName(_search(docs, group, k).join(F.broadcast(names), "item").drop("item"))
    best = Window.partitionBy(item_col).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        item_col, "rank", F.col("id").alias(id_col), "score")
