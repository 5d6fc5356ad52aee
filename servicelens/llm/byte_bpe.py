"""Byte-level BPE by prefix dynamic programming.

For every byte prefix of a piece there is exactly one token that can end its
encoding: the one that fits the last token of the prefix before it.  Storing
that token per prefix gives the ids by walking back from the end.  Bytes can
be appended without touching earlier entries, and after an edit only the
entries near it are computed again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.llm.chunk_cache import SPLIT_PATTERN, ChunkIds

#: Bytes of output that a Python worker gathers before it hands a batch on.
BATCH_BYTES = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """The merge rules behind a rank table and the test whether two tokens may be neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: Length of the longest token by its last three bytes.
        self.reach: dict[bytes, int] = {}
        for token in sorted(ranks, key=len):
            self.reach[token[-3:]] = len(token)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if len(token) > 1:
                parts = self._merge(token, rank)
                if len(parts) == 2:
                    self.halves[rank] = parts[0], parts[1]
                    self.merged[parts[0], parts[1]] = rank
        self._fits: dict[tuple[int, int], bool] = {}

    def _merge(self, data: bytes, below: int) -> list[int]:
        """Ids after all merges of ranks under ``below``, lowest rank first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together gives back exactly these two.

        Undo the merges of both tokens, latest first.  At each step the parts
        that touch at the border must not have a merge that would have come
        before the step just undone.
        """
        key = left, right
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) > 300_000:
                self._fits.clear()
            known = self._fits[key] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        until = float("inf")
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < until:
                return False
            undo_left, undo_right = left in self.halves, right in self.halves
            if undo_left and (left > right or not undo_right):
                # A merge of equal rank further right runs after this one.
                until, left = left, self.halves[left][1]
            elif undo_right:
                until, right = right + 1, self.halves[right][0]
            else:
                return True


class PrefixTokens:
    """The last token of every prefix of one piece, with exact appends and edits."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs = pairs
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        start = len(self.data)
        self.data += more
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._ending(end))

    def become(self, data: bytes) -> None:
        """Change to other bytes, keeping the entries of the common beginning."""
        shared = len(os.path.commonprefix([self.data, data]))
        self.data = self.data[:shared]
        del self.last[shared:]
        self.append(data[shared:])

    def _ending(self, end: int) -> int:
        ranks, fits, data, last = self.pairs.ranks, self.pairs.fits, self.data, self.last
        reach = self.pairs.reach.get(data[max(0, end - 3):end], 2)
        for begin in range(max(0, end - reach), end):
            token = ranks.get(data[begin:end])
            if token is not None and (begin == 0 or fits(last[begin - 1], token)):
                return token
        raise ValueError("a byte is missing from the rank table")

    def replace(self, begin: int, end: int, new: bytes) -> int:
        """Replace ``data[begin:end]``; returns the number of prefixes computed again.

        Entries before the edit stay.  After it, once as many entries in a row
        as the longest token has bytes agree with the old ones, all later
        entries agree too and are kept.
        """
        old, tail = self.last[end:], self.data[end:]
        self.data, self.last = self.data[:begin], self.last[:begin]
        self.append(new)
        self.data += tail
        same = done = 0
        for token in old:
            if same >= self.pairs.longest:
                break
            self.last.append(self._ending(len(self.last) + 1))
            same = same + 1 if self.last[-1] == token else 0
            done += 1
        self.last += old[done:]
        return len(new) + done

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.pairs.token[out[-1]])
        return out[::-1]


class TextCoder:
    """Encodes whole texts: split pattern, then a prefix table for each distinct piece."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.pairs = BytePairs(ranks)
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.chunks = ChunkIds(self._learn)

    def _learn(self, new: list[str]) -> list[bytes]:
        split = [self.pieces(chunk) for chunk in new]
        known: dict[str, bytes] = {}
        # In sorted order most pieces share the beginning of the one before.
        table = PrefixTokens(self.pairs)
        for piece in sorted(set().union(*split)):
            data = piece.encode()
            ids = self.pairs.ranks.get(data)
            if ids is None:
                table.become(data)
            known[piece] = np.array(table.ids() if ids is None else [ids], "<u4").tobytes()
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        return self.chunks.encode(texts)


_CODERS: dict[str, TextCoder] = {}


def _coder(path: str) -> TextCoder:
    """One coder for each worker process, which serves many tasks."""
    if path not in _CODERS:
        _CODERS[path] = TextCoder(read_ranks(path))
    return _CODERS[path]


@cache
def _tokens(path: str) -> dict[int, bytes]:
    """Tokens by id, once for each worker process; decoding needs no merge rules."""
    return {rank: token for token, rank in read_ranks(path).items()}


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH_BYTES``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= BATCH_BYTES or len(held) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)],
                                             schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)],
                                         schema=schema)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(id, ids): the whole text of every row as little-endian unsigned 32-bit token ids.

    NULL and empty texts give empty ``ids``; repeated rows and NULL ids stay
    rows of their own.  Other columns of ``docs`` are ignored.  ``ranks_path``
    must be readable on every executor.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("ids", T.BinaryType())])

    def run(batches):
        coder = _coder(ranks_path)
        out = None
        for batch in batches:
            out = pa.schema([("id", batch.schema.field(0).type), ("ids", pa.binary())])
            rows = zip(batch.column(0).to_pylist(), coder.encode(t.as_py() for t in batch.column(1)))
            yield from in_batches(rows, out, lambda row: len(row[1]))

    encoded = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    return encoded.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ids stand for."""
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches):
        token = _tokens(ranks_path).__getitem__
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            texts = [b"".join(map(token, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)
