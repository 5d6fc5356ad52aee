"""Token files: Parquet list columns in document order that can be read selectively.

Ids are dictionary-encoded in small row groups with page indexes, so a reader
can fetch the lengths and offsets alone, or the tokens of a range of documents.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.llm.chunk_cache import ChunkIds
from servicelens.llm.common import join_sized, stored

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10


def _byte_coder(tokenizer_json: str) -> ChunkIds:
    """Chunk lookup over a byte-level tokenizer file; special strings are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    # Byte-level vocabularies write each byte as one character.
    width = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        width[i] = len(token)

    def learn(new: list[str]) -> list[bytes]:
        # Chunks led by white space can be encoded in one string and cut apart by byte lengths.
        led = [c for c in new if c[0].isspace() and not c[-1].isspace()]
        ids = np.array(tokenizer.encode_batch_fast(["".join(led)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum([len(c.encode()) for c in led])
        cuts = (4 * np.searchsorted(np.cumsum(width[ids]), ends) + 4).tolist()
        joined = ids.tobytes()
        known = {c: joined[a:b] for c, a, b in zip(led, [0, *cuts], cuts)}
        return [known[c] if c in known else
                np.array(tokenizer.encode(c, add_special_tokens=False).ids, "<u4").tobytes() for c in new]

    return ChunkIds(learn)


_CODERS: dict[str, ChunkIds] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write one row per document in ascending id order to a new Parquet folder.

    Columns: the id, ``part`` (number of the file), ``part_start`` (tokens
    before the document in its file), ``n_tokens`` and ``tokens``.  Every
    document ends with ``end_id``; a NULL or empty text holds that id alone.
    NULL ids come first; rows with equal ids are ordered by text hash.  Other
    columns are ignored.
    """
    id_type = docs.schema[id_col].dataType
    fields = [("id", id_type), ("part_start", T.LongType()), ("n_tokens", T.LongType()),
              ("tokens", T.ArrayType(T.IntegerType(), False))]
    tail = np.array([end_id], "<u4").tobytes()

    def run(batches):
        if tokenizer_path not in _CODERS:
            with open(tokenizer_path, encoding="utf-8") as lines:
                _CODERS[tokenizer_path] = _byte_coder(lines.read())
        coder, start = _CODERS[tokenizer_path], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids = [i + tail for i in coder.encode(batch.column(1).to_pylist())]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                                  pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(start + ends - sizes), pa.array(sizes), tokens],
                    names=[name for name, _ in fields])
                start += int(ends[-1])

    ordered = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
               .withColumn("_tie", F.xxhash64("text"))
               .repartitionByRange("id", "_tie").sortWithinPartitions("id", "_tie").select("id", "text"))
    (ordered.mapInArrow(run, T.StructType([T.StructField(n, t) for n, t in fields]))
     .withColumn("part", F.spark_partition_id())
     .withColumnRenamed("id", id_col)
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.enable.dictionary", "true").option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder with ``start``: tokens of all documents before each one.

    Only the columns that a caller selects are read from the files.
    """
    rows = spark.read.parquet(path)
    sizes = stored(rows.groupBy("part").agg(F.sum("n_tokens").alias("_size")), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return (join_sized(rows, stored(starts, "token-starts"), "part")
            .withColumn("start", F.col("_before") + F.col("part_start"))
            .drop("part", "part_start", "_before"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the CRC-32 of each row's ids as 32-bit integers instead of the ids."""
    import zlib

    kept = [f for f in tokens.schema.fields if f.name != "tokens"]

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index("tokens")
            sums = [zlib.crc32(ids.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
                    for ids in batch.column(at)]
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())],
                                             names=[*(f.name for f in kept), "ids_crc32"])

    return tokens.mapInArrow(run, T.StructType([*kept, T.StructField("ids_crc32", T.LongType())]))
