"""Character n-gram language models with interpolated back-off.

One model per (task, class) is a table of counts ``(task, class, context,
symbol, n)`` plus the number of training texts per class.  A text is padded
with a boundary symbol at both ends; every symbol after the first boundary
is predicted from up to n-1 preceding symbols:

    P(x|h) = (count(h,x) + L*D(h)*P(x|h')) / (N(h) + L*D(h))
    P(x|h) = P(x|h')                 when N(h) = 0
    P(x|'') backs off to 1/65535

with N(h) the total count after h, D(h) the distinct symbols after h, h' the
context without its oldest symbol and L the order.  The class prior is
(examples + 1) / (all examples + number of classes), and the posterior is a
softmax of the log joint probabilities over the classes of a task.

A model is stored packed: one row for each class and gram length, with all
grams of that length in one string and their counts beside it.  Fitting counts the
grams where the texts are, so only such rows are shuffled.  Scoring is a block
grid (see ``grid``): texts and classes are cut into blocks, each co-group builds
the texts' n-gram count matrix and the classes' log-probability matrix piece by
piece with numpy, and one matrix product yields every log joint of a piece.  Only
the best classes of each text and a normaliser leave the task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.functions import BOUNDARY
from servicelens.operators.grid import assign_block, block_count

UNSEEN_SYMBOL = 1.0 / 65535.0
_SHIFT = 21  # code points fit in 21 bits


#: Groups in which the counts of a task's classes are merged, and entries of a matrix while scoring.
_MERGE_GROUPS, _MATRIX_ENTRIES = 1024, 2**23
_GRAMS = "task string, class string, length int, grams string, n array<bigint>"


@dataclass(frozen=True)
class CharLanguageModel:
    """Packed gram counts of a fitted model and the order of each task."""

    grams: DataFrame      # task, class, length, grams, n
    examples: DataFrame   # task, class, examples
    orders: dict

    @property
    def counts(self) -> DataFrame:
        """One row for each gram of a class: task, class, context, symbol, n."""
        return _unpacked(self.grams)

    def table(self) -> DataFrame:
        """The counts with the training texts of their class."""
        # Joined while packed: a class has a few rows then, not one for each gram.
        return _unpacked(self.grams.join(self.examples, ["task", "class"]), "examples")

    def persist(self) -> "CharLanguageModel":
        return CharLanguageModel(self.grams.persist(), self.examples.persist(), self.orders)


def _unpacked(packed: DataFrame, *more: str) -> DataFrame:
    """One row for each gram of packed counts, with the columns ``more`` of its class."""
    each = F.regexp_extract_all("grams", F.concat(F.lit("(?s)(.{"), "length", F.lit("})")), F.lit(1))
    rows = packed.select("task", "class", "length", F.explode(F.arrays_zip(each.alias("g"), F.col("n"))).alias("c"), *more)
    return rows.select("task", "class", F.expr("substring(c.g, 1, length - 1)").alias("context"),
                       F.expr("substring(c.g, length, 1)").alias("symbol"), "c.n", *more)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _packed(labels: list[tuple[str, str]], owner: np.ndarray, grams: np.ndarray, n: np.ndarray | None) -> pa.RecordBatch:
    """Sums of ``n`` (None: one each) by label and gram, packed into a row for each label.

    ``owner`` has the label number of each row of ``grams``, which holds code points.
    """
    length = grams.shape[1]
    if length <= 3:
        keys = sum(grams[:, i].astype(np.int64) << _SHIFT * (length - 1 - i) for i in range(length))
        _, first, number = np.unique(keys, return_index=True, return_inverse=True)
        distinct = grams[first]
    else:
        distinct, number = np.unique(grams, axis=0, return_inverse=True)
    flat = owner * max(1, len(distinct)) + number.reshape(-1)
    if n is None:
        found, total = np.unique(flat, return_counts=True)
    else:
        found, place = np.unique(flat, return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, place, n)
    of, gram = np.divmod(found, max(1, len(distinct)))
    used, start = np.unique(of, return_index=True)
    ends = [*start, len(found)]
    codes = distinct[gram].astype("<u4")
    return pa.RecordBatch.from_arrays([
        pa.array([labels[i][0] for i in used], pa.string()), pa.array([labels[i][1] for i in used], pa.string()),
        pa.array(np.full(len(used), length), pa.int32()),
        pa.array([codes[a:b].tobytes().decode("utf-32-le") for a, b in zip(ends, ends[1:])], pa.string()),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(total, pa.int64())),
    ], names=["task", "class", "length", "grams", "n"])


def _count_grams(texts: list[str], labels: list[list[dict]], order: int):
    """Packed counts of all substrings of 1 to ``order`` symbols of the padded texts, by label.

    The first boundary symbol is never predicted, so it is no gram of its own.
    """
    padded = [BOUNDARY + text + BOUNDARY for text in texts]
    sizes = np.array([len(t) for t in padded], np.int64)
    codes = _code_points("".join(padded))
    within = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    numbers = {}
    owner = np.array([numbers.setdefault((x["task"], x["class"]), len(numbers)) for own in labels for x in own], np.int64)
    text = np.repeat(np.arange(len(texts)), [len(own) for own in labels])
    for length in range(1, order + 1):
        last = np.flatnonzero(within >= max(1, length - 1))
        grams = np.stack([codes[last - length + 1 + i] for i in range(length)], axis=1)
        held = np.maximum(sizes - max(1, length - 1), 0)
        start, copies = (np.cumsum(held) - held)[text], held[text]
        taken = np.arange(copies.sum()) + np.repeat(start - (np.cumsum(copies) - copies), copies)
        yield _packed(list(numbers), np.repeat(owner, copies), grams[taken], None)


def _merge_grams(group: pa.Table) -> pa.Table:
    """One row for each label of a group of packed counts of one length."""
    numbers = {}
    owner = [numbers.setdefault(x, len(numbers)) for x in zip(group["task"].to_pylist(), group["class"].to_pylist())]
    n = group["n"].combine_chunks()
    sizes = n.value_lengths().to_numpy(zero_copy_only=False)
    grams = _code_points("".join(group["grams"].to_pylist())).reshape(-1, group["length"][0].as_py())
    return pa.Table.from_batches([_packed(list(numbers), np.repeat(owner, sizes), grams, n.flatten().to_numpy(zero_copy_only=False))])


def char_lm_fit(texts: DataFrame, labels: DataFrame | str, id_col: str, text_col: str,
                order: int, tasks: list[str] | None = None) -> CharLanguageModel:
    """Fit the tasks in ``labels`` that share one text per id.

    ``labels`` is a table (id, task, class) or, where they come from the same rows as
    the texts, an array column of ``texts`` with (task, class), which needs no join.
    Each text meets all its labels at once, so several models over the same text
    cost one pass over the characters.  Texts without an id add no grams.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    if isinstance(labels, str):
        rows = texts.filter(F.col(id_col).isNotNull() & (F.size(labels) > 0)).select(text, F.col(labels).alias("labels"))
        labels = texts.select(F.inline(labels))
    else:
        own = labels.groupBy(id_col).agg(F.collect_list(F.struct("task", "class")).alias("labels"))
        rows = texts.select(id_col, text).join(own, id_col).select("text", "labels")

    def count(batches):
        for batch in batches:
            if batch.num_rows:
                yield from _count_grams(batch.column(0).to_pylist(), batch.column(1).to_pylist(), order)

    parts = rows.mapInArrow(count, _GRAMS)
    group = F.pmod(F.xxhash64("class"), F.lit(_MERGE_GROUPS)).alias("merged")
    grams = parts.groupBy("task", "length", group).applyInArrow(_merge_grams, _GRAMS)
    examples = labels.groupBy("task", "class").agg(F.count("*").alias("examples"))
    if tasks is None:
        tasks = [r["task"] for r in labels.select("task").distinct().collect()]
    return CharLanguageModel(grams, examples, {t: order for t in tasks})


def union_models(*models: CharLanguageModel) -> CharLanguageModel:
    grams, examples, orders = None, None, {}
    for m in models:
        grams = m.grams if grams is None else grams.unionByName(m.grams)
        examples = m.examples if examples is None else examples.unionByName(m.examples)
        orders.update(m.orders)
    return CharLanguageModel(grams, examples, orders)


# ----------------------------------------------------------------------------
# Scoring


def _text_keys(text: str, order: int) -> np.ndarray:
    """One key per predicted symbol: (preceding symbol << 21 | symbol) or the symbol."""
    c = _code_points(BOUNDARY + text + BOUNDARY).astype(np.int64)
    if order == 1:
        return c[1:]
    return (c[:-1] + 1) << _SHIFT | c[1:]


def _dense_counts(rows: np.ndarray, cols: np.ndarray, weights: np.ndarray, n_rows: int,
                  n_cols: int) -> np.ndarray:
    """Sum of ``weights`` per (row, col) as a dense matrix."""
    flat = np.bincount(rows * n_cols + cols, weights=weights, minlength=n_rows * n_cols)
    return flat.reshape(n_rows, n_cols)


def _log_probabilities(keys: np.ndarray, single: tuple, double: tuple | None, size: int, order: int) -> np.ndarray:
    """log P of each text key under ``size`` classes, given as (class, key, n) of their grams of one and two symbols."""
    L = float(order)

    def lookup(wanted: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(wanted, given), len(wanted) - 1)
        return place, wanted[place] == given

    # Level 0: P0[c, x] over the symbols of the keys.
    xs, x_of_key = np.unique(keys & ((1 << _SHIFT) - 1), return_inverse=True)
    of, symbol, n = single
    N0 = np.bincount(of, weights=n, minlength=size)
    D0 = np.bincount(of, minlength=size).astype(float)
    place, found = lookup(xs, symbol)
    seen = _dense_counts(of[found], place[found], n[found], size, len(xs))
    with np.errstate(divide="ignore", invalid="ignore"):
        P0 = (seen + (L * D0 * UNSEEN_SYMBOL)[:, None]) / (N0 + L * D0)[:, None]
    P = np.where((N0 > 0)[:, None], P0, UNSEEN_SYMBOL)[:, x_of_key]
    if order == 2:
        of, gram, n = double
        hs, h_of_key = np.unique(keys >> _SHIFT, return_inverse=True)
        place, found = lookup(hs, gram >> _SHIFT)
        Nh = _dense_counts(of[found], place[found], n[found], size, len(hs))[:, h_of_key]
        Dh = _dense_counts(of[found], place[found], np.ones(found.sum()), size, len(hs))[:, h_of_key]
        place, found = lookup(keys, gram)
        seen = _dense_counts(of[found], place[found], n[found], size, len(keys))
        with np.errstate(divide="ignore", invalid="ignore"):
            P = np.where(Nh > 0, (seen + L * Dh * P) / (Nh + L * Dh), P)
    return np.log(P)


def score_block(texts: pd.DataFrame, model: pd.DataFrame, order: int, keep: int | None) -> pd.DataFrame:
    """Log joints of a block of texts against a block of classes of one task.

    ``model`` rows: class, length, grams, n, examples, all_examples, n_classes.
    Returns the best ``keep`` classes of each text (all when None) by log joint at nine
    decimals, then class.  The first row of a text has the block's log-sum-exp, the others
    -inf.  Matrices are built for some of the texts and classes at a time.
    """
    if order not in (1, 2):
        raise ValueError("scoring supports orders 1 and 2")
    classes, numbers = np.unique(model["class"].to_numpy(dtype=object).astype(str), return_inverse=True)
    stats = model.drop_duplicates("class").sort_values("class")
    log_prior = np.log((stats["examples"].to_numpy(float) + 1.0)
                       / (stats["all_examples"].to_numpy(float) + stats["n_classes"].to_numpy(float)))
    sides = []
    for length in range(1, order + 1):
        own = np.flatnonzero(model["length"].to_numpy() == length)
        own = own[np.argsort(numbers[own], kind="stable")]
        codes = _code_points("".join(model["grams"].iloc[own])).reshape(-1, length).astype(np.int64)
        of = np.repeat(numbers[own], [len(n) for n in model["n"].iloc[own]])
        key = codes[:, 0] if length == 1 else (codes[:, 0] + 1) << _SHIFT | codes[:, 1]
        sides.append((of, key, np.concatenate([*model["n"].iloc[own], np.zeros(0)]).astype(float)))

    per_text = [_text_keys(t, order) for t in texts["text"]]
    keys, inverse = np.unique(np.concatenate(per_text), return_inverse=True)
    ends = np.cumsum([0, *(len(k) for k in per_text)])
    ids = texts["id"].to_numpy()
    step = max(1, _MATRIX_ENTRIES // len(keys))
    take = len(classes) if keep is None else min(keep, len(classes))
    best = np.zeros((len(ids), 0), np.int64)
    joints, total = np.zeros((len(ids), 0)), np.full(len(ids), -np.inf)
    for c in range(0, len(classes), step):
        size = min(step, len(classes) - c)
        cut = [[x[slice(*np.searchsorted(of, (c, c + size)))] for x in (of - c, key, n)] for of, key, n in sides]
        log_p = _log_probabilities(keys, cut[0], cut[-1], size, order)
        best_now = np.zeros((len(ids), min(take, best.shape[1] + size)), np.int64)
        joints_now = np.zeros(best_now.shape)
        held = max(1, _MATRIX_ENTRIES // max(len(keys), size))
        for t in range(0, len(ids), held):
            some = slice(t, min(t + held, len(ids)))
            rows = np.repeat(np.arange(some.stop - t), np.diff(ends[t:some.stop + 1]))
            used = inverse[ends[t]:ends[some.stop]]
            joint = _dense_counts(rows, used, np.ones(len(used)), some.stop - t, len(keys)) @ log_p.T + log_prior[c:c + size]
            top = joint.max(axis=1)
            total[some] = np.logaddexp(total[some], top + np.log(np.exp(joint - top[:, None]).sum(axis=1)))
            if take < size:
                # Whatever may round to the value at the cut stays, so that ties go by class.
                least = np.partition(joint, size - take, axis=1)[:, size - take]
                near = joint >= least[:, None] - 1e-8
                width = near.sum(axis=1).max()
                number = np.argpartition(-joint, width - 1, axis=1)[:, :width]
                joint = np.take_along_axis(joint, number, axis=1)
            else:
                number = np.broadcast_to(np.arange(size), joint.shape)
            joint = np.concatenate([joints[some], joint], axis=1)
            number = np.concatenate([best[some], number + c], axis=1)
            order_of = np.lexsort((number, -np.round(joint, 9)), axis=1)[:, :best_now.shape[1]]
            best_now[some] = np.take_along_axis(number, order_of, axis=1)
            joints_now[some] = np.take_along_axis(joint, order_of, axis=1)
        best, joints = best_now, joints_now
    block = np.full(best.shape, -np.inf)
    block[:, 0] = total
    return pd.DataFrame({"id": np.repeat(ids, take), "class": classes[best.reshape(-1)],
                         "log_joint": joints.reshape(-1), "block_lse": block.reshape(-1)})


def class_blocks(classes: int, at_most: int, parallel: int) -> int:
    """Blocks for a task's classes, each of which gets a copy of the texts and returns the best classes of each.

    Blocks of a few thousand classes spread the work; more than two a core only add copies.
    """
    return block_count(classes, at_most, at_least=min(2 * parallel, block_count(classes, 4000)))


_SCORE_SCHEMA = "task string, id string, class string, log_joint double, block_lse double"


def char_lm_score(model: CharLanguageModel, texts: DataFrame, id_col: str, text_col: str,
                  tasks: list[str], keep: int | None = None, texts_per_block: int = 100_000,
                  classes_per_block: int = 16_000, wanted_col: str | None = None) -> DataFrame:
    """Log joint and posterior of each text under the classes of each task.

    ``texts`` holds an id and the text as the task expects it, and in ``wanted_col``
    an array of the tasks that the text is scored for, if not all.
    With ``keep`` only the best classes are returned (ranked by log joint at
    nine decimals, ties by class); the posterior always normalises over all
    classes.  Output: id, task, class, log_joint, probability, rank.
    """
    spark = texts.sparkSession
    orders = {t: model.orders[t] for t in tasks}
    stats = model.examples.filter(F.col("task").isin(tasks))
    task_stats = stats.groupBy("task").agg(
        F.sum("examples").alias("all_examples"), F.count("*").alias("n_classes"))
    sizes = {r["task"]: r["n_classes"] for r in task_stats.collect()}
    if not sizes:
        return spark.createDataFrame(
            [], T.StructType([texts.schema[id_col]] + [
                T.StructField("task", T.StringType()), T.StructField("class", T.StringType()),
                T.StructField("log_joint", T.DoubleType()),
                T.StructField("probability", T.DoubleType()),
                T.StructField("rank", T.IntegerType())]))
    n_texts = texts.count()
    parallel = spark.sparkContext.defaultParallelism
    # A task with few classes keeps few class blocks, so its texts are not copied for the largest task;
    # one with many class blocks has work for every core without cutting up the texts.
    cb_counts = {t: class_blocks(sizes.get(t, 1), classes_per_block, parallel) for t in tasks}
    tb_counts = {t: block_count(n_texts, texts_per_block, at_least=max(1, min(-(-parallel // cb_counts[t]), n_texts // 250)))
                 for t in tasks}
    cb_count, tb_count = (F.create_map(*[F.lit(x) for item in counts.items() for x in item])[F.col("task")]
                          for counts in (cb_counts, tb_counts))

    rows = (
        model.grams.filter(F.col("task").isin(tasks))
        .join(stats, ["task", "class"]).join(F.broadcast(task_stats), "task")
        .withColumn("cb", F.pmod(F.xxhash64("class"), cb_count).cast("int"))
        .withColumn("tb", F.explode(F.sequence(F.lit(0), tb_count - 1)))
    )
    id_type = texts.schema[id_col].dataType
    wanted = F.array(*[F.lit(t) for t in tasks])
    queries = texts.select(F.col(id_col).cast("string").alias("id"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                           F.explode(F.array_intersect(wanted, wanted_col) if wanted_col else wanted).alias("task"))
    queries = queries.withColumn("tb", assign_block(F.col("id"), tb_count))
    queries = queries.withColumn("cb", F.explode(F.sequence(F.lit(0), cb_count - 1)))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=["task", "id", "class", "log_joint", "block_lse"])
        task = left["task"].iloc[0]
        out = score_block(left, right, orders[task], keep)
        out.insert(0, "task", task)
        return out

    scored = (
        queries.groupBy("task", "tb", "cb")
        .cogroup(rows.groupBy("task", "tb", "cb"))
        .applyInPandas(run, _SCORE_SCHEMA)
    )
    text = Window.partitionBy("id", "task")
    place = F.row_number().over(text.orderBy(F.desc(F.round("log_joint", 9)), F.asc("class")))
    ranked = scored.withColumn("most", F.max("block_lse").over(text)).withColumn(
        "lse", F.col("most") + F.log(F.sum(F.exp(F.col("block_lse") - F.col("most"))).over(text))).withColumn("rank", place)
    if keep is not None:
        ranked = ranked.filter(F.col("rank") <= keep)
    return ranked.select(
        F.col("id").cast(id_type).alias(id_col), "task", "class", "log_joint",
        F.exp(F.col("log_joint") - F.col("lse")).alias("probability"),
        F.col("rank").cast("int").alias("rank"),
    )
