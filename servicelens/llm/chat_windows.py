"""Format conversations as training windows of bounded size with a loss mask.

Running sums of turn sizes cut each conversation into spans of whole turns.
Every window repeats the system turn and some history before its own span;
the mask covers the assistant texts of the span alone, so each is a target
exactly once.

A turn is written ``<turn ROLE>TEXT</turn>`` and a line feed.  Inside roles
and texts a backslash becomes ``\\b``, ``<`` becomes ``\\l`` and ``>`` becomes
``\\g``, so markers can only be the template's own and the original text can
be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.common import word_count

TARGET_ROLE = "assistant"
OPEN, CLOSE = "<turn ", "</turn>\n"


def escape(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescape(text: Column) -> Column:
    for mark, sign in (("\\g", ">"), ("\\l", "<"), ("\\b", "\\")):
        text = F.replace(text, F.lit(mark), F.lit(sign))
    return text


def chat_windows(turns: DataFrame, span_tokens: int = 1024, history_tokens: int = 256,
                 size: Column | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv, window, text, n_repeated, loss): the windows of every conversation.

    ``size`` is the number of tokens of a turn, by default its words.  The
    turns whose running size ends within the same ``span_tokens`` form a span,
    which thus exceeds that size by less than its first turn.  Before the
    span come the conversation's first turn, if a system turn, and turns of
    the previous span within ``history_tokens``; ``n_repeated`` counts them.
    ``loss`` lists (start, length) in code points of the window's text.

    Turns are ordered by number, NULL first, then role and text.  NULL roles
    and texts are empty.  Rows without a conversation id form one
    conversation.  An empty table gives no windows.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
                        (word_count(F.col(text_col)) if size is None else size).alias("size"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = rows.withColumn("at", F.row_number().over(order))
    head = (F.col("at") == 1) & (F.col("role") == "system")
    rows = rows.withColumn("end", F.sum(F.when(head, 0).otherwise(F.col("size"))).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("span", F.floor(F.greatest(F.col("end") - 1, F.lit(0)) / span_tokens))
    by_at = Window.partitionBy("conv").orderBy("at")
    fresh = F.coalesce((F.col("span") != F.lag("span").over(by_at)).cast("int"), F.lit(0))
    rows = rows.withColumn("fresh", fresh).withColumn("window", F.sum("fresh").over(by_at))
    rows = (rows.withColumn("n_windows", F.max("window").over(Window.partitionBy("conv")))
            .withColumn("span_end", F.max("end").over(Window.partitionBy("conv", "window"))))
    followed = (F.col("window") < F.col("n_windows")) & (F.col("span_end") - F.col("end") + F.col("size") <= history_tokens)
    windows = (F.when(head, F.sequence(F.lit(0).cast("long"), F.col("n_windows")))
               .when(followed, F.array(F.col("window"), F.col("window") + 1)).otherwise(F.array("window")))
    body = escape(F.col("text"))
    lead = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(">"))
    placed = rows.select("conv", "at", "role", F.col("window").alias("own"), lead.alias("lead"), body.alias("body"),
                         F.explode(windows).alias("window"))
    turn = F.struct("at", (F.col("own") != F.col("window")).alias("repeated"),
                    F.concat("lead", "body", F.lit(CLOSE)).alias("text"), F.length("lead").alias("lead"),
                    F.length("body").alias("length"),
                    ((F.col("role") == TARGET_ROLE) & (F.col("own") == F.col("window"))).alias("target"))
    built = placed.groupBy("conv", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def step(done: Column, t: Column) -> Column:
        mark = F.struct((done["at"] + t["lead"]).alias("start"), t["length"].alias("length"))
        return F.struct((done["at"] + F.length(t["text"])).alias("at"),
                        F.when(t["target"], F.concat(done["loss"], F.array(mark))).otherwise(done["loss"]).alias("loss"))

    return built.select(
        F.col("conv").alias(conv_col), "window", F.concat_ws("", "turns.text").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.aggregate("turns", start, step, lambda done: done["loss"]).alias("loss"))


def read_windows(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """(conv, turns, targets, formatted_chars) read back from the text of the windows.

    ``turns`` has role and text of each turn once, in order; ``targets`` the
    assistant texts under the mask.
    """
    parts = F.filter(F.split("text", CLOSE), lambda t: t != "")
    turns = F.transform(F.slice(parts, F.col("n_repeated") + 1, F.greatest(F.size(parts), F.lit(1))), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(OPEN) + 1, 2**31 - 1), ">", 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, ">") + 1, F.length(t))).alias("text")))
    targets = F.transform("loss", lambda m: unescape(F.substring(F.col("text"), m["start"] + 1, m["length"])))
    return (windows.select(conv_col, "window", turns.alias("turns"), targets.alias("targets"), F.length("text").alias("n"))
            .groupBy(conv_col).agg(F.array_sort(F.collect_list(F.struct("window", "turns", "targets"))).alias("all"),
                                   F.sum("n").alias("formatted_chars"))
            .select(conv_col, F.flatten("all.turns").alias("turns"), F.flatten("all.targets").alias("targets"),
                    "formatted_chars"))
