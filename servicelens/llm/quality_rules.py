"""Text quality by a sparse ensemble of rules over text statistics.

Boosted trees propose conjunctive rules (the paths to their nodes), a lasso
logistic regression keeps those that matter, and the weighted rules become one
Spark column expression that scores any number of texts without a model.
"""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.common import WORD_PATTERN, stored

#: Most labelled rows that the fit reads, chosen by a hash of the id.
TRAIN_ROWS = 20_000

_LABEL = "_label"


def statistics(text: Column) -> dict[str, Column]:
    """Shares and lengths by name; empty and NULL texts get zeros."""
    text = F.coalesce(text, F.lit(""))
    chars, words = F.length(text), F.split(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), " ")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")

    def share(pattern: str) -> Column:
        return (chars - F.length(F.regexp_replace(text, pattern, ""))) / F.greatest(chars, F.lit(1))

    return {
        "log_words": F.log1p(n.cast("double")),
        "word_length": chars / n,
        "distinct_words": distinct / n,
        "distinct_by_length": distinct / F.pow(n, F.lit(0.75)),
        "letters": share(r"\p{L}+"),
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"[0-9]+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]+"),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
        "words_by_line": n / F.greatest(F.size(lines), F.lit(1)),
    }


def tree_rules(description: str) -> set[tuple[tuple[int, bool, float], ...]]:
    """Paths of the trees in a Spark model's description, as (feature, is_at_most, threshold) terms."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\w.]+)\)", line)
        if line.lstrip().startswith("Tree"):
            path = []
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(found[2]), found[3] == "<=", float(found[4])))]
            rules.add(tuple(sorted(set(term for _, term in path))))
    return rules


def _holds(rule: tuple) -> Column:
    terms = [F.col("stats")[i] <= t if at_most else F.col("stats")[i] > t for i, at_most, t in rule]
    return reduce(operator.and_, terms)


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> tuple[float, dict]:
    """Intercept and weight by rule from rows (stats array, label 0/1).

    With fewer than two classes there are no rules, and the intercept stands
    for the share of label 1 (one half without rows).
    """
    rows = labelled.select("stats", F.col("label").cast("double").alias(_LABEL),
                           array_to_vector("stats").alias("features")).repartition(4).cache()
    n, ones = rows.agg(F.count("*"), F.sum(_LABEL)).first()
    if not n or ones in (0, n):
        rows.unpersist()
        return (0.0 if not n else 6.0 if ones else -6.0), {}
    model = GBTClassifier(labelCol=_LABEL, maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(rows)
    rules = sorted(tree_rules(model.toDebugString))
    tested = rows.select(_LABEL, array_to_vector(F.array(*[_holds(r).cast("double") for r in rules])).alias("features")).cache()
    fitted = LogisticRegression(labelCol=_LABEL, elasticNetParam=1.0, regParam=penalty, maxIter=60,
                                standardization=False).fit(tested)
    rows.unpersist()
    tested.unpersist()
    return float(fitted.intercept), {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray()) if w}


def score_column(intercept: float, weights: dict) -> Column:
    """The probability of label 1 as an expression over ``stats``."""
    parts = [F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in weights.items()]
    return 1 / (1 + F.exp(-reduce(operator.add, parts, F.lit(intercept))))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", folds: int = 5, train_rows: int = TRAIN_ROWS,
                  row_col: str | None = None) -> DataFrame:
    """(id, held_out, score) for every row; a score near 1 means label 1.

    One document in ``folds`` (CRC-32 of the id as text) is held out: its
    label never enters the fit.  The fit reads at most ``train_rows`` of the
    other labelled rows.  Rows with a NULL id are held out; NULL labels are
    left out.  Only the text enters a score.  With ``row_col``, that column
    stands in place of the id, which may then be missing or repeated.
    """
    named = statistics(F.col(text_col))
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(True))
    row = [F.col(row_col).alias("row")] if row_col else []
    rows = stored(docs.select(*row, F.col(id_col).alias("id"), held_out.alias("held_out"),
                              F.array(*[c.cast("double") for c in named.values()]).alias("stats")), "text-statistics")
    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    train = rows.filter(~F.col("held_out")).join(known, "id").orderBy(F.xxhash64("id"), "id").limit(train_rows)
    named_by = F.col("row").alias(row_col) if row_col else F.col("id").alias(id_col)
    return rows.select(named_by, "held_out", score_column(*fit_rules(train)).alias("score"))
