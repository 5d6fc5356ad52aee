"""Column expressions: labels, categories, tokens, text cleaning and seeded draws.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "BOUNDARY",
    "HISTORY_TOKEN_PREFIXES",
    "REQUEST_TOKEN_PREFIXES",
    "BLEND_WEIGHTS",
    "label_from_flag",
    "label_from_count",
    "is_decimal_text",
    "fill_category",
    "concat_text",
    "clean_text",
    "char_grams",
    "padded",
    "prefixed_tokens",
    "features_to_text",
    "signed_confidence",
    "blend_margin",
    "risk_from_margin",
    "uniform_draw",
    "row_key",
    "code_point_length",
    "utc_date",
    "utc_day",
]

# Boundary symbol that pads texts for the character language models (U+FFFF).
BOUNDARY = "￿"

# Attribute tokens of a stored change, in order: (token prefix, column).
HISTORY_TOKEN_PREFIXES = (
    ("Category", "category"),
    ("AssignGroup", "assign_dept"),
    ("Coordinator", "coord_dept"),
    ("Risk", "risk_assessment"),
    ("Gl", "gl_number"),
    ("Logical", "logical_name"),
)

# Attribute tokens of a scoring request, in order: (token prefix, column).
REQUEST_TOKEN_PREFIXES = (
    ("Category", "category"),
    ("AssignGroup", "assign_group"),
    ("Coordinator", "coordinator"),
    ("Risk", "risk"),
    ("Priority", "priority"),
    ("Gl", "gl"),
    ("Logical", "logical_name"),
    ("Service", "service"),
)

# Linear blend of the Bayes and description confidences: (bayes, text, intercept).
BLEND_WEIGHTS = (1.0839264057606783, 0.2770613798522845, -0.19389341440327365)

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_from_flag(c: Column | str) -> Column:
    """1.0 for a breach flag of exactly 't' or 'T'; every other value, NULL included, 0.0."""
    c = _col(c)
    return F.when(c.isin("t", "T"), F.lit(1.0)).otherwise(F.lit(0.0))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (sign, digits, fraction, exponent)."""
    return F.coalesce(_col(c).rlike(_DECIMAL), F.lit(False))


def label_from_count(c: Column | str) -> Column:
    """1.0 when the text is a decimal number above 0; NaN, inf, words and NULL give 0.0."""
    c = _col(c)
    value = F.when(is_decimal_text(c), c.try_cast("double"))
    return F.when(F.coalesce(value > 0, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def fill_category(c: Column | str) -> Column:
    """NULL or empty becomes 'N/A'; every other value, spaces included, is kept."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit("N/A")).otherwise(c)


def concat_text(cols: Sequence[Column | str]) -> Column:
    """Each column followed by one space; NULL when any part is NULL."""
    parts: list[Column] = []
    for c in cols:
        parts.extend([_col(c), F.lit(" ")])
    return F.concat(*parts)


def clean_text(c: Column | str) -> Column:
    """Every code point outside [A-Za-z0-9] becomes one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^A-Za-z0-9]", " ")


def char_grams(cleaned: Column | str) -> Column:
    """Sorted distinct substrings of length 1 and 2 of an already cleaned text."""
    c = _col(cleaned)
    unigrams = F.regexp_extract_all(c, F.lit("(?s)(.)"), 1)
    bigrams = F.regexp_extract_all(c, F.lit("(?s)(?=(..))"), 1)
    return F.array_sort(F.array_distinct(F.concat(unigrams, bigrams)))


def padded(c: Column | str) -> Column:
    """The text between two boundary symbols."""
    return F.concat(F.lit(BOUNDARY), F.coalesce(_col(c), F.lit("")), F.lit(BOUNDARY))


def prefixed_tokens(prefixes: Sequence[tuple[str, str]], keep_empty: bool) -> Column:
    """Ordered 'Prefix value' tokens; NULL values give no token.

    With ``keep_empty`` an empty value keeps its bare prefix and space (stored
    changes); without it an empty value gives no token (requests).
    """
    items = []
    for prefix, column in prefixes:
        value = F.col(column)
        present = value.isNotNull() if keep_empty else (value.isNotNull() & (value != ""))
        items.append(F.when(present, F.concat(F.lit(prefix + " "), value)))
    return F.filter(F.array(*items), lambda t: t.isNotNull())


def features_to_text(tokens: Column | str) -> Column:
    """Each token followed by one space, with every literal '/s' replaced by a space."""
    joined = F.array_join(F.transform(_col(tokens), lambda t: F.concat(t, F.lit(" "))), "")
    return F.replace(F.coalesce(joined, F.lit("")), F.lit("/s"), F.lit(" "))


def signed_confidence(p_positive: Column | str) -> Column:
    """The winning class's probability, negated when the negative class wins."""
    p = _col(p_positive)
    return F.when(p >= 0.5, p).otherwise(p - F.lit(1.0))


def blend_margin(bayes: Column | str, text: Column | str,
                 weights: Sequence[float] = BLEND_WEIGHTS) -> Column:
    """Linear blend of two signed confidences."""
    wb, wt, intercept = weights
    return F.lit(wb) * _col(bayes) + F.lit(wt) * _col(text) + F.lit(intercept)


def risk_from_margin(margin: Column | str) -> Column:
    """(margin + 1) / 2 clamped to [0, 1]; a NULL margin stays NULL."""
    m = _col(margin)
    return F.when(m.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), (m + 1.0) / 2.0)))


def row_key(cols: Sequence[Column | str]) -> Column:
    """A text key of several columns that tells NULL apart from every value."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.concat_ws("\u0001", *parts)


def uniform_draw(seed: int, stage: str, key: Column) -> Column:
    """Reproducible uniform number in [0, 1) from a key.

    The first eight hex digits of md5('<seed>:<stage>:<key>') divided by 2^32.
    The draw depends only on the row, never on partitioning, and each stage
    salts its own draws so that the stages stay independent.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{stage}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def code_point_length(c: Column | str) -> Column:
    """Number of characters (code points), 0 for NULL."""
    return F.coalesce(F.char_length(_col(c)), F.lit(0))


def utc_day(time: Column | str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone is."""
    return F.floor(F.unix_seconds(_col(time)) / 86_400)


def utc_date(time: Column | str) -> Column:
    """The calendar day of a time in UTC."""
    return F.date_from_unix_date(utc_day(time).cast("int"))
