"""Find personal data: fixed patterns, and further spans that boosted trees select.

Strict patterns give the base spans.  Looser generators propose further spans
of the same kinds (a phone number without ``+``, an address written with
``(at)``).  Nobody has labelled those, so boosted trees learn from the base
spans, rewritten in such forms where they stand, and from matches that are
known to be something else.  A threshold for each kind, set on held-out
examples, decides which proposals are added.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.common import stored

KINDS = ("email", "ip", "card", "phone")

#: The most that all examples of a kind and label weigh together, and the precision asked of added spans.
MOST_WEIGHT, PRECISION = 4_000, 0.99
#: Base spans of a kind that one text gives as examples, so that a long list does not outweigh other texts.
EXAMPLES = 8

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMBERS = {
    # A match that fails from the first digit of a run also fails from later ones.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOOSE = {
    "email": re.compile(r"[\w.%+-]{1,64}\s?[(\[]\s?at\s?[)\]]\s?[\w-]{1,63}(?:(?:\.|\s?[(\[]\s?dot\s?[)\]]\s?)[\w-]{1,63}){1,4}"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[\x20._/-]?[0-9]{4}){2}[\x20._/-]?[0-9]{1,7}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])\+?(?:[0-9]{1,3}[\x20.-])?\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])"),
}
_AT = re.compile(r"[(\[]\s?at\s?[)\]]")
_SENTENCE_END = re.compile(r"\b(\w{1,30}) (\w{1,30})\.\s(\w{1,30})")
_CUES = re.compile(r"mail|phone|tel|call|mobile|fax|contact|card|visa|credit|account", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@`` back over its local part, which starts after the previous match."""
    free = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > free and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < domain.start():
            yield start, domain.end()
            free = domain.end()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the strict patterns, by kind and start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for kind, pattern in _NUMBERS.items():
        for match in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", match[0])
            if kind == "ip":
                good = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split("."))
            elif kind == "card":
                good = 13 <= len(digits) <= 19 and luhn(digits)
            else:
                good = 9 <= len(digits) <= 15
            if good:
                found.append((kind, *match.span()))
    return found


def _loose(kind: str, text: str) -> Iterator[tuple[int, int, list[float]]]:
    """(start, end, features) of the loose matches of a kind."""
    if kind == "email" and not _AT.search(text):
        return
    for match in _LOOSE[kind].finditer(text):
        start, end = match.span()
        groups = re.findall(r"[0-9]+", match[0])
        sizes = [len(g) for g in groups] or [0]
        before, after = text[max(0, start - 40):start], text[end:end + 2]
        last = re.search(r"\w*$", match[0].rstrip(")]"))[0]
        yield start, end, [float(f) for f in (
            KINDS.index(kind), end - start, len(groups), sum(sizes), max(sizes), min(sizes), sizes[-1],
            "(" in match[0], match[0].count("-"), match[0].count("."), match[0].count(" "),
            bool(_CUES.search(before)), before[-1:].isalnum(), before[-1:].isspace(), after[:1].isalnum(),
            sum(c.isdigit() for c in before), bool(re.search(r"[0-9][\x20._/-]$", before)),
            bool(re.match(r"[\x20._/-][0-9]", after)), kind == "card" and luhn("".join(groups)),
            len(last), last.isalpha() and last.islower(),
        )]


def rewritten(kind: str, found: str) -> Iterator[tuple[str, int]]:
    """Other forms of a base span, with label 1, and things that look like them, with label 0."""
    groups = re.findall(r"[0-9]+", found)
    if kind == "email":
        local, domain = found.split("@")
        name, short = re.match(r"[A-Za-z]*", local)[0] or local, ".".join(domain.split(".")[-2:])
        yield f"{local} (at) {domain}", 1
        yield f"{name}[at]{short}", 1
        yield f"{name} (at) {short}", 1
        yield f"{name} (at) {short.replace('.', ' (dot) ')}", 1
    elif kind == "card":
        digits = "".join(groups)
        for mark in "._/":
            yield mark.join(digits[i:i + 4] for i in range(0, len(digits), 4)), 1
    elif kind == "phone":
        digits, own = "".join(groups), groups[1:]
        forms = {found[1:], *(mark.join(part) for part in (groups, own) for mark in " -.")}
        if len(own) > 1:
            forms.add(f"({own[0]}) {'-'.join(own[1:])}")
        yield from ((form, 1) for form in sorted(forms))
        amount = f"{int(digits):,}".replace(",", " ")
        if amount not in forms:
            yield amount, 0


def examples(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, int, list[float]]]:
    """(kind, start, end, label, features) of rewritten base spans in their surroundings.

    Addresses also need examples of what is none: words at the end of a
    sentence, written in the same way.
    """
    def placed(kind, start, end, form, label):
        before = text[max(0, start - 40):start]
        place = len(before), len(before) + len(form)
        for *span, features in _loose(kind, before + form + text[end:end + 2]):
            if tuple(span) == place:
                yield kind, start, end, label, features

    for kind in _LOOSE:
        for _, start, end in islice((span for span in base if span[0] == kind), EXAMPLES):
            for form, label in rewritten(kind, text[start:end]):
                yield from placed(kind, start, end, form, label)
    if any(span[0] == "email" for span in base):
        for match in islice(_SENTENCE_END.finditer(text), EXAMPLES):
            yield from placed("email", *match.span(), "{} (at) {}.{}".format(*match.groups()), 0)


def proposals(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, int | None, list[float]]]:
    """(kind, start, end, label, features) of loose matches that no base span of their kind meets.

    The label is 0 for what is known to be something else: a part of a base
    span of another kind, a card number with a wrong check digit, or a phone
    number with too few or too many digits.  All others have none.
    """
    # Spans of one kind are in order and apart, so only the last one before a place can reach it.
    ends = {kind: [0, *(b for k, _, b in base if k == kind)] for kind in KINDS}
    starts = {kind: [a for k, a, _ in base if k == kind] for kind in KINDS}
    for kind in _LOOSE:
        for start, end, features in _loose(kind, text):
            if ends[kind][bisect_left(starts[kind], end)] > start:
                continue
            digits = re.sub(r"[^0-9]", "", text[start:end])
            other = (any(ends[k][bisect_right(starts[k], start)] >= end for k in KINDS)
                     or kind == "card" and not luhn(digits) or kind == "phone" and not 9 <= len(digits) <= 15)
            yield kind, start, end, 0 if other else None, features


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_PROPOSAL = pa.struct([*_SPAN, ("label", pa.int32()), ("features", pa.list_(pa.float64()))])


def _scan(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            base, more = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                base.append(base_spans(text))
                more.append([*proposals(text, base[-1]), *examples(text, base[-1])])
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([[dict(zip(("kind", "start", "end"), s)) for s in b] for b in base], pa.list_(_SPAN)),
                pa.array([[dict(zip(("kind", "start", "end", "label", "features"), s)) for s in m] for m in more],
                         pa.list_(_PROPOSAL))], names=["row", "base", "more"])

    return docs.select("row", "text").mapInArrow(
        run, "row struct<id:{0},hash:long>, base array<struct<kind:string,start:int,end:int>>, more array<struct<"
             "kind:string,start:int,end:int,label:int,features:array<double>>>".format(
                 docs.schema["row"].dataType["id"].dataType.simpleString()))


def _selected(spans: DataFrame, precision: float) -> DataFrame | None:
    """Unlabelled proposals that score above the threshold of their kind; None if nothing can be learned."""
    known = spans.filter("label is not null")
    sizes = known.groupBy("kind", "label").count().collect()
    if len({r["label"] for r in sizes}) < 2:
        return None
    # All examples count; those of a frequent kind and label weigh less, so that they do not crowd out the others.
    weight = F.create_map(*[F.lit(x) for r in sizes for x in (f"{r['kind']}{r['label']}", min(1.0, MOST_WEIGHT / r["count"]))])
    examples = known.select("row", "kind", F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features"),
                            weight[F.concat("kind", "label")].alias("weight")).persist()
    check = F.pmod(F.xxhash64("row"), F.lit(4)) == 0
    n, ones = examples.filter(~check).agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        examples.unpersist()
        return None
    model = GBTClassifier(maxIter=15, maxDepth=4, seed=11, weightCol="weight").fit(examples.filter(~check))
    score = vector_to_array("probability")[1]
    # The lowest score, in steps of 1/10000, from which on the examples of a kind are as precise as asked.
    step = F.floor(score * 10_000).alias("step")
    tested = model.transform(examples.filter(check)).groupBy("kind", step).agg(
        F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("label")).alias("right"))
    above = Window.partitionBy("kind").orderBy(F.desc("step"))
    least = (tested.withColumn("precision", F.sum("right").over(above) / F.sum("all").over(above))
             .filter(F.col("precision") >= precision).groupBy("kind").agg(F.min("step") / 10_000).collect())
    examples.unpersist()
    if not least:
        return None
    limit = F.create_map(*[F.lit(x) for kind, lowest in least for x in (kind, max(lowest, 0.5))])
    rest = spans.filter("label is null").withColumn("features", array_to_vector("features"))
    return model.transform(rest).filter(score >= limit[F.col("kind")]).select("row", "kind", "start", "end")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      precision: float = PRECISION) -> DataFrame:
    """(id, base, spans) for every row: arrays of (kind, start, end), by kind and start.

    Positions count code points, the end is exclusive.  ``base`` has the
    matches of the strict patterns, ``spans`` those and the added ones, which
    may overlap spans of other kinds.  NULL and empty texts have none.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("row"),
                       F.col(text_col).alias("text"))
    found = stored(_scan(rows), "private-spans")
    spans = found.select("row", F.explode("more").alias("m")).select("row", "m.*")
    chosen = _selected(spans, precision)
    more = None if chosen is None else chosen.groupBy("row").agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    out = found.withColumn("added", F.lit(None).cast("array<struct<kind:string,start:int,end:int>>")) \
        if more is None else found.join(more, "row", "left")
    every = F.concat("base", F.coalesce("added", F.array()))

    def ordered(a, b):
        rank = {name: F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]) * 2**40 + x["start"]
                for name, x in (("a", a), ("b", b))}
        return F.signum(rank["a"] - rank["b"]).cast("int")

    return out.select(F.col("row.id").alias(id_col), "base", F.array_sort(every, ordered).alias("spans"))
