"""Find and mask personal data with DataFrame functions only.

Patterns propose spans of four kinds. Three labellers vote on each: the strict
format (part sizes, check digit, number of digits), a gazetteer (domain
endings, card issuers, calling codes) and the words before the span.
Expectation-maximisation over the counts of vote patterns estimates how far
each labeller can be trusted, and the resulting probabilities train a small
logistic classifier on span features. Spans in strict format are always
reported; the classifier adds proposals that fail the format but look personal
otherwise, such as a mistyped card number.

Only counts reach the driver, at most a few hundred rows for any corpus.
Patterns use possessive parts and anchored starts, so their time grows with the
length of the text and not with its square.

Contract for odd input: NULL and empty texts have no spans; repeated rows have
the spans of one; different texts under one id are told apart by ``text_hash``;
other columns are ignored, and kept by :func:`mask_personal_data` whatever
their names.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.llm.voting import fit_votes

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this character has no span of the kind.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Domain endings, public first octets, card issuer numbers and calling codes.
GAZETTEER = {
    "email": r"\.(com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|at|ch)$",
    "ip": r"^0*([1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
#: Words before a span that speak for personal data, and endings that speak against it.
CUES = {
    "email": r"mail|contact|write|kontakt|correo|courriel",
    "ip": r"\bip\b|address|host|client|adresse|direcci",
    "card": r"card|visa|credit|karte|carte|tarjeta",
    "phone": r"phone|call|tel|mobile|anruf|appel|llam",
}
COUNTER_CUES = r"(version|order|invoice|isbn|token|key|id)\W*$|[\p{L}\p{N}+=/]$"
CONTEXT = 40


def _digits(text: str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _strict() -> Column:
    digits = _digits("match")
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0
    parts = F.forall(F.split("match", r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
        "^([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    return (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", parts)
            .when(F.col("kind") == "card", F.when(F.length(digits).between(12, 19), luhn).otherwise(False))
            .otherwise(F.length(digits).between(9, 15)))


def _by_kind(patterns: dict[str, str], text: str) -> Column:
    return F.coalesce(*(F.when(F.col("kind") == kind, F.col(text).rlike(p)) for kind, p in patterns.items()))


def _proposals(docs: DataFrame) -> DataFrame:
    """Every match of every kind: ``(doc_id, text_hash, kind, start, end, match, before)``, in code points."""
    found = []
    for kind, pattern in PATTERNS.items():
        has = F.col("text").contains(NEEDED[kind])
        pieces = F.transform(F.split("text", pattern, -1), lambda piece: F.struct(
            F.length(piece).alias("length"), F.right(piece, F.lit(CONTEXT)).alias("before")))
        found.append(F.struct(
            F.lit(kind).alias("kind"),
            F.when(has, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("matches"),
            F.when(has & F.col("text").rlike(pattern), pieces).alias("pieces")))
    text = ["doc_id", "text_hash"]
    each = docs.select(*text, F.explode(F.array(*found)).alias("found")).select(*text, "found.*")
    each = each.where("size(matches) > 0").select(
        *text, "kind", "pieces", F.posexplode("matches").alias("nth", "match")).select(
        *text, "kind", "nth", "match", F.expr("pieces[nth]").alias("piece"))
    # Dealt out once: both the removal of repeated rows and the running sum find their rows together.
    each = each.repartition(*text, "kind").dropDuplicates([*text, "kind", "nth"])
    upto = Window.partitionBy(*text, "kind").orderBy("nth")
    end = F.sum(F.col("piece.length") + F.length("match")).over(upto)
    return each.select(*text, "kind", (end - F.length("match")).alias("start"), end.alias("end"), "match",
                       F.lower("piece.before").alias("before"))


def _train(counted: list, names: list[str]) -> dict[str, float]:
    """Weights of a logistic classifier for every feature value seen, fitted to the labellers' joint belief."""
    votes = np.array([[r.format, r.gazetteer, r.context] for r in counted]).reshape(-1, 3)
    counts = np.array([float(r.n) for r in counted])
    belief = fit_votes(votes, counts, np.where((votes == 2).sum(axis=1) >= 2, 0.9, 0.1))
    values = sorted({f"{name}={r[name]}" for r in counted for name in names})
    at = {value: k for k, value in enumerate(values)}
    rows = np.zeros((len(counted), len(values)))
    for k, r in enumerate(counted):
        rows[k, [at[f"{name}={r[name]}"] for name in names]] = 1
    weights = np.zeros(len(values))
    for _ in range(25):
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (counts * (belief - p)) - 0.1 * weights
        curve = (rows.T * (counts * p * (1 - p))) @ rows + 0.1 * np.eye(len(values))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return {value: float(w) for value, w in zip(values, weights)}


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_hash, kind, start, end, strict, score)`` for every span taken to be personal data.

    Positions count code points from 0, ends are exclusive. ``strict`` spans
    have the full format; the others were added by the classifier.
    """
    vote = lambda yes: F.when(yes, 2).otherwise(1)
    context = F.when(_by_kind(CUES, "before"), 2).when(F.col("before").rlike(COUNTER_CUES), 1).otherwise(0)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    spans = _proposals(texts).select(
        "doc_id", "text_hash", "kind", "start", "end", _strict().alias("strict"),
        vote(_strict()).alias("format"), vote(_by_kind(GAZETTEER, "match")).alias("gazetteer"),
        context.alias("context"), F.least(F.length(_digits("match")), F.lit(20)).alias("digits"),
        F.col("match").rlike("[ ()-]").alias("separated")).checkpoint()
    names = ["kind", "format", "gazetteer", "context", "digits", "separated"]
    weights = _train(spans.groupBy(*names).agg(F.count("*").alias("n")).orderBy(*names).collect(), names)
    if not weights:
        return spans.select("doc_id", "text_hash", "kind", "start", "end", "strict", F.lit(0.0).alias("score"))
    model = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    total = sum(model[F.concat(F.lit(f"{name}="), F.initcap(F.col(name).cast("string")) if name == "separated"
                               else F.col(name).cast("string"))] for name in names)
    return (spans.withColumn("score", 1 / (1 + F.exp(-total))).where("strict or score >= 0.5")
            .select("doc_id", "text_hash", "kind", "start", "end", "strict", "score"))


def mask_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; overlapping spans get one mark."""
    order = Window.partitionBy("doc_id", "text_hash").orderBy("start", F.desc("end"), "kind")
    done = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marks = (personal_spans(docs, doc_id, text).withColumn("done", done)
             .where("start >= done or end > done")
             .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct(
                 "start", "done", "end", F.expr("if(start >= done, concat('[', upper(kind), ']'), '')").alias("mark"))))
                 .alias("marks")))
    # The document travels as one column, so its own columns cannot clash with those of the marks.
    rows = docs.select(F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"))
    held = F.col("row").getField(text)
    found = (F.col("row").getField(doc_id) == F.col("doc_id")) & (F.xxhash64(held) == F.col("text_hash"))
    masked = F.expr("""concat(array_join(transform(marks, m -> concat(
        substring(text, int(m.done) + 1, int(greatest(m.start - m.done, 0))), m.mark)), ''),
        substring(text, int(array_max(transform(marks, m -> m.end))) + 1))""")
    return rows.join(marks, found, "left").select("row", "marks", held.alias("text")).select(*(
        F.when(F.col("marks").isNull(), F.col("text")).otherwise(masked).alias(name) if name == text
        else F.col("row").getField(name).alias(name) for name in docs.columns))
