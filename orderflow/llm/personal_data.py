"""Personal data in texts: labelers vote on candidate spans, a classifier decides.

Four patterns propose candidate spans.  Three labelers look at each one: a
format check (Luhn digits, address ranges, digit counts), a gazetteer of known
name endings and number prefixes, and the words before the span.  Expectation-
maximisation estimates how reliable each labeler is without any labelled text,
and its posteriors train a naive Bayes classifier over the votes and the shape
of the span.  A span that passes its format check always counts; the classifier
adds spans that fail it but look like personal data otherwise, such as a card
number with a mistyped digit after the word "card".

Everything runs as Spark expressions.  Only counts of vote patterns and of
feature values reach the driver; both have a fixed number of possible values.
"""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.spans import count_spans, find_spans, spans_text
from orderflow.session import load, written

KINDS = ("email", "ip", "card", "phone")

# A look-behind or \G (the end of the previous match) keeps a long run of word
# characters or digits from being tried again from each of its characters.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What every text with a match holds; quicker to look for than the match.
_NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Endings of host names, and leading digits of card issuers and calling codes.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?:10|127|172|192)\.",
    "card": r"^(?:4|5[1-5]|3[47]|6011)",
    "phone": r"^\+(?:1|33|34|44|49)(?![0-9])",
}
# Words before a span that announce its kind.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mailto|contact|write to)\W*$",
    "ip": r"(?i)\b(?:ip|address|host|server|client)\W*$",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|debit)\W*(?:no|number)?\W*$",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|dial)\W*$",
}
LABELERS = ("format", "gazetteer", "context")
# Starting beliefs: how often each labeler says yes to a true and to a false span.
_YES_IF_TRUE = (0.9, 0.7, 0.4)
_YES_IF_FALSE = (0.1, 0.3, 0.02)


def _passes_format(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def candidate_spans(text: Column) -> Column:
    """Candidate spans by kind and start: (kind, start, end, base, votes, shape).

    ``base`` says that the format check passed; ``votes`` has one digit for
    each labeler, 1 for yes; ``shape`` describes length and grouping.
    Matches of one or two digit groups too short for a card are no candidates.
    """

    def judged(kind: str) -> Column:
        def judge(span: Column) -> Column:
            base = F.coalesce(_passes_format(kind, span["value"]), F.lit(False))
            votes = F.concat(*(v.cast("int").cast("string") for v in (base, span["value"].rlike(GAZETTEER[kind]), span["before"].rlike(CONTEXT[kind]))))
            shape = F.concat_ws("/", F.least(F.length(span["value"]), F.lit(40)).cast("string"), span["value"].rlike(r"[\x20-]").cast("string"))
            return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), base.alias("base"), votes.alias("votes"), shape.alias("shape"))

        spans = find_spans(text, PATTERNS[kind], text.rlike(_NEEDED[kind]))
        if kind == "card":
            spans = F.filter(spans, lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")).between(13, 19))
        return F.transform(spans, judge)

    return F.concat(*(judged(k) for k in KINDS))


def estimate_reliabilities(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a span with each vote pattern is true, by expectation-maximisation.

    ``patterns`` counts spans by their votes.  Labelers are taken as
    independent given the truth; counts of one keep the estimates off 0 and 1.
    """
    yes_true, yes_false, share = list(_YES_IF_TRUE), list(_YES_IF_FALSE), 0.5
    posterior: dict[str, float] = {}
    for _ in range(rounds):
        for votes in patterns:
            true, false = share, 1 - share
            for vote, p, q in zip(votes, yes_true, yes_false):
                true *= p if vote == "1" else 1 - p
                false *= q if vote == "1" else 1 - q
            posterior[votes] = true / (true + false)
        n_true = sum(n * posterior[v] for v, n in patterns.items())
        n_false = sum(patterns.values()) - n_true
        share = (n_true + 1) / (n_true + n_false + 2)
        for k in range(len(LABELERS)):
            said = {v: n for v, n in patterns.items() if v[k] == "1"}
            # the starting beliefs count as ten spans each
            yes_true[k] = (sum(n * posterior[v] for v, n in said.items()) + 10 * _YES_IF_TRUE[k]) / (n_true + 10)
            yes_false[k] = (sum(n * (1 - posterior[v]) for v, n in said.items()) + 10 * _YES_IF_FALSE[k]) / (n_false + 10)
    return posterior


def _lookup(values: dict[str, float], key: Column) -> Column:
    """The value of ``key`` in a small fixed table, 0 for an unknown one."""
    if not values:
        return F.lit(0.0)
    table = F.create_map(*(F.lit(x) for x in chain.from_iterable(values.items())))
    return F.coalesce(table[key], F.lit(0.0))


def _classifier(spans: DataFrame) -> dict[str, float]:
    """Log-odds of each ``kind|feature`` value, and of each kind under ``kind|``."""
    counts = spans.groupBy("kind", "votes", "shape").count().collect()  # kinds x votes x 41 lengths x 2 at most
    weights: dict[str, float] = {}
    for kind in KINDS:
        rows = [r for r in counts if r["kind"] == kind]
        patterns: dict[str, int] = {}
        for r in rows:
            patterns[r["votes"]] = patterns.get(r["votes"], 0) + r["count"]
        truth = estimate_reliabilities(patterns)
        total = [sum(r["count"] * p for r in rows for p in [truth[r["votes"]]]), sum(r["count"] * (1 - truth[r["votes"]]) for r in rows)]
        weights[f"{kind}|"] = math.log((total[0] + 1) / (total[1] + 1))
        for field in ("votes", "shape"):
            by_value: dict[str, list[float]] = {}
            for r in rows:
                true, false = by_value.setdefault(r[field], [0.0, 0.0])
                p = truth[r["votes"]]
                by_value[r[field]] = [true + r["count"] * p, false + r["count"] * (1 - p)]
            for value, (true, false) in by_value.items():
                weights[f"{kind}|{value}"] = math.log((true + 1) / (total[0] + 2)) - math.log((false + 1) / (total[1] + 2))
    return weights


def find_personal_data(docs: DataFrame, text: str = "text", threshold: float = 0.9) -> DataFrame:
    """All other columns of ``docs`` with ``personal_spans`` in place of the text.

    The spans are (kind, start, end, base) in the order of ``KINDS``, then by
    start.  The classifier adds a span that fails its format check when its
    probability reaches ``threshold``.  A null or empty text has no spans;
    repeated rows are judged alike; an empty table gives an empty result.
    The text is read once: candidates are written to the shared folder, without
    the personal data itself, and then counted and judged from there.
    """
    found = written(docs.withColumn("personal_spans", candidate_spans(F.col(text))).drop(text), "personal-data")
    weights = _classifier(found.select(F.inline("personal_spans")))

    def odds(span: Column) -> Column:
        keys = [F.lit(""), span["votes"], span["shape"]]
        return sum((_lookup(weights, F.concat(span["kind"], F.lit("|"), k)) for k in keys), F.lit(0.0))

    least = math.log(threshold / (1 - threshold))
    kept = F.filter("personal_spans", lambda s: s["base"] | (odds(s) >= least))
    slim = F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    return found.withColumn("personal_spans", slim)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document, for masking or removal."""
    found = find_personal_data(load(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("personal_spans", lambda s: s["base"])
    counts = [count_spans(base, k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("personal_spans")).alias("spans"))
