"""Secrets in texts: a trigram index narrows down which texts each rule must scan.

Each rule is a regular expression.  Letters that every match must hold give
trigrams; the index has a posting for each text and trigram that some rule
asks for.  Intersecting the postings leaves the texts that can match, and only
those are scanned with the rule itself.  A rule without mandatory trigrams, such
as a run of hexadecimal digits, scans every text.
"""

from __future__ import annotations

from functools import reduce
from re import _constants as kind_of
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from orderflow.llm.columns import apart
from orderflow.llm.spans import count_spans, find_spans, in_chunks, spans_text
from orderflow.session import load

# Rules in order; "base" rules are the general forms, the rest name one issuer's format.
RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    "bearer": r"[Bb]earer [A-Za-z0-9._-]{20,}",
    "web_token": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}",
}
BASE_RULES = ("assign", "access", "hex")
_SHORTEST_VALUE = 6  # of an assigned secret


def trigram_query(pattern: str) -> list[set[str]]:
    """Trigrams, lower-cased, that a match must hold: one of each set.

    Runs of fixed characters give one set for each trigram.  Alternatives give
    a set with one trigram from each branch, if every branch has one.  An empty
    list means that nothing is mandatory.
    """

    def of(parsed) -> list[set[str]]:
        needed: list[set[str]] = []
        run = ""
        for op, value in [*parsed, (None, None)]:
            if op is kind_of.LITERAL:
                run += chr(value).lower()
                continue
            needed += [{run[i : i + 3]} for i in range(len(run) - 2)]
            run = ""
            if op is kind_of.SUBPATTERN:
                needed += of(value[3])
            elif op is kind_of.MAX_REPEAT and value[0] >= 1:
                needed += of(value[2])
            elif op is kind_of.BRANCH:
                branches = [of(b) for b in value[1]]
                if all(branches):
                    needed.append(set().union(*(b[0] for b in branches)))
        return needed

    return of(regex_parser.parse(pattern))


def trigram_postings(keyed: DataFrame, text: str, key: str, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, key) for each text that holds the trigram."""
    folded = keyed.select(key, F.lower(text).alias("_folded"))  # a column of its own is folded once, not for each trigram
    held = F.array_compact(F.array(*(F.when(F.col("_folded").contains(t), F.lit(t)) for t in trigrams)))
    return folded.select(F.explode(held).alias("trigram"), key).distinct()


def candidate_rules(postings: DataFrame, key: str, queries: dict[str, list[set[str]]]) -> DataFrame:
    """For each key, the rules whose trigram query its postings satisfy."""
    held = postings.groupBy(key).agg(F.collect_set("trigram").alias("held"))  # no more than the rules' trigrams

    def satisfied(query: list[set[str]]) -> Column:
        return reduce(Column.__and__, (F.arrays_overlap("held", F.array(*map(F.lit, sorted(any_of)))) for any_of in query))

    rules = F.array_compact(F.array(*(F.when(satisfied(q), F.lit(rule)) for rule, q in queries.items())))
    return held.select(key, rules.alias("_rules")).where(F.size("_rules") > 0)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans``: (kind, start, end), by start and then in rule order.

    Rows are indexed by a hash, in which columns beside the text keep copies of it in
    different tasks; a clash of hashes only adds a text to scan.  A null or empty text has no spans;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    queries = {rule: q for rule, pattern in RULES.items() if (q := trigram_query(pattern))}
    trigrams = sorted({t for q in queries.values() for any_of in q for t in any_of})
    docs, restored = apart(docs, text)
    hashed = [f.name for f in docs.schema if isinstance(f.dataType, AtomicType)]
    keyed = docs.withColumn("_text_key", F.xxhash64(*hashed))
    candidates = candidate_rules(trigram_postings(keyed, text, "_text_key", trigrams), "_text_key", queries)

    def matches(rule: str, order: int) -> Column:
        possible = F.array_contains("_rules", rule) if rule in queries else F.col(text).rlike(RULES[rule])
        spans = find_spans(F.col(text), RULES[rule], possible, context=0)
        if rule == "assign":
            spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], RULES[rule], 2)) >= _SHORTEST_VALUE)
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(rule).alias("kind")))

    ordered = F.array_sort(F.concat(*(matches(rule, k) for k, rule in enumerate(RULES))))
    spans = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return restored(keyed.join(candidates, "_text_key", "left").withColumn("secret_spans", spans).drop("_text_key", "_rules"))


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with each span replaced by ``mask``; overlapping spans share one mask."""

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(done["part"], done["at"] - done["from"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        shown = F.when(span["start"] < done["at"], F.lit("")).otherwise(F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["from"].alias("from"), done["part"].alias("part"), F.concat(done["out"], F.array(F.concat(gap, shown))).alias("out"))

    def add_chunk(done: Column, chunk: Column) -> Column:
        # Only the chunk's own part of a long text is searched for its gaps.
        past = F.greatest(done["at"], F.coalesce(F.array_max(chunk["end"]), F.lit(0)))
        part = F.substring(text, done["at"] + 1, past - done["at"])
        first = F.struct(done["at"].alias("at"), done["at"].alias("from"), part.alias("part"), F.array().cast("array<string>").alias("out"))
        return F.transform(F.array(F.aggregate(chunk, first, add)), lambda a: F.struct(a["at"].alias("at"), F.concat(done["out"], F.array(F.array_join(a["out"], ""))).alias("out")))[0]

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(in_chunks(spans), first, add_chunk, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in each document, so that none is trained on."""
    found = find_secrets(load(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secret_spans", lambda s: s["kind"].isin(*BASE_RULES))
    counts = [count_spans(base, k).alias(f"n_{k}") for k in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secret_spans")).alias("spans"))
