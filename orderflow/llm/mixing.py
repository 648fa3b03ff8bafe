"""Mixing sources to target weights with a cap on repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.llm.columns import apart
from orderflow.operators.windows import global_row_numbers
from orderflow.session import load, written

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3.0
_SLICES = 4096  # a source is cut into this many random slices; the last one taken is taken in part


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, sharing out the total size.

    Each source gets its weight's share.  Those above ``max_epochs`` times
    their size are clamped there, and what they can't take goes to the others by
    weight, until none is above.  Each pass clamps at least one source and
    returns two sums to the driver; the sources stay distributed.
    """
    cap = F.col("source_size") * max_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1  # of target for each unit of weight
    while True:
        full = cap <= level * F.col("weight")
        n, taken, weight = sources.agg(F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == clamped or not weight:
            break
        clamped, level = n, (total - (taken or 0.0)) / weight
    return sources.withColumn("target", F.least(cap, level * F.col("weight")).cast("double"))


def mix_sources(docs: DataFrame, weights: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id", seed: int = 7, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``, the words the mix takes of each row.

    ``weights`` has one row (source, weight) for each source; null is a source
    of its own.  A target of 2.3 times its source takes every document twice
    and a random 0.3 of the source once more.  That part is made of whole
    documents in a seeded random order, except for the last slice of that order,
    whose documents are taken in part, so that the target is met closely even if
    a source has few or very long documents.  Rows of size 0 take nothing.
    Reruns agree; rows with the same key are taken alike.
    """
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_SLICES))
    docs, restored = apart(docs, size, source, key)
    slotted = docs.withColumn("_slot", slot)
    slices = slotted.groupBy(F.col(source).alias("source"), "_slot").agg(F.sum(size).alias("_slice")).transform(lambda d: written(d, "mix-slices"))
    sizes = slices.groupBy("source").agg(F.sum("_slice").alias("source_size"))
    named = weights.select(F.col("source").alias("_named"), "weight")
    targets = water_fill(written(sizes.join(named, F.col("source").eqNullSafe(F.col("_named"))).drop("_named"), "mix-sources"), max_epochs)
    # The words to take beyond whole repetitions run through the slices in order.
    order = Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_slice").over(order), F.lit(0))
    epochs = F.floor(F.try_divide(F.col("target"), F.col("source_size")))
    rest = F.col("target") - epochs * F.col("source_size")
    part = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide(rest - F.col("_before"), F.col("_slice"))))
    goals = targets.select(F.col("source").alias("_of"), "source_size", "target")
    plan = slices.withColumn("_before", before).join(goals, F.col("source").eqNullSafe(F.col("_of")))
    plan = plan.select("_of", F.col("_slot").alias("_in"), "source_size", "target", F.coalesce(epochs + part, F.lit(0.0)).alias("_times"))
    joined = slotted.join(plan, F.col(source).eqNullSafe(F.col("_of")) & (F.col("_slot") == F.col("_in")))
    taken = F.round(F.col(size) * F.col("_times")).cast("bigint")
    return restored(joined.withColumn("taken", taken).drop("_slot", "_of", "_in", "_times"))


def rotating_weights(docs: DataFrame, source: str = "source") -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    ranked = global_row_numbers(sources, [F.col("source").asc_nulls_last()], "_rank")
    return ranked.select("source", ((F.col("_rank") - 1) % 3 + 1).alias("weight"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix at the sources' target weights takes."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = written(docs, "mix-sizes")
    return mix_sources(sized, rotating_weights(sized)).select("doc_id", "size", "source_size", "target", "taken")
