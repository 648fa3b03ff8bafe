"""Data-quality helpers: defaults for blank flags, validation splits, stage audit."""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from orderflow.functions.text import is_blank


def default_when_blank(df: DataFrame, col: str, default: str) -> DataFrame:
    """Replace blank text (null, white space, the word null) by ``default``."""
    return df.withColumn(col, F.when(is_blank(col), F.lit(default)).otherwise(F.col(col)))


def split_valid(df: DataFrame, col: str, expected: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``col`` equals ``expected`` exactly, and the distinct other rows.

    The valid side keeps repeats; the invalid side (nulls included) is distinct.
    Empty input gives two empty DataFrames.
    """
    ok = F.col(col).eqNullSafe(F.lit(expected))
    return df.where(ok), df.where(~ok).distinct()


def run_checks(df: DataFrame, table: str, checks: dict[str, Column], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Counts of each named check, and the failing rows with their check.

    ``checks`` maps names to conditions that are true for rows that fail, and never null.  The
    first result has (table_name, check_name, checked, failed) for every check, also
    without failures or rows; one pass counts them all.  The second has
    (table_name, check_name, row), the row's ``columns`` as JSON text, so that rows
    of different tables fit into one.
    """
    counted = df.agg(F.count("*").alias("checked"), *[F.count_if(fails).alias(f"_{name}") for name, fails in checks.items()])
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"_{name}").alias("failed")) for name in checks]))
    counts = counted.select("checked", each).select(F.lit(table).alias("table_name"), "check_name", "checked", "failed")
    failed = F.explode(F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in checks.items()])))
    rows = df.select(F.lit(table).alias("table_name"), failed.alias("check_name"), F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"))
    return counts, rows


AUDIT_SCHEMA = StructType(
    [
        StructField("tablename", StringType()),
        StructField("timetaken", StringType()),
        StructField("count", LongType()),
        StructField("status", BooleanType()),
        StructField("message", StringType()),
        StructField("generatedate", TimestampType()),
    ]
)


@dataclass
class StageAudit:
    """Collects one audit row per written table of a job."""

    rows: list[tuple] = field(default_factory=list)

    def record(self, table: str, started: float, count: int | None, ok: bool, message: str) -> None:
        elapsed = f"{time.monotonic() - started:.3f}s"
        self.rows.append((table, elapsed, count, ok, message, dt.datetime.now(dt.timezone.utc)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, AUDIT_SCHEMA)
