"""File readers and writers: CSV, delimited text, JSON, XML, Parquet and ORC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",", infer: bool = False) -> DataFrame:
    """Delimited scan; text columns unless ``infer``; ``_c0..`` names without a header."""
    return spark.read.options(header=header, sep=sep, inferSchema=infer).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, header: bool = False, sep: str = ",") -> DataFrame:
    """Delimited scan with a declared schema."""
    return spark.read.schema(schema).options(header=header, sep=sep).csv(path)


def read_csv_dropmalformed(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Read CSV with a declared schema, setting malformed lines aside.

    A line is malformed when its field count differs from the schema or a
    non-empty field does not read as its type (surrounding spaces ignored).
    Returns ``(rows, malformed_lines)``; the second frame holds the raw text
    of every dropped line so the caller can count or inspect them.  The check
    runs on every column, so a bare ``count()`` cannot skip parsing.
    """
    raw = spark.read.text(path)
    fields = F.split(F.col("value"), _literal(sep), -1)
    names = [f.name for f in schema.fields]
    parsed = [F.trim(F.get(fields, i)) for i in range(len(names))]
    typed = [p.try_cast(f.dataType) for p, f in zip(parsed, schema.fields)]
    bad = F.size(fields) != len(names)
    for p, t in zip(parsed, typed):
        bad = bad | ((p != "") & t.isNull())
    marked = raw.select(F.col("value"), bad.alias("_bad"), *[F.when(p != "", t).alias(n) for p, t, n in zip(parsed, typed, names)])
    rows = marked.where(~F.col("_bad")).select(*names)
    malformed = marked.where(F.col("_bad")).select("value")
    return rows, malformed


def _literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", skip_prefixes: tuple[str, ...] = ()
) -> DataFrame:
    """Text lines split on ``sep``, skipping lines that start with any prefix.

    Fields are trimmed and cast to the schema; a missing field or one that
    does not read as its type becomes null.  Repeated lines stay repeated.
    """
    lines = spark.read.schema("value string").text(path)
    for p in skip_prefixes:
        lines = lines.where(~F.col("value").startswith(p))
    return split_typed(lines, "value", schema, sep)


def split_typed(df: DataFrame, col: str, schema: StructType, sep: str = ",", keep: list[str] | None = None) -> DataFrame:
    """Split a text column into typed fields (trimmed, ``try_cast``, null when missing)."""
    fields = F.split(F.col(col), _literal(sep), -1)
    out = [F.col(k) for k in (keep or [])]
    for i, f in enumerate(schema.fields):
        out.append(F.trim(F.get(fields, i)).try_cast(f.dataType).alias(f.name))
    return df.select(*out)


def read_drop_header(spark: SparkSession, paths: list[str] | str, names: list[str], sep: str = ",") -> DataFrame:
    """Read delimited text whose files repeat a header line; drop every header line.

    The header is the separator-joined column names.  Other lines are split
    into text columns in order; empty fields stay empty text.
    """
    header = sep.join(names)
    lines = spark.read.text(paths).where(F.col("value") != header)
    fields = F.split(F.col("value"), _literal(sep), -1)
    return lines.select(*[F.get(fields, i).alias(n) for i, n in enumerate(names)])


def read_with_schema_file(spark: SparkSession, path: str, schema_path: str, sep: str = ",") -> DataFrame:
    """Headerless CSV whose column names come from a separate comma-separated file.

    The schema file is a few bytes of column names, read through Spark; every
    field is text with surrounding spaces trimmed and empty fields null.
    """
    names_line = spark.read.text(schema_path).where(F.trim("value") != "").first()
    names = [n.strip() for n in names_line["value"].split(",")]
    schema = StructType([StructField(n, StringType()) for n in names])
    df = spark.read.schema(schema).options(header=False, sep=sep, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True).csv(path)
    return df.select(*[F.when(F.trim(n) != "", F.trim(n)).alias(n) for n in names])


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "errorifexists", files: int | None = None) -> None:
    """Delimited output.  The default mode refuses an existing folder.

    ``files=1`` writes one file.  One task writes it, so the rows are made in as many
    tasks as ever, and only their finished columns are sent to it.
    """
    out = df.repartition(files) if files else df
    out.write.mode(mode).options(header=header, sep=sep, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def write_text_lines_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """One text column as CSV, values kept byte for byte (quoted when needed)."""
    df.write.mode(mode).options(
        header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, quoteAll=True, escape='"'
    ).csv(path)


def read_text_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back :func:`write_text_lines_csv`: every line, empty ones as empty text.

    The null marker is a control character no text line carries, so a quoted
    empty field stays empty text.
    """
    return spark.read.schema("value string").options(
        header=False, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="\u0000"
    ).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False, corrupt_col: str | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """JSON Lines (or whole-file documents).  Corrupt lines land in ``corrupt_col``."""
    r = spark.read.option("multiLine", multiline).option("mode", mode)
    if corrupt_col:
        r = r.option("columnNameOfCorruptRecord", corrupt_col)
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines output; null fields are left out of each object."""
    df.write.mode(mode).json(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: StructType | str | None = None) -> DataFrame:
    """One row per ``row_tag`` element; attributes become ``_``-prefixed fields."""
    r = spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
    if schema is not None:
        r = r.schema(schema)
    return r.xml(path)


def read_xml_repeated(spark: SparkSession, path: str, row_tag: str, child: str) -> DataFrame:
    """One row per repeated child element of each row element."""
    df = read_xml(spark, path, row_tag)
    return df.select(F.explode(F.col(child)).alias(child)).select(f"{child}.*")


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str = "rows", mode: str = "errorifexists") -> None:
    """XML output with one ``row_tag`` element per row inside a ``root_tag`` element."""
    df.write.mode(mode).option("rowTag", row_tag).option("rootTag", root_tag).xml(path)


def write_parquet(df: DataFrame, path: str, compression: str = "zstd", mode: str = "errorifexists") -> None:
    """Parquet output with the given codec."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_orc(df: DataFrame, path: str, compression: str = "zstd", mode: str = "errorifexists") -> None:
    """ORC output with the given codec."""
    df.write.mode(mode).option("compression", compression).orc(path)


def copy_dataset(spark: SparkSession, source_format: str, source_options: dict, sink_format: str, sink_options: dict, mode: str = "errorifexists") -> DataFrame:
    """Move a dataset between formats or stores through Spark's generic reader and writer."""
    df = spark.read.format(source_format).options(**source_options).load()
    df.write.format(sink_format).mode(mode).options(**sink_options).save()
    return df


def decode_csv_column(df: DataFrame, col: str, schema_ddl: str, keep: list[str] | None = None) -> DataFrame:
    """Parse a column of CSV records with Spark's CSV parser (quotes honoured, spaces ignored)."""
    from pyspark.sql import functions as F

    opts = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true", "mode": "PERMISSIVE"}
    parsed = F.from_csv(F.col(col), schema_ddl, opts).alias("_rec")
    return df.select(*(keep or []), parsed).select(*(keep or []), "_rec.*")


def stream_lines(spark: SparkSession, fmt: str = "text", **options) -> DataFrame:
    """Stream of text lines in ``value`` from a socket, a folder of text files or any line source."""
    reader = spark.readStream.format(fmt).options(**options)
    return reader.load()
