"""Delimited text with a header, written and read back without loss.

A field in quotes may hold delimiters, doubled quotes and line breaks; an empty field is null and
`""` is empty text. Files are cut into lines wherever Spark splits them, so that one large file is
read by many tasks; a line belongs to an open record if an odd number of quotes stands before it.
Only such lines are shuffled, to be joined to their record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import saved

_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_delimited(df: DataFrame, path: str) -> None:
    """Write flat columns as comma-separated text, a header in every file. Timestamps carry their offset."""
    (df.write.option("header", True).option("quote", '"').option("escape", '"').option("lineSep", "\n").option("timestampFormat", _INSTANT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def _records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every record of the files as file, number (0 is the header) and record, its raw text."""
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    lines = saved(spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), (quotes % 2).alias("odd")), "text-lines")
    # A part is what one task has read of one file. Its lines are numbered as if no record were open
    # before it, and as if one were; the parts before it tell which of the two holds.
    part = Window.partitionBy("file", "start").orderBy("line")
    before = part.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("open", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    parts = lines.groupBy("file", "start").agg(
        (F.sum("odd") % 2).alias("odds"), F.sum(1 - F.col("open")).alias("closed_starts"), F.sum("open").alias("open_starts"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("turned", F.coalesce(F.sum("odds").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("turned") == 1, F.col("open_starts")).otherwise(F.col("closed_starts"))
    parts = parts.select("file", "start", "turned", F.coalesce(F.sum(starts).over(earlier), F.lit(0)).alias("records"))
    lines = lines.join(parts, ["file", "start"]).withColumn("open", (F.col("open") + F.col("turned")) % 2)
    lines = lines.withColumn("number", F.col("records") + F.sum(1 - F.col("open")).over(part) - 1)
    whole = (F.col("open") == 0) & (F.col("odd") == 0)
    pieces = F.transform(F.sort_array(F.collect_list(F.struct("line", "value"))), lambda p: p["value"])
    return (lines.filter(whole).select("file", "number", F.col("value").alias("record"))
            .union(lines.filter(~whole).groupBy("file", "number").agg(F.array_join(pieces, "\n"))))


def _fields(record: Column, delimiter: str) -> Column:
    """The raw fields of a record; null if its quotes are out of place."""
    text = F.concat(F.lit(delimiter), record)
    field = f'{delimiter}("[^"]*+(?:""[^"]*+)*+"(?={delimiter}|\\z)|[^"{delimiter}][^{delimiter}]*+|(?={delimiter}|\\z))'
    return F.when(F.array_join(F.regexp_extract_all(text, F.lit(field), F.lit(0)), "") == text, F.regexp_extract_all(text, F.lit(field), F.lit(1)))


def read_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType, quarantine: str, delimiter: str = ",") -> DataFrame:
    """Read files with a header into the columns of `schema`, matched by name.

    A record with more or fewer fields than its file's header, misplaced quotes or a value that doesn't
    fit its column gets no row; it is written to the folder `quarantine` as file, record and reason. A column that
    the header lacks is null, one that the schema lacks is left out. Blank lines and empty files are skipped.
    """
    records = _records(spark, paths)
    # One row per file, as the list of files that Spark plans the scan with.
    headers = records.filter("number = 0").select("file", F.regexp_replace("record", "^\ufeff|\r$", "").alias("header"), F.endswith("record", F.lit("\r")).alias("crlf"))
    headers = headers.select("file", "crlf", _values(_fields(F.col("header"), delimiter)).alias("names"))
    rows = records.filter("number > 0").join(F.broadcast(headers), "file")
    rows = rows.withColumn("record", F.when(F.col("crlf"), F.regexp_replace("record", "\r$", "")).otherwise(F.col("record"))).filter("record != ''")
    rows = rows.withColumn("fields", _values(_fields(F.col("record"), delimiter)))
    found = [F.try_element_at("fields", F.nullif(F.array_position("names", f.name), F.lit(0)).cast("int")).alias(f"t{i}") for i, f in enumerate(schema)]
    rows = rows.select("file", "record", "fields", "names", *found).withColumns({f"c{i}": F.col(f"t{i}").try_cast(f.dataType) for i, f in enumerate(schema)})
    misfits = [F.when(F.col(f"t{i}").isNotNull() & F.col(f"c{i}").isNull(), F.lit(f"{f.name} is not {f.dataType.simpleString()}")) for i, f in enumerate(schema)]
    reason = (F.when(F.col("fields").isNull(), "misplaced quotes").when(F.size("fields") < F.size("names"), "too few fields")
              .when(F.size("fields") > F.size("names"), "too many fields").otherwise(F.coalesce(*misfits)))
    rows = saved(rows.select("file", "record", reason.alias("reason"), *[f"c{i}" for i in range(len(schema))]), "text-records")
    rows.filter("reason is not null").select("file", "record", "reason").write.parquet(quarantine)
    return rows.filter("reason is null").select(*[F.col(f"c{i}").alias(f.name) for i, f in enumerate(schema)])


def _values(fields: Column) -> Column:
    """Fields without their quotes; an empty one is null."""
    def value(f: Column) -> Column:
        inner = F.substring(f, F.lit(2), F.char_length(f) - 2)
        return F.when(f.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).when(f != "", f)

    return F.transform(fields, value)
