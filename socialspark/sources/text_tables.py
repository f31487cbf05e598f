"""Text tables whose quoted fields may hold separators, quotes and line breaks.

Such a file can't be cut at any line break, so one task would have to read all of
it.  Here many tasks read its blocks line by line.  A line begins a record if the
number of quotes before it is even.  Counting quotes per block, and adding up the
counts along the file, tells each block whether it begins inside a field.

The first line of each file names its columns, in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialspark.session import cut_lineage, write_owned

FORMAT = {"sep": "|", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false"}
UNREADABLE = "unreadable"
NO_FIELD = "\x00"  # stands for a field without text, and so keeps it apart from a quoted empty text


PLACE = T.StructType([T.StructField("above_even", T.BooleanType()), T.StructField("nth_even", T.IntegerType()),
                      T.StructField("nth_odd", T.IntegerType())])


@F.pandas_udf(PLACE)
def _places(lines: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Whether the quotes above a line in its block are even in number, and how many
    lines of the block up to this one have an even and an odd number above them.

    A task reads the lines of a block one after the other, so none has to be moved.
    """
    last = None
    for file, block, quotes in lines:
        if quotes.empty:
            yield pd.DataFrame({"above_even": [], "nth_even": [], "nth_odd": []})
            continue
        goes_on = 0 if last is None else ((file == last[0]) & (block == last[1])).astype("int64")
        before, evens, odds = (0, 0, 0) if last is None else last[2:]
        upto = quotes.groupby([file, block]).cumsum() + goes_on * before
        even = (upto - quotes) % 2 == 0
        nth_even = even.astype("int64").groupby([file, block]).cumsum() + goes_on * evens
        nth_odd = (~even).astype("int64").groupby([file, block]).cumsum() + goes_on * odds
        last = tuple(s.iloc[-1] for s in (file, block, upto, nth_even, nth_odd))
        yield pd.DataFrame({"above_even": even, "nth_even": nth_even, "nth_odd": nth_odd})


def _records(spark: SparkSession, path: str) -> DataFrame:
    """``file, no, record``: the records of each file, counted from 1 with the header."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        "value", quotes.cast("long").alias("quotes"))
    lines = cut_lineage(lines.withColumn("place", _places(F.xxhash64("file"), "block", "quotes"))
                        .select("file", "block", "value", "quotes", "place.*"), compression="zstd")
    # One row per block of a file, so its blocks fit in one task, and all of them in a broadcast.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    outside = F.col("quotes_before") % 2 == 0
    blocks = (lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.max("nth_even").alias("evens"), F.max("nth_odd").alias("odds"))
        .withColumn("quotes_before", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)))
        .withColumn("records", F.when(outside, F.col("evens")).otherwise(F.col("odds")))
        .select("file", "block", outside.alias("outside"),
                F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("records_before")))
    numbered = lines.join(F.broadcast(cut_lineage(blocks)), ["file", "block"]).withColumn(
        "no", F.col("records_before") + F.when(F.col("outside"), F.col("nth_even")).otherwise(F.col("nth_odd")))
    whole = (F.col("above_even") == F.col("outside")) & (F.col("quotes") % 2 == 0)
    at = (F.col("nth_even") + F.col("nth_odd")).alias("at")
    pieces = cut_lineage(numbered.where(~whole).groupBy("file", "no").agg(
        F.array_sort(F.collect_list(F.struct("block", at, "value"))).alias("lines"))
        .select("file", "no", F.array_join(F.transform("lines", lambda x: x["value"]), "\n").alias("record")), compression="zstd")
    return numbered.where(whole).select("file", "no", F.col("value").alias("record")).unionByName(pieces)


def read_text_table(spark: SparkSession, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The named columns as text, and the records that can't be read: ``file, no, record, reason``.

    A record is unreadable if it has another number of fields than its file's
    header.  An empty field is null, and a quoted empty one is an empty text.
    Columns that a header lacks are null, empty lines are skipped.
    """
    records = _records(spark, path)
    headers = cut_lineage(records.where("no = 1").select("file", F.col("record").alias("header")))
    rows = records.where("no > 1 AND record <> ''").join(F.broadcast(headers), "file")  # one header per file
    found, bad = None, None
    for (header,) in headers.select("header").distinct().collect():  # the orders in which files name their columns
        names = [n.strip().strip('"') for n in header.split("|")]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_bad"]])
        fields = F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "),
                            {**FORMAT, "columnNameOfCorruptRecord": "_bad", "multiLine": "true", "nullValue": NO_FIELD})
        parsed = rows.where(F.col("header") == header).select("file", "no", "record", fields.alias("f"))
        good = parsed.where("f._bad IS NULL").select(
            *((F.col(f"f.`{c}`") if c in names else F.lit(None).cast("string")).alias(c) for c in columns))
        rest = parsed.where("f._bad IS NOT NULL").select("file", "no", "record", F.lit(UNREADABLE).alias("reason"))
        found, bad = (good, rest) if found is None else (found.unionByName(good), bad.unionByName(rest))
    if found is None:
        found = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
        bad = spark.createDataFrame([], "file string, no long, record string, reason string")
    return found, bad


def write_text_table(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as text files with a header each; times keep their microseconds."""
    write_owned(rows, path, fmt="csv", header="true", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", **FORMAT)
