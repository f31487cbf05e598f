"""Readers for the raw export, profile tables and the message feed.

Each table is one Parquet dataset under a root folder.  Readers return the
lazy scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialspark.session import path_exists

RAW_TABLES = ("posts", "comments", "likes", "blacklist")
PROFILE_TABLES = ("persons", "person_places", "person_orgs", "person_interests", "knows", "targets")
FEED_TABLE = "event_messages"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def input_version(spark: SparkSession, root: str, names: tuple[str, ...]) -> str:
    """A value that changes with the files of the named tables: their names, sizes and times.

    Jobs that store what they derive from a folder use it to notice new input.
    Spark lists the files; their content is not read.
    """
    paths = [p for p in (table_path(root, n) for n in names) if path_exists(spark, p)]
    if not paths:
        return ""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1]}"


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def read_comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments")


def read_likes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "likes")


def read_blacklist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blacklist")


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_TABLE)
