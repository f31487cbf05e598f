"""Pipe-separated text exports: the layouts the event loader reads.

The loader binds columns by position, one header line first:

* posts:    post_id | person_id | creation_date
* comments: comment_id | person_id | creation_date | post_id | reply_to_comment_id
            (``-1`` when the comment is top level)
* likes:    person_id | post_id | creation_date

Times are UTC ISO-8601 with milliseconds and a trailing ``Z``.  Ids are
written as integers; readers also accept ``"123.0"`` as some upstream tools
write nullable ids that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialspark.functions.time import iso_millis
from socialspark.session import write_owned

CSV_OPTIONS = {"sep": "|", "header": "true", "quote": '"', "escape": '"'}
ABSENT = -1

POST_LAYOUT = ["post_id", "person_id", "creation_date"]
COMMENT_LAYOUT = ["comment_id", "person_id", "creation_date", "post_id", "reply_to_comment_id"]
LIKE_LAYOUT = ["person_id", "post_id", "creation_date"]


ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)$"


def parse_id(col: F.Column | str) -> F.Column:
    """Text id to long: ``"123"`` or ``"123.0"``; anything else gives null."""
    col = F.col(col) if isinstance(col, str) else col
    text = F.trim(col)
    whole = F.regexp_extract(text, r"^(-?\d+)(\.0*)?$", 1)
    return F.when(whole != "", whole.try_cast("long"))


def parse_time(col: F.Column | str) -> F.Column:
    """ISO-8601 text with a zone, to the second or finer, to timestamp; bad text gives null."""
    col = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(col.rlike(ISO_TIME), col.try_cast("timestamp"))


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_layout(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a pipe-separated export by position as text columns named ``columns``."""
    return spark.read.options(**CSV_OPTIONS).schema(_text_schema(columns)).csv(path)


def read_layout_stream(spark: SparkSession, path: str, columns: list[str],
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of pipe-separated export files by position: each new
    file that lands in ``path`` is read once, as text columns ``columns``."""
    reader = spark.readStream.options(**CSV_OPTIONS).schema(_text_schema(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def typed_posts(raw: DataFrame) -> DataFrame:
    return raw.select(parse_id("post_id").alias("post_id"), parse_id("person_id").alias("person_id"),
                      parse_time("creation_date").alias("creation_date"))


def typed_comments(raw: DataFrame) -> DataFrame:
    """``comment_id, person_id, ts, post_id, parent_comment_id`` (``-1`` is no parent)."""
    parent = parse_id("reply_to_comment_id")
    return raw.select(
        parse_id("comment_id").alias("comment_id"), parse_id("person_id").alias("person_id"),
        parse_time("creation_date").alias("ts"), parse_id("post_id").alias("post_id"),
        F.nullif(parent, F.lit(ABSENT).cast("long")).alias("parent_comment_id"))


def typed_likes(raw: DataFrame) -> DataFrame:
    return raw.select(parse_id("person_id").alias("person_id"), parse_id("post_id").alias("post_id"),
                      parse_time("creation_date").alias("ts"))


LAYOUTS = {"posts": (POST_LAYOUT, typed_posts), "comments": (COMMENT_LAYOUT, typed_comments),
           "likes": (LIKE_LAYOUT, typed_likes)}


def stream_export(spark: SparkSession, path: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming twin of the export readers: typed ``posts``, ``comments`` or
    ``likes`` events from files arriving in ``path``."""
    columns, typed = LAYOUTS[table]
    return typed(read_layout_stream(spark, path, columns, max_files_per_trigger))


def comment_layout(clean_comments: DataFrame) -> DataFrame:
    """Clean comments in loader order, ``-1`` for an absent parent, time as text."""
    return clean_comments.select(
        "comment_id", "person_id", iso_millis("ts").alias("creation_date"), "post_id",
        F.coalesce("parent_comment_id", F.lit(ABSENT).cast("long")).alias("reply_to_comment_id"))


def write_comment_export(clean_comments: DataFrame, out: str) -> None:
    write_owned(comment_layout(clean_comments), out, fmt="csv", **CSV_OPTIONS)


def read_comment_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the comment export back to ``comment_id, person_id, ts, post_id, parent_comment_id``."""
    return typed_comments(read_layout(spark, path, COMMENT_LAYOUT))


def write_post_export(clean_posts: DataFrame, out: str) -> None:
    write_owned(clean_posts.select("post_id", "person_id",
                                   iso_millis("creation_date").alias("creation_date")),
                out, fmt="csv", **CSV_OPTIONS)


def read_post_export(spark: SparkSession, path: str) -> DataFrame:
    return typed_posts(read_layout(spark, path, POST_LAYOUT))


def write_like_export(valid_likes: DataFrame, out: str) -> None:
    write_owned(valid_likes.select("person_id", "post_id", iso_millis("ts").alias("creation_date")),
                out, fmt="csv", **CSV_OPTIONS)


def read_like_export(spark: SparkSession, path: str) -> DataFrame:
    return typed_likes(read_layout(spark, path, LIKE_LAYOUT))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Raise unless both DataFrames hold the same multiset of rows."""
    cols = expected.columns

    def counted(df: DataFrame, name: str) -> DataFrame:
        key = F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row")
        return df.select(key).groupBy("row").agg(F.count(F.lit(1)).alias(name))

    both = counted(actual, "a").join(counted(expected, "e"), "row", "full")
    if both.where(~F.col("a").eqNullSafe(F.col("e"))).limit(1).count():
        raise AssertionError("export does not read back to its source rows")


# Raw export files name their columns in the header; the loader's clean
# layouts above bind by position instead.  Raw header names per table, in the
# order they appear, mapped to the column names used here.
RAW_COLUMNS = {
    "posts": {"id": "post_id", "personId": "person_id", "creationDate": "creation_date",
              "locationIP": "location_ip", "content": "content", "tags": "tags", "forumId": "forum_id",
              "placeId": "place_id"},
    "comments": {"id": "comment_id", "personId": "person_id", "creationDate": "creation_date",
                 "locationIP": "location_ip", "content": "content", "reply_to_postId": "reply_to_post_id",
                 "reply_to_commentId": "reply_to_comment_id", "placeId": "place_id"},
}
RAW_LIKE_POSITIONS = ["person_id", "post_id", "creation_date"]
_ID_COLUMNS = {"post_id", "person_id", "comment_id", "reply_to_post_id", "reply_to_comment_id",
               "forum_id", "place_id"}


def read_raw_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw pipe-separated export of ``posts``, ``comments`` or ``likes``.

    Posts and comments bind by header name (only the known columns are kept),
    likes by position.  Ids go through ``parse_id`` (``"11.0"`` is 11), times
    through ``parse_time``; text that does not parse becomes null instead of
    failing the job, so the cleaning step can reject the row.
    """
    if table == "likes":
        raw = read_layout(spark, path, RAW_LIKE_POSITIONS)
        return raw.select(parse_id("person_id").alias("person_id"), parse_id("post_id").alias("post_id"),
                          parse_time("creation_date").alias("creation_date"))
    names = RAW_COLUMNS[table]
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    cols = []
    for source, target in names.items():
        if source not in raw.columns:
            continue
        col = F.col(f"`{source}`")
        if target in _ID_COLUMNS:
            col = parse_id(col)
        elif target == "creation_date":
            col = parse_time(col)
        cols.append(col.alias(target))
    return raw.select(*cols)
