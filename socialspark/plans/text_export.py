"""The whole cleaning job from raw text files, as the network exports them.

The folder holds one text table (see ``sources.text_tables``) per raw and profile
table.  Fields are found by name.  Rows that can't be read, or whose ids or times
are no such thing, go to the rejects with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialspark.operators import cleaning, threads
from socialspark.session import cut_lineage, use_utc, write_owned
from socialspark.sources.export_csv import ABSENT, parse_id, parse_time
from socialspark.sources.text_tables import read_text_table, write_text_table

# The columns that the jobs use; a "!" marks those that every row must have.
RAW = {
    "posts": "post_id! person_id! creation_date!",
    "comments": "comment_id! person_id! creation_date! location_ip content reply_to_post_id reply_to_comment_id place_id",
    "likes": "person_id! post_id! creation_date!",
    "blacklist": "comment_id!",
}
PROFILES = {
    "person_places": "person_id! place_id!",
    "person_interests": "person_id! tag_id!",
    "person_orgs": "person_id! org_id! class_year",
    "knows": "person_id! friend_id!",
}
TEXTS = ("location_ip", "content")
BAD_FIELD = "bad_field"


def read_typed(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a text table with typed columns, and its rejects: ``table_name, record, reason``."""
    marked = (RAW | PROFILES)[table].split()
    names = [c.rstrip("!") for c in marked]
    text, unreadable = read_text_table(spark, f"{folder.rstrip('/')}/{table}", names)

    def typed(name: str) -> F.Column:
        return F.col(name) if name in TEXTS else parse_time(name) if name == "creation_date" else parse_id(name)

    good = F.lit(True)
    for c, name in zip(marked, names):
        ok = typed(name).isNotNull()
        good = good & (ok if c.endswith("!") else ok | F.col(name).isNull())
    checked = cut_lineage(text.select(F.struct(*(typed(c).alias(c) for c in names)).alias("row"), good.alias("good"),
                                      F.when(~good, F.to_json(F.struct(*names))).alias("record")), compression="zstd")
    rejects = checked.where("NOT good").select("record", F.lit(BAD_FIELD).alias("reason")).unionByName(
        unreadable.select("record", "reason"))
    return checked.where("good").select("row.*"), rejects.select(F.lit(table).alias("table_name"), "record", "reason")


def clean_text_export(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Clean the text tables under ``folder`` and write the results under ``out``.

    Writes clean ``posts``, ``comments`` and ``likes`` as text, the profile tables
    as Parquet, ``unread`` and ``rejects`` with a reason per row, and the ``audit``
    of rows read, removed and kept.  Returns the comments as written: each with its
    root post, and -1 as the parent of a top-level comment.
    """
    use_utc(spark)
    read = {table: read_typed(spark, folder, table) for table in RAW | PROFILES}
    posts, comments, likes, blacklist = (read[t][0] for t in RAW)
    for table in PROFILES:
        write_owned(read[table][0], f"{out}/{table}")
    unread = None
    for _, rejects in read.values():
        unread = rejects if unread is None else unread.unionByName(rejects)
    write_owned(unread, f"{out}/unread")

    distinct = cleaning.distinct_comments(comments)  # not stored, as only the export needs the texts
    chains = cut_lineage(threads.resolve_reply_chains(
        distinct.select("comment_id", "reply_to_post_id", "reply_to_comment_id"), blacklist))
    clean_posts = cut_lineage(cleaning.clean_posts(posts))
    judged = cut_lineage(cleaning.judge_likes(cleaning.distinct_likes(likes), clean_posts))
    roots = chains.where(F.col("status") == threads.ROOT).select("comment_id", "post_id")
    export = cut_lineage(distinct.join(roots, "comment_id").select(
        "comment_id", "person_id", "creation_date", "location_ip", "content", "post_id",
        F.coalesce("reply_to_comment_id", F.lit(ABSENT)).alias("reply_to_comment_id"), "place_id"), compression="zstd")

    write_text_table(clean_posts, f"{out}/posts")
    write_text_table(export, f"{out}/comments")
    write_text_table(cleaning.valid_likes(judged).withColumnRenamed("ts", "creation_date"), f"{out}/likes")
    write_owned(cleaning.rejects_table(cleaning.unresolved_comments(distinct, chains), cleaning.rejected_likes(judged)),
                f"{out}/rejects", partition_by=["table_name"])
    write_owned(cleaning.audit(posts, comments, likes, chains, judged), f"{out}/audit")
    return export
