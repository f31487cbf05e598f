"""The cleaned view of one raw export, shared by every job that reads it.

Cleaning is the expensive, iterative step (root resolution), so it runs once
per session and state of the export's files: the reply-chain resolution and the clean posts,
comments and judged likes are written to the checkpoint folder once and feed
every analytics job, as a production deployment materialises the clean
tables once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from socialspark.operators import cleaning, threads
from socialspark.session import cut_lineage, use_utc
from socialspark.sources import tables

_CACHE: dict[tuple[str, str], tuple[str, "CleanedExport"]] = {}


class CleanedExport:
    """Lazy clean tables of the raw export under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # raw inputs -----------------------------------------------------------
    @property
    def raw_posts(self) -> DataFrame:
        return tables.read_posts(self.spark, self.root)

    @property
    def raw_comments(self) -> DataFrame:
        return tables.read_comments(self.spark, self.root)

    @property
    def raw_likes(self) -> DataFrame:
        return tables.read_likes(self.spark, self.root)

    @property
    def blacklist(self) -> DataFrame:
        return tables.read_blacklist(self.spark, self.root)

    # cleaned tables -------------------------------------------------------
    @cached_property
    def posts(self) -> DataFrame:
        """``post_id, person_id, creation_date``: one row per post, earliest export."""
        return cut_lineage(cleaning.clean_posts(self.raw_posts))

    @property
    def comments_distinct(self) -> DataFrame:
        return cleaning.distinct_comments(self.raw_comments)

    @cached_property
    def chains(self) -> DataFrame:
        """Purge and root resolution of every distinct comment (checkpointed)."""
        return cut_lineage(threads.resolve_reply_chains(
            self.comments_distinct.select("comment_id", "reply_to_post_id", "reply_to_comment_id"),
            self.blacklist))

    @cached_property
    def comments(self) -> DataFrame:
        """``comment_id, person_id, ts, post_id, parent_comment_id`` of resolved comments."""
        return cut_lineage(cleaning.resolved_comments(self.comments_distinct, self.chains))

    @property
    def unresolved(self) -> DataFrame:
        return cleaning.unresolved_comments(self.comments_distinct, self.chains)

    @property
    def purged(self) -> DataFrame:
        return cleaning.purged_ids(self.chains)

    @cached_property
    def judged_likes(self) -> DataFrame:
        """Every distinct like with the reason it is dropped (null when valid)."""
        return cut_lineage(cleaning.judge_likes(cleaning.distinct_likes(self.raw_likes), self.posts))

    @property
    def likes(self) -> DataFrame:
        """``person_id, post_id, ts`` of likes strictly after their post."""
        return cleaning.valid_likes(self.judged_likes)

    @property
    def rejected_likes(self) -> DataFrame:
        return cleaning.rejected_likes(self.judged_likes)


def cleaned_export(spark: SparkSession, root: str) -> CleanedExport:
    """The memoised ``CleanedExport`` of ``root`` for this Spark application; a
    new one when the files of the raw tables have changed."""
    use_utc(spark)
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    version = tables.input_version(spark, root, tables.RAW_TABLES)
    known, found = _CACHE.get(key, (None, None))
    if known != version or found.spark is not spark:
        found = CleanedExport(spark, root)
        _CACHE[key] = version, found
    return found
