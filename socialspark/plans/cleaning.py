"""Cleaning jobs over a raw export folder.

Each function takes the Spark session and the folder holding the raw tables
and returns a DataFrame; ``run_clean_export`` also writes the clean tables,
the rejects and the audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialspark.operators import cleaning
from socialspark.plans.cleaned import cleaned_export
from socialspark.session import cut_lineage, output_path, scratch_path, write_owned
from socialspark.sources import export_csv


def clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post, keeping the earliest of repeated or re-exported rows."""
    return cleaned_export(spark, root).posts


def purged_comment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Comments removed as blacklisted or below a blacklisted comment, with the
    number of reply steps from the nearest blacklisted ancestor."""
    return cleaned_export(spark, root).purged


def purge_blacklisted_comments(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw comment rows (all columns) that survive the blacklist purge.

    Also writes them to the job's output folder as ``comments``, with the
    number of distinct rows before and after the purge as ``counts``.
    """
    export = cleaned_export(spark, root)
    kept = cut_lineage(cleaning.purge_blacklisted(export.comments_distinct, export.chains))
    out = output_path(spark, root, "purge_blacklisted_comments")
    write_owned(kept, f"{out}/comments")
    before = export.chains.agg(F.count(F.lit(1)).alias("rows_before"))
    write_owned(before.crossJoin(kept.agg(F.count(F.lit(1)).alias("rows_after"))), f"{out}/counts")
    return kept


def clean_comments(spark: SparkSession, root: str) -> DataFrame:
    """Surviving comments with their thread's root post and direct parent."""
    return cleaned_export(spark, root).comments


def unresolved_comments(spark: SparkSession, root: str) -> DataFrame:
    """Surviving comments without a root post: no parent, missing parent or cycle."""
    return cleaned_export(spark, root).unresolved


def valid_likes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct likes strictly later than the post they like, also written as the
    pipe-separated like export in the job's output folder."""
    write_like_export(spark, root, output_path(spark, root, "valid_likes"))
    return cleaned_export(spark, root).likes


def rejected_likes(spark: SparkSession, root: str) -> DataFrame:
    """Likes dropped by cleaning, with ``unknown_post`` or ``not_after_post``."""
    return cleaned_export(spark, root).rejected_likes


def clean_social_export(spark: SparkSession, root: str) -> DataFrame:
    """The whole cleaning job: writes its outputs to the job's output folder,
    replacing those of an earlier run, and returns the audit counts per table."""
    return run_clean_export(spark, root, output_path(spark, root, "clean_social_export"))


def run_clean_export(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write clean ``posts``, ``comments`` and ``likes``, a ``rejects`` table
    with a reason per row and the ``audit`` counts under ``out``.

    Outputs are overwritten on rerun, so the job is idempotent; the audit is
    read back from what was written.
    """
    export = cleaned_export(spark, root)
    write_owned(export.posts, f"{out}/posts")
    write_owned(export.comments, f"{out}/comments")
    write_owned(export.likes, f"{out}/likes")
    write_owned(cleaning.rejects_table(export.unresolved, export.rejected_likes),
                f"{out}/rejects", partition_by=["table_name"])
    audit = cleaning.audit(export.raw_posts, export.raw_comments, export.raw_likes,
                           export.chains, export.judged_likes)
    write_owned(audit.coalesce(1), f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


def comment_export_layout(spark: SparkSession, root: str) -> DataFrame:
    """Write clean comments in the loader's five-column layout (``-1`` for no
    parent) to a new folder under the checkpoint folder, check that reading it
    back gives the clean comments exactly, and return the rows as written:
    ids as integers and the time as its millisecond UTC text."""
    out = scratch_path(spark, "comment_export")
    write_comment_export(spark, root, out)
    written = export_csv.read_layout(spark, out, export_csv.COMMENT_LAYOUT)
    return written.select(
        *[export_csv.parse_id(c).alias(c) for c in ("comment_id", "person_id")],
        "creation_date",
        *[export_csv.parse_id(c).alias(c) for c in ("post_id", "reply_to_comment_id")])


def write_comment_export(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the five-column pipe-separated comment export, check that reading
    it back gives the clean comments exactly, and return the read-back rows."""
    clean = cleaned_export(spark, root).comments
    export_csv.write_comment_export(clean, out)
    back = export_csv.read_comment_export(spark, out)
    export_csv.assert_same_rows(back, clean)
    return back


def write_like_export(spark: SparkSession, root: str, out: str) -> None:
    """Write valid likes pipe-separated with a header: person_id, post_id, creation_date."""
    export_csv.write_like_export(cleaned_export(spark, root).likes, out)


def blacklist_thread_sizes(spark: SparkSession, root: str) -> DataFrame:
    """For each blacklisted id, how many comments its purge removes and how deep."""
    export = cleaned_export(spark, root)
    return cleaning.blacklist_thread_sizes(export.comments_distinct, export.blacklist, export.chains)


def purged_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Per author with a purged comment: blacklisted, removed in a thread, total, kept."""
    export = cleaned_export(spark, root)
    per_comment = export.comments_distinct.select("comment_id", "person_id").join(
        export.chains.select("comment_id", "status", "depth"), "comment_id")
    purged = F.col("status") == "purged"
    counts = per_comment.groupBy("person_id").agg(
        F.count_if(purged & (F.col("depth") == 0)).alias("blacklisted"),
        F.count_if(purged & (F.col("depth") > 0)).alias("in_thread"),
        F.count_if(~purged).alias("kept"))
    return counts.where(F.col("blacklisted") + F.col("in_thread") > 0).select(
        "person_id", "blacklisted", "in_thread",
        (F.col("blacklisted") + F.col("in_thread")).alias("total"), "kept")


def reply_depths(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every clean comment below its top-level comment."""
    return cleaning.reply_depths(cleaned_export(spark, root).chains)


def subtree_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Direct replies, descendants and height below every clean comment."""
    return cleaning.subtree_sizes(cleaned_export(spark, root).comments)


def reply_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Comments whose parent chain loops back to them, grouped by cycle."""
    return cleaning.reply_cycles(cleaned_export(spark, root).comments_distinct)


def thread_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per root post: top-level comments, replies, deepest reply, participants,
    first and last comment time and how often the post's author took part."""
    export = cleaned_export(spark, root)
    depth = cleaning.reply_depths(export.chains).select("comment_id", "depth")
    authors = export.posts.select("post_id", F.col("person_id").alias("author_id"))
    rows = export.comments.join(depth, "comment_id").join(authors, "post_id", "left")
    return rows.groupBy("post_id").agg(
        F.count_if(F.col("parent_comment_id").isNull()).alias("comments"),
        F.count_if(F.col("parent_comment_id").isNotNull()).alias("replies"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_distinct("person_id").alias("participants"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(F.col("person_id") == F.col("author_id")).alias("author_replies"))


def thread_participation(spark: SparkSession, root: str) -> DataFrame:
    """Per root post: how many people took part, commented on the post, replied
    to a comment and replied to a reply, and how many pairs of different
    people replied to each other there.  Threads where people answer each
    other are conversations; threads of top-level comments only are broadcasts."""
    export = cleaned_export(spark, root)
    depth = cleaning.reply_depths(export.chains).select("comment_id", "depth")
    comments = export.comments.join(depth, "comment_id")
    # One row per (post, person) first, then plain counts: both aggregates
    # combine map-side, so a post holding most comments stays spread out.
    per_person = comments.groupBy("post_id", "person_id").agg(
        F.min("depth").alias("lo"), F.max("depth").alias("hi"))
    people = per_person.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("participants"),
        F.count_if(F.col("lo") == 0).alias("commenters"),
        F.count_if(F.col("hi") >= 1).alias("repliers"),
        F.count_if(F.col("hi") >= 2).alias("deep_repliers"))
    parents = export.comments.select(F.col("comment_id").alias("parent_comment_id"),
                                     F.col("person_id").alias("parent_person_id"))
    replies = (comments.where(F.col("parent_comment_id").isNotNull())
               .join(parents, "parent_comment_id")
               .where(F.col("person_id") != F.col("parent_person_id")))
    # A pair of people is mutual when each replied to the other in the thread.
    oriented = replies.select(
        "post_id", F.least("person_id", "parent_person_id").alias("a"),
        F.greatest("person_id", "parent_person_id").alias("b"),
        (F.col("person_id") < F.col("parent_person_id")).alias("a_replies"))
    mutual = (oriented.groupBy("post_id", "a", "b")
              .agg(F.count_if("a_replies").alias("a_to_b"), F.count_if(~F.col("a_replies")).alias("b_to_a"))
              .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
              .groupBy("post_id").agg(F.count(F.lit(1)).alias("mutual_pairs")))
    return people.join(mutual, "post_id", "left").select(
        "post_id", "participants", "commenters", "repliers", "deep_repliers",
        F.coalesce("mutual_pairs", F.lit(0)).cast("long").alias("mutual_pairs"))


def duplicate_likes(spark: SparkSession, root: str) -> DataFrame:
    """(person, post) pairs liked more than once, as copies or at different times."""
    likes = cleaned_export(spark, root).raw_likes
    per_pair = likes.groupBy("person_id", "post_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("creation_date").alias("distinct_times"),
        F.min("creation_date").alias("first_ts"), F.max("creation_date").alias("last_ts"))
    return per_pair.where(F.col("rows") > 1)


def id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Ids used by both a post and a comment, with who wrote each and what refers to the id."""
    export = cleaned_export(spark, root)
    comments = export.comments_distinct
    both = export.posts.select(F.col("post_id").alias("id"), F.col("person_id").alias("post_person_id")).join(
        comments.select(F.col("comment_id").alias("id"), F.col("person_id").alias("comment_person_id")), "id")
    replies = (comments.where(F.col("reply_to_comment_id").isNotNull())
               .groupBy(F.col("reply_to_comment_id").alias("id")).agg(F.count(F.lit(1)).alias("replies")))
    on_post = (comments.where(F.col("reply_to_post_id").isNotNull())
               .groupBy(F.col("reply_to_post_id").alias("id")).agg(F.count(F.lit(1)).alias("comments_on_post")))
    zero = F.lit(0).cast("long")
    return (both.join(replies, "id", "left").join(on_post, "id", "left")
            .select("id", "post_person_id", "comment_person_id",
                    F.coalesce("replies", zero).alias("replies"),
                    F.coalesce("comments_on_post", zero).alias("comments_on_post")))


def unified_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean posts, comments and likes as one event table tagged by kind, the
    shape the analytics jobs consume (post and comment ids stay apart by kind)."""
    export = cleaned_export(spark, root)
    no_id = F.lit(None).cast("long")
    posts = export.posts.select(F.lit("p").alias("kind"), F.col("post_id").alias("id"), "person_id",
                                F.col("creation_date").alias("ts"), "post_id",
                                no_id.alias("parent_comment_id"))
    comments = export.comments.select(F.lit("c").alias("kind"), F.col("comment_id").alias("id"), "person_id",
                                      "ts", "post_id", "parent_comment_id")
    likes = export.likes.select(F.lit("l").alias("kind"), no_id.alias("id"), "person_id", "ts", "post_id",
                                no_id.alias("parent_comment_id"))
    return posts.unionByName(comments).unionByName(likes)

# Reference SQL (DuckDB) stating what the cleaning jobs return, written as
# plain recursive CTEs so it shares no shortcut with the Spark plans.  The
# recursion walks down from blacklisted ids and from top-level comments; a
# purge walk through a cycle stops once its depth passes the comment count.
CLEANED_TABLES_SQL = """
WITH RECURSIVE
dc AS (SELECT DISTINCT ON (comment_id) * FROM comments),
bl AS (SELECT DISTINCT comment_id FROM blacklist),
purge_walk(comment_id, depth) AS (
    SELECT comment_id, CASE WHEN comment_id IN (SELECT comment_id FROM bl) THEN 0 ELSE 1 END
    FROM dc
    WHERE comment_id IN (SELECT comment_id FROM bl) OR reply_to_comment_id IN (SELECT comment_id FROM bl)
    UNION
    SELECT dc.comment_id, w.depth + 1
    FROM dc JOIN purge_walk w ON dc.reply_to_comment_id = w.comment_id
    WHERE w.depth < (SELECT count(*) FROM dc)
),
purged AS (SELECT comment_id, CAST(min(depth) AS INTEGER) AS depth FROM purge_walk GROUP BY comment_id),
survivors AS (SELECT * FROM dc WHERE comment_id NOT IN (SELECT comment_id FROM purged)),
root_walk(comment_id, post_id, depth, top_comment_id) AS (
    SELECT comment_id, reply_to_post_id, 0, comment_id FROM survivors WHERE reply_to_post_id IS NOT NULL
    UNION ALL
    SELECT s.comment_id, w.post_id, w.depth + 1, w.top_comment_id
    FROM survivors s JOIN root_walk w ON s.reply_to_comment_id = w.comment_id
    WHERE s.reply_to_post_id IS NULL
),
clean_comments AS (
    SELECT s.comment_id, s.person_id, s.creation_date AS ts, w.post_id,
           s.reply_to_comment_id AS parent_comment_id
    FROM survivors s JOIN root_walk w USING (comment_id)
),
clean_posts AS (
    SELECT post_id, arg_min(person_id, creation_date) AS person_id, min(creation_date) AS creation_date
    FROM posts GROUP BY post_id
),
judged_likes AS (
    SELECT l.person_id, l.post_id, l.creation_date AS ts,
           CASE WHEN p.post_id IS NULL THEN 'unknown_post'
                WHEN l.creation_date <= p.creation_date THEN 'not_after_post' END AS reason
    FROM (SELECT DISTINCT person_id, post_id, creation_date FROM likes) l
    LEFT JOIN clean_posts p USING (post_id)
),
valid_likes AS (SELECT person_id, post_id, ts FROM judged_likes WHERE reason IS NULL),
activity AS (
    SELECT post_id, CASE WHEN parent_comment_id IS NULL THEN 1 ELSE 0 END AS is_comment,
           CASE WHEN parent_comment_id IS NULL THEN 0 ELSE 1 END AS is_reply, 0 AS is_like,
           person_id, ts
    FROM clean_comments
    UNION ALL
    SELECT post_id, 0, 0, 1, person_id, ts FROM valid_likes
)
"""

CLEAN_POSTS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM clean_posts"
PURGED_COMMENT_IDS_SQL = CLEANED_TABLES_SQL + "SELECT comment_id, depth FROM purged"
CLEAN_COMMENTS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM clean_comments"
VALID_LIKES_SQL = CLEANED_TABLES_SQL + "SELECT * FROM valid_likes"
REJECTED_LIKES_SQL = CLEANED_TABLES_SQL + "SELECT * FROM judged_likes WHERE reason IS NOT NULL"
UNIFIED_EVENTS_SQL = CLEANED_TABLES_SQL + """
SELECT 'p' AS kind, post_id AS id, person_id, creation_date AS ts, post_id, CAST(NULL AS BIGINT) AS parent_comment_id
FROM clean_posts
UNION ALL
SELECT 'c', comment_id, person_id, ts, post_id, parent_comment_id FROM clean_comments
UNION ALL
SELECT 'l', CAST(NULL AS BIGINT), person_id, ts, post_id, CAST(NULL AS BIGINT) FROM valid_likes
"""
REPLY_DEPTHS_SQL = CLEANED_TABLES_SQL + (
    "SELECT comment_id, post_id, CAST(depth AS INTEGER) AS depth, top_comment_id FROM root_walk")
UNRESOLVED_COMMENT_IDS_SQL = CLEANED_TABLES_SQL + (
    "SELECT comment_id FROM survivors WHERE comment_id NOT IN (SELECT comment_id FROM clean_comments)")

PURGE_BLACKLISTED_COMMENTS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM survivors"

PURGED_BY_AUTHOR_SQL = CLEANED_TABLES_SQL + """
SELECT person_id,
       count(*) FILTER (WHERE comment_id IN (SELECT comment_id FROM bl)) AS blacklisted,
       count(*) FILTER (WHERE comment_id IN (SELECT comment_id FROM purged)
                        AND comment_id NOT IN (SELECT comment_id FROM bl)) AS in_thread,
       count(*) FILTER (WHERE comment_id IN (SELECT comment_id FROM purged)) AS total,
       count(*) FILTER (WHERE comment_id NOT IN (SELECT comment_id FROM purged)) AS kept
FROM dc GROUP BY person_id
HAVING count(*) FILTER (WHERE comment_id IN (SELECT comment_id FROM purged)) > 0
"""

THREAD_SUMMARY_SQL = CLEANED_TABLES_SQL + """
SELECT c.post_id, count(*) FILTER (WHERE c.parent_comment_id IS NULL) AS comments,
       count(*) FILTER (WHERE c.parent_comment_id IS NOT NULL) AS replies,
       CAST(max(w.depth) AS INTEGER) AS max_depth, count(DISTINCT c.person_id) AS participants,
       min(c.ts) AS first_ts, max(c.ts) AS last_ts,
       count(*) FILTER (WHERE c.person_id = p.person_id) AS author_replies
FROM clean_comments c JOIN root_walk w USING (comment_id) LEFT JOIN clean_posts p ON p.post_id = c.post_id
GROUP BY c.post_id
"""

DUPLICATE_LIKES_SQL = """
SELECT person_id, post_id, count(*) AS rows, count(DISTINCT creation_date) AS distinct_times,
       min(creation_date) AS first_ts, max(creation_date) AS last_ts
FROM likes GROUP BY person_id, post_id HAVING count(*) > 1
"""

ID_COLLISIONS_SQL = CLEANED_TABLES_SQL + """
SELECT p.post_id AS id, p.person_id AS post_person_id, c.person_id AS comment_person_id,
       (SELECT count(*) FROM dc x WHERE x.reply_to_comment_id = p.post_id) AS replies,
       (SELECT count(*) FROM dc x WHERE x.reply_to_post_id = p.post_id) AS comments_on_post
FROM clean_posts p JOIN dc c ON c.comment_id = p.post_id
"""

SUBTREE_SIZES_SQL = CLEANED_TABLES_SQL + """,
anc(id, a, d) AS (
    SELECT comment_id, parent_comment_id, 1 FROM clean_comments WHERE parent_comment_id IS NOT NULL
    UNION ALL
    SELECT anc.id, c.parent_comment_id, anc.d + 1
    FROM anc JOIN clean_comments c ON c.comment_id = anc.a WHERE c.parent_comment_id IS NOT NULL
)
SELECT c.comment_id,
       (SELECT count(*) FROM anc WHERE anc.a = c.comment_id AND anc.d = 1) AS direct_replies,
       (SELECT count(*) FROM anc WHERE anc.a = c.comment_id) AS descendants,
       CAST(coalesce((SELECT max(d) FROM anc WHERE anc.a = c.comment_id), 0) AS INTEGER) AS height
FROM clean_comments c
"""

# Unresolved survivors: walk up from each one through surviving comments
# (set semantics, so a cycle ends the walk) and name the terminal it reaches.
UNRESOLVED_COMMENTS_SQL = CLEANED_TABLES_SQL + """,
lost AS (SELECT * FROM survivors WHERE comment_id NOT IN (SELECT comment_id FROM clean_comments)),
up(start_id, cur) AS (
    SELECT comment_id, comment_id FROM lost
    UNION
    SELECT u.start_id, p.comment_id
    FROM up u JOIN survivors c ON c.comment_id = u.cur JOIN survivors p ON p.comment_id = c.reply_to_comment_id
    WHERE c.reply_to_post_id IS NULL
),
terminal AS (
    SELECT u.start_id,
           bool_or(c.reply_to_post_id IS NULL AND c.reply_to_comment_id IS NULL) AS no_parent,
           bool_or(c.reply_to_post_id IS NULL AND c.reply_to_comment_id IS NOT NULL
                   AND c.reply_to_comment_id NOT IN (SELECT comment_id FROM survivors)) AS missing_parent
    FROM up u JOIN survivors c ON c.comment_id = u.cur GROUP BY u.start_id
)
SELECT l.comment_id, l.person_id, l.reply_to_comment_id,
       CASE WHEN t.no_parent THEN 'no_parent' WHEN t.missing_parent THEN 'missing_parent' ELSE 'cycle' END AS reason
FROM lost l JOIN terminal t ON t.start_id = l.comment_id
"""

# Every (blacklisted id, comment below it) pair by walking down the replies,
# with the shortest number of steps; the id itself counts when present.
BLACKLIST_THREAD_SIZES_SQL = CLEANED_TABLES_SQL + """,
down(banned_id, member, d) AS (
    SELECT b.comment_id, c.comment_id, 1 FROM bl b JOIN dc c ON c.reply_to_comment_id = b.comment_id
    UNION
    SELECT w.banned_id, c.comment_id, w.d + 1
    FROM down w JOIN dc c ON c.reply_to_comment_id = w.member
    WHERE w.d < (SELECT count(*) FROM dc)
),
hits AS (
    SELECT banned_id, member, min(d) AS d FROM (
        SELECT * FROM down
        UNION ALL
        SELECT comment_id, comment_id, 0 FROM bl WHERE comment_id IN (SELECT comment_id FROM dc)
    ) GROUP BY banned_id, member
)
SELECT b.comment_id, b.comment_id IN (SELECT comment_id FROM dc) AS present,
       (SELECT count(*) FROM hits h WHERE h.banned_id = b.comment_id) AS removed,
       CAST((SELECT max(d) FROM hits h WHERE h.banned_id = b.comment_id) AS INTEGER) AS max_depth
FROM bl b
"""

# Reply cycles: the ids reachable upward from each comment (set semantics);
# a comment is on a cycle when it reaches itself, and then the ids it reaches
# are exactly its cycle.
REPLY_CYCLES_SQL = """
WITH RECURSIVE
dc AS (SELECT DISTINCT ON (comment_id) * FROM comments),
up(start_id, cur) AS (
    SELECT comment_id, reply_to_comment_id FROM dc WHERE reply_to_comment_id IS NOT NULL
    UNION
    SELECT u.start_id, c.reply_to_comment_id
    FROM up u JOIN dc c ON c.comment_id = u.cur WHERE c.reply_to_comment_id IS NOT NULL
)
SELECT start_id AS comment_id, min(cur) AS cycle_id, CAST(count(DISTINCT cur) AS INTEGER) AS cycle_length
FROM up
WHERE start_id IN (SELECT start_id FROM up WHERE cur = start_id)
GROUP BY start_id
"""

COMMENT_EXPORT_LAYOUT_SQL = CLEANED_TABLES_SQL + """
SELECT comment_id, person_id, strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS creation_date, post_id,
       coalesce(parent_comment_id, -1) AS reply_to_comment_id
FROM clean_comments
"""

THREAD_PARTICIPATION_SQL = CLEANED_TABLES_SQL + """,
deep AS (SELECT c.*, w.depth FROM clean_comments c JOIN root_walk w USING (comment_id)),
people AS (
    SELECT post_id, count(DISTINCT person_id) AS participants,
           count(DISTINCT person_id) FILTER (WHERE depth = 0) AS commenters,
           count(DISTINCT person_id) FILTER (WHERE depth >= 1) AS repliers,
           count(DISTINCT person_id) FILTER (WHERE depth >= 2) AS deep_repliers
    FROM deep GROUP BY post_id
),
answered AS (
    SELECT DISTINCT r.post_id, r.person_id AS replier, p.person_id AS answered
    FROM clean_comments r JOIN clean_comments p ON p.comment_id = r.parent_comment_id
    WHERE r.person_id <> p.person_id
),
mutual AS (
    SELECT x.post_id, count(*) AS mutual_pairs
    FROM answered x JOIN answered y
      ON y.post_id = x.post_id AND y.replier = x.answered AND y.answered = x.replier
    WHERE x.replier < x.answered GROUP BY x.post_id
)
SELECT p.post_id, p.participants, p.commenters, p.repliers, p.deep_repliers,
       coalesce(m.mutual_pairs, 0) AS mutual_pairs
FROM people p LEFT JOIN mutual m USING (post_id)
"""
