"""Small hand-built input tables written as Parquet folders for the tests.

All rows are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pandas as pd

COMMENT_COLUMNS = ["comment_id", "person_id", "creation_date", "location_ip", "browser_used",
                   "content", "length", "reply_to_post_id", "reply_to_comment_id", "place_id"]


def t(text: str, day: str = "2012-02-02") -> datetime:
    return datetime.fromisoformat(f"{day}T{text}").replace(tzinfo=timezone.utc)


def posts_frame(rows):
    df = pd.DataFrame(rows, columns=["post_id", "person_id", "creation_date"])
    df["content"] = "made-up post"
    return df


def comments_frame(rows):
    """rows: (comment_id, person_id, time, reply_to_post_id, reply_to_comment_id)."""
    out = []
    for cid, pid, ts, post, parent in rows:
        out.append({"comment_id": cid, "person_id": pid, "creation_date": ts, "location_ip": "10.0.0.1",
                    "browser_used": "Firefox", "content": " made-up | text\n", "length": 16,
                    "reply_to_post_id": post, "reply_to_comment_id": parent, "place_id": None})
    df = pd.DataFrame(out, columns=COMMENT_COLUMNS)
    for c in ["reply_to_post_id", "reply_to_comment_id", "place_id"]:
        df[c] = df[c].astype("Int64")
    return df


SCHEMAS = {
    "posts": "post_id long, person_id long, creation_date timestamp, content string",
    "comments": ("comment_id long, person_id long, creation_date timestamp, location_ip string, "
                 "browser_used string, content string, length int, reply_to_post_id long, "
                 "reply_to_comment_id long, place_id long"),
    "likes": "person_id long, post_id long, creation_date timestamp",
    "blacklist": "comment_id long",
    "persons": "person_id long, browser_used string, location_ip string",
    "person_places": "person_id long, place_id long",
    "person_orgs": "person_id long, org_id long, class_year int",
    "person_interests": "person_id long, tag_id long",
    "knows": "person_id long, friend_id long",
    "targets": "person_id long",
    "event_messages": "topic string, partition int, offset long, published_at timestamp, value string",
}


def _plain(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def write_tables(spark, tables: dict[str, pd.DataFrame]) -> str:
    """Write each frame as ``<root>/<name>.parquet`` and return the new root folder."""
    root = tempfile.mkdtemp(prefix="socialspark-fixture-")
    for name, frame in tables.items():
        cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        rows = [tuple(_plain(v) for v in rec) for rec in frame[cols].itertuples(index=False)]
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def golden_tables() -> dict[str, pd.DataFrame]:
    """The hand-worked example: three posts, one purged thread, a revived post."""
    posts = posts_frame([(100, 1, t("08:00:00")), (200, 2, t("08:40:00")), (300, 3, t("09:00:00"))])
    comments = comments_frame([
        (11, 2, t("08:05:00"), 100, None),
        (12, 3, t("08:10:00"), None, 11),
        (13, 4, t("08:35:00"), None, 12),
        (14, 5, t("08:45:00"), 200, None),
        (15, 1, t("08:50:00"), None, 14),
        (16, 3, t("08:55:00"), None, 15),
        (17, 2, t("09:10:00"), 200, None),
        (18, 5, t("21:10:00"), 100, None),
    ])
    likes = pd.DataFrame([(2, 100, t("08:20:00")), (4, 200, t("08:30:00")), (1, 200, t("08:50:00")),
                          (5, 300, t("09:00:00")), (6, 100, t("09:00:00")), (4, 999, t("09:05:00"))],
                         columns=["person_id", "post_id", "creation_date"])
    persons = pd.DataFrame({"person_id": list(range(1, 8)), "browser_used": "Firefox",
                            "location_ip": "10.0.0.1"})
    return {
        "posts": posts, "comments": comments, "likes": likes,
        "blacklist": pd.DataFrame({"comment_id": [14]}),
        "persons": persons,
        "person_places": pd.DataFrame([(1, 10), (2, 20), (3, 10), (4, 30), (7, 10)],
                                      columns=["person_id", "place_id"]),
        "person_orgs": pd.DataFrame([(1, 50, 2001), (4, 50, None)], columns=["person_id", "org_id", "class_year"]),
        "person_interests": pd.DataFrame([(1, 7), (1, 8), (4, 7), (4, 8), (5, 8)],
                                         columns=["person_id", "tag_id"]),
        "knows": pd.DataFrame([(1, 2), (3, 1)], columns=["person_id", "friend_id"]),
        "targets": pd.DataFrame({"person_id": [1]}),
    }
