"""Spark-native analytics for social-network activity.

Cleans raw exports of posts, comments and likes, reports engagement of
active posts in event-time windows, and recommends whom to follow from
recent interactions and shared profile features.  Every job is a
DataFrame-in, DataFrame-out function; the batch definitions are the
semantics, and the streaming jobs reproduce them on closed windows.
"""

__version__ = "0.1.0"
