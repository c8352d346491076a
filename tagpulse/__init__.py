"""tagpulse: trending hashtags over social posts, on Spark.

A Lambda-architecture pipeline expressed with DataFrames and Structured
Streaming: collect posts from raw statuses, archive them in a master table,
recompute tag counts over a trailing horizon (batch view), keep streaming
counts since the last refresh (speed view) and merge both into one ranking.
"""

__all__ = ["config", "schemas"]
