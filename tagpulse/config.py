"""Default settings of the pipeline.

Every job takes these as parameters; the values here are only defaults.
"""

from __future__ import annotations

from datetime import timedelta

# Default refresh tick of the jobs: 2026-03-01 00:00:00 UTC in epoch milliseconds.
DEFAULT_TICK_MS = 1772323200000

# Trailing horizon of the batch view and the refresh interval between ticks.
DEFAULT_HORIZON = timedelta(hours=3)
DEFAULT_INTERVAL = timedelta(minutes=30)

# Collector settings: topic name and the one language kept.
DEFAULT_TOPIC = "TwitterStreaming"
LANGUAGE = "en"

# Tags of a post are stored joined by this delimiter; this string alone means "no tags".
TAG_DELIMITER = ", "
NO_TAG_SENTINEL = "null"


def to_millis(span: timedelta | int) -> int:
    """A duration as whole milliseconds; integers are taken as milliseconds already."""
    if isinstance(span, timedelta):
        return int(span / timedelta(milliseconds=1))
    return int(span)
