"""Operating parameters of the feeds, with their standard values."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class FeedSettings:
    """Parameters shared by both feeds.

    frame_chars      characters of binary frame in front of every payload
    local_zone       zone of the wall clock the stations write their times in
    max_age_hours    a reading older than this (against the arrival wall clock) is stale
    dedup_before_h   a copy is dropped when a kept copy arrived up to this long before it
    dedup_after_h    ... or up to this long after it
    retention_h      how long streaming dedup remembers kept points (None: forever)
    utm_zone         UTM zone (northern hemisphere) of the station coordinates
    now              run as if started at this instant: later records don't exist yet, and
                     freshness counts against it (None: against each reading's arrival)
    """

    frame_chars: int = 6
    local_zone: str = "Europe/Berlin"
    max_age_hours: int = 8
    dedup_before_h: int = 24
    dedup_after_h: int = 24
    retention_h: int | None = 48
    utm_zone: int = 32
    now: datetime | None = None


DEFAULT = FeedSettings()

# Feed labels used in combined outputs.
GAUGE = "gauge"
LEVEL = "level"
