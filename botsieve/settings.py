"""Detection settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Defaults of the detector: window and slide in minutes, the three rule
# limits, the lateness bound, entry lifetime, idle gap and micro-batch length.
DEFAULT_WINDOW_MINUTES = 10
DEFAULT_SLIDE_MINUTES = 5
DEFAULT_EVENT_LIMIT = 1000
DEFAULT_RATIO_LIMIT = 3
DEFAULT_CATEGORY_LIMIT = 5
DEFAULT_LATENESS_SECONDS = 10
DEFAULT_TTL_SECONDS = 10
DEFAULT_IDLE_MINUTES = 10
DEFAULT_BUCKET_MINUTES = 10
DEFAULT_BATCH_SECONDS = 1

# Names of the two expiring sets and the blocklist key prefix.
LOGS_SET = "logs"
BOTS_SET = "bots"
BLOCKLIST_PREFIX = "bots"

# Default topics and consumer group of the message queue.
DEFAULT_TOPIC = "web-clicks"
DEFAULT_LINE_TOPIC = "web-clicks-line"
DEFAULT_GROUP = "events_default_group"


@dataclass(frozen=True)
class RuleLimits:
    """Thresholds of the three bot rules; every comparison is strict."""

    event_limit: int = DEFAULT_EVENT_LIMIT
    ratio_limit: int = DEFAULT_RATIO_LIMIT
    category_limit: int = DEFAULT_CATEGORY_LIMIT


@dataclass(frozen=True)
class SlidingWindow:
    """Epoch-aligned windows ``[start, start + size)`` every ``slide`` minutes."""

    size_minutes: int = DEFAULT_WINDOW_MINUTES
    slide_minutes: int = DEFAULT_SLIDE_MINUTES

    @property
    def size(self) -> str:
        return f"{self.size_minutes} minutes"

    @property
    def slide(self) -> str:
        return f"{self.slide_minutes} minutes"
