"""Competition parameters, frozen in one object.

All instants are UTC. The clock is never read implicitly: every job that
depends on "now" takes an ``as_of`` argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

UTC = timezone.utc


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """A timezone-aware UTC instant."""
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Parameters of one competition.

    ``event_start``/``event_end`` bound the scoring window (both inclusive).
    ``handicap_power`` is the exponent of the strength handicap and
    ``guild_power`` the team-size exponent (0 sums scores, 1 averages them).
    """

    event_start: datetime = utc(2026, 7, 15, 16, 0)
    event_end: datetime = utc(2026, 7, 16, 17, 30)
    handicap_power: float = 0.235
    guild_power: float = 0.5
    score_unit: float = 1e18
    active_share: float = 0.05
    min_report_gain: float = 1e18
    report_rows: int = 50
    category_rows: int = 12
    poll_interval: timedelta = field(default=timedelta(minutes=30))
    gains_hours: int = 1
    # default clocks used by the published jobs
    final_as_of: datetime = utc(2026, 7, 17, 0, 0)

    def phase(self, instant: datetime) -> str:
        """'pre' before the start, 'live' up to the end inclusive, else 'post'."""
        if instant < self.event_start:
            return "pre"
        if instant <= self.event_end:
            return "live"
        return "post"


DEFAULT_SETTINGS = Settings()
