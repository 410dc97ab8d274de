"""snapboard: leaderboard and snapshot analytics as Spark DataFrame jobs.

The package turns periodic snapshots of per-account metrics (a polled
leaderboard) and free-text registrations into scored boards, team standings,
time series and recap statistics. Every operator is a function from
DataFrames to DataFrames, so Catalyst plans the whole job; I/O and streams
stay at the edges (``sources`` and ``streaming``).
"""

from snapboard.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
