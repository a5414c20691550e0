"""Spark analytics for performance snapshots from a fleet of database servers."""

from snaptally.period import Period
from snaptally.session import build_session
from snaptally.sources.fleet import Fleet

__all__ = ["Fleet", "Period", "build_session"]
