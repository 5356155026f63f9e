"""Feature expressions shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Launch hype decays to 1/e (about a third) in this many days.
HYPE_DAYS = 150


def hype(days_since_release: str) -> Column:
    """Return the remaining fraction of launch hype: 1 until release, then decaying toward 0."""
    return F.expr(f"exp(-greatest({days_since_release}, 0) / {HYPE_DAYS})")


def log_multiple(premium: str) -> Column:
    """Return the log price-to-retail ratio, floored because a premium can round to exactly -1."""
    return F.expr(f"ln(greatest(1 + double({premium}), 1e-4))")


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value between ``-limit`` and ``limit``."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))
