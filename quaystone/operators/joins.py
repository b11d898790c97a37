"""Join hints that check what they assume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_small(side: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``side`` marked for broadcast if it has at most ``most_rows`` rows, else unchanged, for Spark to plan."""
    return F.broadcast(side) if side.limit(most_rows + 1).count() <= most_rows else side
