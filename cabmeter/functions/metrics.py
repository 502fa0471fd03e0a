"""Per-row loss terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def smooth_l1(error, beta: float = 1.0) -> Column:
    """Smooth L1 (Huber-like) loss of one error: e^2/(2 beta) below beta, else |e| - beta/2."""
    e = F.col(error) if isinstance(error, str) else error
    return F.when(F.abs(e) < beta, e * e / (2.0 * beta)).otherwise(F.abs(e) - beta / 2.0)
