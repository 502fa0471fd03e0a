"""Reproducible uniform numbers derived from a row's id.

``uniform(purpose, id)`` is the first 8 hex digits of MD5('<seed>:<purpose>:<id>')
read as an integer and divided by 2^32.  Because it depends only on the id, a
split or sample made with it does not change with partitioning, row order or
retries, and copies of a trip always land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmeter.spec import SEED


def uniform(purpose, id_col, seed: int = SEED) -> Column:
    """Uniform number in [0, 1) for ``id_col`` under ``purpose``.

    ``purpose`` may be a Python string or a string Column (for per-epoch salts).
    """
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    salt = F.lit(purpose) if isinstance(purpose, str) else purpose
    digest = F.md5(F.concat(F.lit(f"{seed}:"), salt, F.lit(":"), ident.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
