"""Pricing fare requests: domain flags and model predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cabmeter.model.scoring import score
from cabmeter.operators.cleaning import box_passes, distance_passes, passengers_pass, timestamp_passes


def request_domain(df: DataFrame) -> Column:
    """True when a request passes every cleaning rule except the fare rule."""
    return timestamp_passes() & box_passes() & passengers_pass() & distance_passes()


def price_requests(derived: DataFrame, params: dict) -> DataFrame:
    """(request_id, in_domain, prediction) for derived request rows."""
    flagged = derived.withColumn("in_domain", request_domain(derived))
    return score(flagged, params, keep=("request_id", "in_domain"))
