"""Scalar column expressions used across the operators (all JVM-side)."""

from questline.functions.numeric import half_up_mean, half_up_ratio, half_up_scaled
from questline.functions.text import html_escape, norm_name
from questline.functions.ids import uuid_from_key
from questline.functions.time import as_timestamp, iso_utc, seconds_between_micros

__all__ = [
    "half_up_mean",
    "half_up_ratio",
    "half_up_scaled",
    "html_escape",
    "norm_name",
    "uuid_from_key",
    "as_timestamp",
    "iso_utc",
    "seconds_between_micros",
]
