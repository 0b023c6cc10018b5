"""Column expressions: everything here stays JVM-side and inside whole-stage codegen."""

from brasa.functions.calendar import calendar_parts, cyclical_encoding
from brasa.functions.geo import haversine_km
from brasa.functions.parsing import (
    blank_to_null,
    decimal_or_null,
    detection_time,
    whole_number_or_null,
)
from brasa.functions.risk import risk_class

__all__ = [
    "blank_to_null", "calendar_parts", "cyclical_encoding", "decimal_or_null",
    "detection_time", "haversine_km", "risk_class", "whole_number_or_null",
]
