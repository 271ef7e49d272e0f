"""Column expressions shared by the operators: distances, rounding, time arithmetic."""

from dockline.functions.geo import EARTH_RADIUS_KM, EARTH_RADIUS_M, haversine
from dockline.functions.numeric import clear_negative_zero, round_half_away
from dockline.functions.timeparts import (
    epoch_seconds,
    iso_weekday,
    month_start,
    parse_double,
    parse_timestamp,
    whole_second_minutes,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "EARTH_RADIUS_M",
    "haversine",
    "round_half_away",
    "clear_negative_zero",
    "epoch_seconds",
    "iso_weekday",
    "month_start",
    "parse_double",
    "parse_timestamp",
    "whole_second_minutes",
]
