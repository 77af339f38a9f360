"""Column expressions shared by the listing reports."""

from imobi.functions.expressions import (
    band_by_upper_bounds,
    bedroom_band,
    cast_double,
    center_zone,
    location_label,
    price_band,
    round_half_even,
)

__all__ = [
    "band_by_upper_bounds",
    "bedroom_band",
    "cast_double",
    "center_zone",
    "location_label",
    "price_band",
    "round_half_even",
]
