"""Column builders: parsing of delivered text and planar geometry."""

from emberline.functions.geometry import (
    edge_sides,
    point_in_edges,
)
from emberline.functions.parsing import (
    acq_hour,
    first_number,
    parse_iso_date,
    parse_number,
    utc_day,
    utc_hour_start,
    year_month_label,
)

__all__ = [
    "acq_hour",
    "edge_sides",
    "first_number",
    "parse_iso_date",
    "parse_number",
    "point_in_edges",
    "utc_day",
    "utc_hour_start",
    "year_month_label",
]
