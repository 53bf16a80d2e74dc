"""Column expressions: text cleaning, number parsing, banding, JSON checks."""

from .bands import WEIGHT_CLASSES, WEIGHT_CUTS_KG, band_classify, band_ordinal
from .numbers import (
    int_cast_fails,
    is_number_text,
    lenient_int,
    lenient_range_part,
    measure_numbers,
    numeric_envelope,
    range_midpoint,
    range_part,
    range_part_fails,
    round_half_away,
    strict_int,
)
from .text import UNICODE_SPACES, blank_to_null, display_label, is_blank, partition_value, unicode_trim

__all__ = [
    "UNICODE_SPACES",
    "WEIGHT_CLASSES",
    "WEIGHT_CUTS_KG",
    "band_classify",
    "band_ordinal",
    "blank_to_null",
    "display_label",
    "int_cast_fails",
    "is_blank",
    "is_number_text",
    "lenient_int",
    "lenient_range_part",
    "measure_numbers",
    "numeric_envelope",
    "partition_value",
    "range_midpoint",
    "range_part",
    "range_part_fails",
    "round_half_away",
    "strict_int",
    "unicode_trim",
]
