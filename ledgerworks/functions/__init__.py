"""Native Column expressions used by the jobs (no Python UDFs)."""

from ledgerworks.functions.money import (cents, div_round, from_units, round_half_away,
                                         scaled, share_of_pool, zero_if_null)
from ledgerworks.functions.periods import (period_end, period_from_parts, period_index,
                                           period_label, period_start, shift_period,
                                           to_period, year_boundaries)
from ledgerworks.functions.text import (blank_to_null, bucketize, classify, decode_labels,
                                        digits, document_number, job_type, right_digits,
                                        search_any)

__all__ = [
    "blank_to_null", "bucketize", "cents", "classify", "decode_labels", "digits", "div_round",
    "document_number", "from_units", "job_type", "period_end", "period_from_parts",
    "period_index", "period_label", "period_start", "right_digits", "round_half_away", "scaled",
    "search_any", "share_of_pool", "shift_period", "to_period", "year_boundaries",
    "zero_if_null",
]
