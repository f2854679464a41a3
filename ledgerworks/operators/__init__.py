"""Reusable DataFrame operators that Spark has no single built-in for."""

from ledgerworks.operators.asof import asof_intervals, asof_join
from ledgerworks.operators.core import (first_by_order, global_rank, latest_per_key, pivot_sum,
                                        top_k_ranked, unpivot_nonzero, zip_explode)

__all__ = ["asof_intervals", "asof_join", "first_by_order", "global_rank", "latest_per_key", "pivot_sum",
           "top_k_ranked", "unpivot_nonzero", "zip_explode"]
