"""Column expressions shared by the reports and the live queries."""

from .columns import (deviation_pct, eligible_name, exclusion_reason, fold_case, iso_utc_text,
                      market_cap, parse_event_time, range_pct, round_half_up, series_stride,
                      share_pct, shared_stride, stamp_run_time, zero_if_null)
from .ticks import decode_ticks, is_one_json_value

__all__ = [
    "decode_ticks", "deviation_pct", "eligible_name", "exclusion_reason", "fold_case",
    "is_one_json_value", "iso_utc_text", "market_cap", "parse_event_time", "range_pct",
    "round_half_up", "series_stride", "share_pct", "shared_stride", "stamp_run_time",
    "zero_if_null",
]
