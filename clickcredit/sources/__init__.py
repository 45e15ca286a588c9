"""Readers of the four raw inputs and the scoped scans over them."""

from clickcredit.sources.scans import (
    date_in_window,
    scan_orders,
    scan_packs,
    scan_sessions,
    scan_tracked_purchases,
)
from clickcredit.sources.tables import InputTables, read_input, read_inputs

__all__ = [
    "InputTables",
    "date_in_window",
    "read_input",
    "read_inputs",
    "scan_orders",
    "scan_packs",
    "scan_sessions",
    "scan_tracked_purchases",
]
