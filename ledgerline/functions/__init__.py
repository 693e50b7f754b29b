"""Column expressions shared by the loads: calendar parts, key text and text normalisation."""

from ledgerline.functions.calendar import date_parts, period_label, quarter_start
from ledgerline.functions.keys import composite_key, fact_row_id, key_text
from ledgerline.functions.text import normalise_text

__all__ = [
    "composite_key",
    "date_parts",
    "fact_row_id",
    "key_text",
    "normalise_text",
    "period_label",
    "quarter_start",
]
