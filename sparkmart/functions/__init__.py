"""Column expressions: date keys, masking policies, JSON text and value typing."""

from sparkmart.functions.dates import date_id, utc_date, utc_hour, utc_minute
from sparkmart.functions.json_text import json_string, row_json
from sparkmart.functions.masking import apply_masking, full_mask, null_mask, static_mask
from sparkmart.functions.values import amount_decimal, code_upper, word_lower

__all__ = [
    "amount_decimal", "apply_masking", "code_upper", "date_id", "full_mask", "json_string",
    "null_mask", "row_json", "static_mask", "utc_date", "utc_hour", "utc_minute", "word_lower",
]
