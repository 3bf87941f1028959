"""Column-level functions: JSON text, money, time and courier pay."""

from larder.functions.json_text import canonical_json, decode, is_json
from larder.functions.money import to_decimal, to_money
from larder.functions.time import calendar_parts, parse_api_ts, parse_doc_date, to_second

__all__ = [
    "canonical_json", "decode", "is_json", "to_decimal", "to_money",
    "calendar_parts", "parse_api_ts", "parse_doc_date", "to_second",
]
