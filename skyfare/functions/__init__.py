"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from skyfare.functions.dates import date_key, parse_date
from skyfare.functions.keys import child_key, itinerary_sk, surrogate_key
from skyfare.functions.packed import element, split_packed, token_count

__all__ = [
    "child_key",
    "date_key",
    "element",
    "itinerary_sk",
    "parse_date",
    "split_packed",
    "surrogate_key",
    "token_count",
]
