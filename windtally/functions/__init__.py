"""Column expressions: statistic keys, payload decoding and encoding, event-time windows."""

from windtally.functions.keys import key_part, sale_key, sale_pair
from windtally.functions.payload import (
    BAD_REASONS,
    decoded_payload,
    sale_json,
    statistic_json,
)
from windtally.functions.time import window_end, window_start

__all__ = [
    "BAD_REASONS",
    "decoded_payload",
    "key_part",
    "sale_json",
    "sale_key",
    "sale_pair",
    "statistic_json",
    "window_end",
    "window_start",
]
