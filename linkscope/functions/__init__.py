"""Column functions shared by the operators: text decoding, compact timestamps and folding."""

from linkscope.functions.text import decode_binary_columns, fold_text, utf8_text
from linkscope.functions.timestamps import (
    compact_epoch_seconds,
    compact_timestamp,
    seconds_to_timestamp,
    touched_problem,
)

__all__ = [
    "compact_epoch_seconds",
    "compact_timestamp",
    "decode_binary_columns",
    "fold_text",
    "seconds_to_timestamp",
    "touched_problem",
    "utf8_text",
]
