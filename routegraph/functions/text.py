"""Column expressions for cleaning and parsing raw text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    col,
    lit,
    regexp_extract,
    split,
    substring,
    transform,
    when,
)

# Unicode White_Space, plus the four information separators U+001C to U+001F.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; plain ``trim`` removes only U+0020."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: most text starts and ends with visible ASCII, and checking is ten times cheaper than trimming.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def null_if_in(text: Column, null_markers: Sequence[str]) -> Column:
    """Replace exact matches of ``null_markers`` with null. Padded markers are left unchanged."""
    return when(~text.isin(list(null_markers)), text)


def equipment_types(equipment: Column | str, separator: str = ";") -> Column:
    """Split an equipment list into distinct, trimmed, non-empty aircraft types, preserving order."""
    aircraft_types = transform(split(equipment, re.escape(separator)), strip)
    return array_remove(array_distinct(aircraft_types), "")


def lenient_id(text: Column | str) -> Column:
    """Parse an id that may be formatted like ``12.0``. Return null on invalid input or 64-bit overflow.

    The value is never cast to double, so ids above 2^53 stay exact.
    """
    return regexp_extract(text, r"\A([+-]?[0-9]+)(?:\.[0-9]+)?\z", 1).try_cast("bigint")
