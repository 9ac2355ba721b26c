"""String cleaning and conversion."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def to_number(text: Column) -> Column:
    """Parse a decimal number as a double, returning null for any other input.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal.
    """
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def replace_each(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, case-sensitive replacements in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def remove_substring(text: Column, substring: str) -> Column:
    """Remove every occurrence of ``substring``."""
    return replace_each(text, [(substring, "")])


def split_part(text: Column, separator: str, index: int) -> Column:
    """Split on a literal separator and return the part at 0-based ``index``, or null if absent."""
    return F.get(F.split(text, rf"\Q{separator}\E", -1), index)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def folder_name(text: Column) -> Column:
    """Build a short, filesystem-safe directory name from the sanitized text and a hash suffix."""
    sanitized = F.right(F.regexp_replace(text, r"[^\w.-]", "_"), F.lit(80))
    return F.concat_ws("-", sanitized, F.hex(F.xxhash64(text)))
