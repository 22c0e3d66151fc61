"""Text cleaning and tokenization expressions (all JVM built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters of Java's \s: space, tab, LF, VT, FF, CR.
# Patterns end in \\z: $ would also match before a final line separator such as U+2028.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str = "text") -> Column:
    """Delete all but ASCII letters and the six whitespace characters, then lower-case.

    Deleted characters leave no gap and whitespace is neither trimmed nor
    collapsed; null stays null.  The runs of kept characters are extracted
    and joined rather than deleting the rest with ``regexp_replace``: same
    result, but it scales with the executor threads where a replacement per
    deleted character did not.
    """
    kept = F.regexp_extract_all(_col(text), F.lit("[a-zA-Z \\t\\n\\x0B\\f\\r]+"), 0)
    return F.lower(F.array_join(kept, ""))


def is_blank(text: Column | str = "text") -> Column:
    """True for empty text or text made only of the six whitespace characters."""
    return _col(text).rlike("^" + WHITESPACE_CLASS + r"*\z")


def tokenize(text: Column | str = "text") -> Column:
    """Lower-case and split at each whitespace character, like MLlib's Tokenizer.

    A leading separator gives a leading empty token and k adjacent
    separators give k-1 empty tokens; trailing separators give none.  Empty
    text gives one empty token, blank text none, and null is taken as empty.
    """
    t = F.coalesce(_col(text), F.lit(""))
    trimmed = F.regexp_replace(F.lower(t), WHITESPACE_CLASS + r"+\z", "")
    return F.when(
        t.rlike("^" + WHITESPACE_CLASS + r"+\z"), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, WHITESPACE_CLASS))


def shorten(value: Column | str, width: int = 60) -> Column:
    """Cut values longer than ``width`` to ``width - 3`` characters plus ``...``."""
    v = _col(value)
    return F.when(
        F.char_length(v) > width, F.concat(F.substring(v, 1, width - 3), F.lit("..."))
    ).otherwise(v)


def thousands(count: Column | str) -> Column:
    """A count written with thousands separators, such as ``6,990,280``."""
    return F.format_number(_col(count), 0)
