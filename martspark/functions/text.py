"""Text expressions: tokenising, trimming and cleaning words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as the tokeniser understands it: space, tab, LF, VT, FF and CR.
# Other Unicode spaces (for example U+00A0) belong to tokens.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
TOKEN_PATTERN = "[^ \\t\\n\\x0B\\f\\r]+"

# The punctuation marks removed from a word label: full stop, comma, exclamation and question mark.
LABEL_PUNCTUATION = ".,!?"

# Characters U+0000 to U+0020 (controls, tab, CR, LF and space) trimmed from both ends of a field.
EDGE_CONTROL_CHARS = "".join(chr(code) for code in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line) -> Column:
    """Array of maximal runs of non-ASCII-white-space characters; never holds an empty token."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def tokens_keep_empty(line) -> Column:
    """Split a right-trimmed line at every run of ASCII white space.

    A line that starts with white space yields one empty token before its words. The line
    must already be right-trimmed (see :func:`rtrim_ascii_space`) and non-empty.
    """
    return F.split(_col(line), ASCII_SPACE_CLASS + "+", -1)


def rtrim_ascii_space(line) -> Column:
    return F.rtrim(_col(line), F.lit(" \t\n\x0b\f\r"))


def token_count(line) -> Column:
    return F.size(tokens(line))


def strip_punctuation(word) -> Column:
    """Remove every '.', ',', '!' and '?' anywhere in the text."""
    return F.translate(_col(word), LABEL_PUNCTUATION, "")


def word_label(word) -> Column:
    """Lower-case (Unicode default rules) and strip the label punctuation."""
    return strip_punctuation(F.lower(_col(word)))


def trim_controls(text) -> Column:
    """Strip characters U+0000..U+0020 (tabs and CR included) from both ends; nulls stay null.

    Plain ``F.trim`` only removes spaces, which would leave tabs and carriage returns, so the
    whole set of characters is given to it.
    """
    return F.trim(_col(text), F.lit(EDGE_CONTROL_CHARS))


def strip_bom(text) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    c = _col(text)
    return F.when(c.startswith("\ufeff"), c.substr(F.lit(2), F.length(c))).otherwise(c)


def contains_text(text, needle: str) -> Column:
    """Case-sensitive substring test; a null text never matches."""
    return _col(text).contains(needle)
