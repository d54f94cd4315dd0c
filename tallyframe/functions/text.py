"""Column expressions for splitting text into words.

A token is a maximal run of characters other than the five whitespace
characters below. Vertical tab, no-break space and other Unicode spaces are
ordinary characters. After splitting, every left double quotation mark is
removed from each token, so a token made only of such marks becomes the empty
word and is still counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only word delimiters: space, tab, line feed, carriage return, form feed.
DELIMITERS = " \t\n\r\f"

# Removed from every token after splitting (U+201C LEFT DOUBLE QUOTATION MARK).
REMOVED_MARK = "“"


def pieces(line: Column) -> Column:
    """``line`` split at every delimiter, empty pieces included.

    The other delimiters are first mapped to a space, so the split is on one
    literal character, which is cheaper than a regular expression. Runs of
    delimiters, and delimiters at either end, leave empty pieces.
    """
    return F.split(F.translate(line, DELIMITERS[1:], " " * (len(DELIMITERS) - 1)), " ")


def clean_token(token: Column) -> Column:
    """Token with every left double quotation mark removed."""
    return F.replace(token, F.lit(REMOVED_MARK), F.lit(""))


def words(line: Column) -> Column:
    """Array of the words of ``line``, in order, quotation marks removed.

    Empty pieces are dropped before any character is removed from a token,
    so a token made only of quotation marks stays as an empty word.
    """
    return F.transform(F.filter(pieces(line), lambda t: F.length(t) > 0), clean_token)
