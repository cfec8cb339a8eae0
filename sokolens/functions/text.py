"""Unicode-aware text expressions. Spark's `trim` and `initcap` treat only the ASCII space as whitespace."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{Nd}"
_CASED_LETTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def to_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def _starts_with_visible_ascii(text: Column) -> Column:
    """Check whether the first character is visible ASCII. This fast path avoids a costly trim for most strings."""
    return text.between("!", "~")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    text = to_column(text)
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        F.substring(text, -1, 1)
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    text = to_column(text)
    return text.isNotNull() & (
        _starts_with_visible_ascii(text) | (F.btrim(text, F.lit(WHITE_SPACE)) != "")
    )


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first string that is neither null nor empty. Whitespace-only strings count as non-empty."""
    return F.coalesce(*(F.nullif(text, F.lit("")) for text in texts))


def fold(text: Column | str) -> Column:
    """Normalize text for comparison: lowercase, collapse whitespace and trim. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"{SPACE}+", " ")
    )


def extract_words(text: Column | str) -> Column:
    """Tokenize the text into lowercase alphanumeric words, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def title_case(text: Column | str) -> Column:
    """Lowercase each letter that follows a cased letter and uppercase the rest, so 4x4 becomes 4X4."""
    parts = F.split(text, f"(?<=[^{_CASED_LETTERS}])")
    capitalised = F.transform(
        parts,
        lambda part: F.concat(
            F.upper(F.left(part, F.lit(1))), F.lower(F.substr(part, F.lit(2)))
        ),
    )
    return F.array_join(capitalised, "")


def first_matching_label(text: Column | str, labels: Mapping[str, str]) -> Column:
    """Return the label for the first key of `labels` found in the lowercased text, or null.

    Key order sets the precedence. A regex alternation would pick the leftmost match instead.
    """
    lowercased = F.lower(text)
    return F.coalesce(
        *(
            F.when(F.contains(lowercased, F.lit(keyword)), label)
            for keyword, label in labels.items()
        )
    )
