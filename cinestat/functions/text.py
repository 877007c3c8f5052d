"""Column expressions over catalogue text: genre tokens, name lists, titles and word sets."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A genre separator: a comma plus any whitespace (space, tab, LF, VT, FF, CR) right after it.
GENRE_SEPARATOR = ",[ \\t\\n\\x0B\\f\\r]*"

# Characters that are not Unicode letters or decimal digits separate words.
WORD_SEPARATOR = "[^\\p{L}\\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Lower-case the whole text and trim spaces (only U+0020) at both ends."""
    return F.lower(F.trim(_col(c)))


def genre_tokens(c: Column | str) -> Column:
    """Array of genre tokens: normalised text split at each separator.

    Only the whole text is trimmed, so space before a comma stays in its token; a trailing
    comma yields an empty token, the empty string yields one empty token, and repeated
    tokens are kept.
    """
    return F.split(normalize_text(c), GENRE_SEPARATOR, -1)


def name_list(c: Column | str) -> Column:
    """Distinct names of a comma-separated list, each trimmed of spaces, empty names dropped.

    Case and accents are kept, so names compare exactly after trimming.
    """
    names = F.transform(F.split(_col(c), ",", -1), lambda x: F.trim(x))
    return F.array_distinct(F.filter(names, lambda x: x != ""))


@F.pandas_udf(T.StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """Unicode NFKC normal form; Spark SQL has no built-in for it."""
    return texts.map(lambda t: unicodedata.normalize("NFKC", t) if isinstance(t, str) else None)


# Unicode whitespace: Java's ASCII classes plus every separator character.
_SPACE = "[\\s\\p{Z}\\x1C-\\x1F\\x85]"


def norm_title(c: Column | str) -> Column:
    """Title in Unicode NFKC form, lower-cased, trimmed, inner whitespace runs made one space."""
    folded = F.lower(nfkc(_col(c)))
    trimmed = F.regexp_replace(folded, f"^{_SPACE}+|{_SPACE}+$", "")
    return F.regexp_replace(trimmed, f"{_SPACE}+", " ")


def word_set(c: Column | str) -> Column:
    """Distinct lower-case words of a text, split at every non letter-or-digit character."""
    pieces = F.split(F.lower(_col(c)), WORD_SEPARATOR, -1)
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def word_count(c: Column | str) -> Column:
    """Number of words (with repeats) of a text, by the word_set splitting rule."""
    pieces = F.split(F.lower(_col(c)), WORD_SEPARATOR, -1)
    return F.size(F.filter(pieces, lambda x: x != ""))
