"""Tokenize text into terms.

Text is lowercased and split on the space character only. Leading and trailing characters outside
``[a-z0-9]`` are then stripped from each token. Inner characters are preserved, so ``#Stay-Home!``
becomes ``stay-home`` and a URL remains a single term.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _term_pattern(min_length: int) -> str:
    """Build a linear-time regex that matches from a token's first letter or digit to its last."""
    if min_length <= 1:
        return "[a-z0-9](?:[^ ]*[a-z0-9])?"
    return f"[a-z0-9][^ ]{{{min_length - 2},}}[a-z0-9]"


def terms_of(text: Column | str, min_length: int = 1) -> Column:
    """Extract an array of the terms in ``text`` with at least ``min_length`` code points, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_term_pattern(min_length)), 0)


def split_tokens(text: Column | str) -> Column:
    """Lowercase ``text`` and split it on spaces, keeping empty tokens."""
    return F.split(F.lower(text), " ")


def trim_token(token: Column | str) -> Column:
    """Extract the term from a lowercased token, or return an empty string if there is none."""
    return F.regexp_extract(token, _term_pattern(1), 0)
