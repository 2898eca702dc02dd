"""Analyzers for the search index and the prefix index.

Lower-casing is Unicode-aware and accents are kept; there is no stemming and
no stop-word list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns of the two analyzers (Java regular expressions).
STANDARD_TOKEN = r"[\p{L}\p{N}_]+(?:['.][\p{L}\p{N}_]+)*"
SIMPLE_TOKEN = r"\p{L}+"

# Indexed text fields of the serving catalog and the analyzer of each.
STANDARD_FIELDS = ("title", "articleType", "mfg_brand_name", "season")
SIMPLE_FIELDS = ("baseColour", "gender", "masterCategory", "subCategory")
FIELD_ANALYZER = {**{f: "standard" for f in STANDARD_FIELDS}, **{f: "simple" for f in SIMPLE_FIELDS}}

WHITESPACE = r"\s+"


def tokens(text: Column, analyzer: str) -> Column:
    """Array of lower-cased tokens of ``text`` under ``analyzer``; empty for null."""
    pattern = STANDARD_TOKEN if analyzer == "standard" else SIMPLE_TOKEN
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(pattern), 0),
                      F.array().cast("array<string>"))


def words(text: Column) -> Column:
    """Lower-cased words of ``text`` split at runs of white space, empty words dropped."""
    return F.filter(F.split(F.lower(text), WHITESPACE), lambda w: F.length(w) > 0)


def edge_grams(word: Column, min_len: int = 3, max_len: int = 7) -> Column:
    """Prefixes of ``word`` of ``min_len`` to ``min(len, max_len)`` code points.

    A word shorter than ``min_len`` gives an empty array.
    """
    n = F.least(F.length(word), F.lit(max_len))
    return F.when(n >= min_len, F.transform(F.sequence(F.lit(min_len), n),
                                            lambda k: F.substring(word, 1, k))).otherwise(
        F.array().cast("array<string>"))
