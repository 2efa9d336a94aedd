"""Helpers for matching party names and quoting SQL identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(identifier: str) -> str:
    """Backtick-quote a column or table name so that Spark treats dots and spaces literally."""
    return "`" + identifier.replace("`", "``") + "`"


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, collapsing runs of spaces and tabs into a single space."""
    return F.trim(F.regexp_replace(F.lower(name), "[ \t]+", " "))


def fuzzy_match_keys(name: Column) -> Column:
    """Return blocking keys: hashes of the name and each variant with one code point deleted.

    Names within edit distance 1 always share a key, and names that share a key are within edit
    distance 2, so joining on these keys finds all matches with few false positives.
    """

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(
            F.concat(F.left(name, position - 1), F.substr(name, position + 1))
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(name) + 1), hash_deletion)
    )
