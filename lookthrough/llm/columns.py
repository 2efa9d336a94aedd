"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def estimate_hash_rank(key: Column, count: Column) -> Column:
    """Estimate the rank of a 64-bit hash among ``count`` hashes, so sampling avoids a full sort."""
    return (key / 2.0**64 + 0.5) * count


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"work_{uuid.uuid4().hex}"


def explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode an array into one row per struct. Struct fields replace columns of the same name."""
    temp_column = temp_column_name()
    with_structs = df.withColumn(temp_column, structs)
    fields = with_structs.schema[temp_column].dataType.elementType.names
    return (
        with_structs.drop(*fields)
        .select("*", F.inline_outer(temp_column))
        .drop(temp_column)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once even if a later filter reads a field."""
    return explode_structs(df, F.array(struct))
