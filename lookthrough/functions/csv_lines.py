"""Strict CSV parsing with a rejection reason for each malformed line.

Spark's CSV reader silently pads, truncates or nulls malformed lines, and parses values such as
``NaN`` or ``1d`` as numbers. These expressions preserve malformed lines and report the error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.shares import is_finite

FIELD_PATTERN = r'\G([^,"]*+(?:"[^"]*+"[^,"]*+)*+),'
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes. Return null if the quotes are unbalanced."""
    quote_count = F.length(line) - F.length(F.replace(line, F.lit('"')))
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN)
    )
    return F.when(quote_count == 0, F.split(line, ",")).when(
        quote_count % 2 == 0, regex_fields
    )


def field_text(field: Column) -> Column:
    """Strip surrounding spaces and one pair of enclosing quotes from a raw field."""
    text = F.trim(field)
    return F.when(
        text.like('"%"'), F.substr(text, F.lit(2), F.length(text) - 2)
    ).otherwise(text)


def parse_stake_lines(
    lines: DataFrame, header: Column, column_names: Sequence[str]
) -> DataFrame:
    """Add ``status, party_id, child_id, relations_value`` to the non-blank rows of ``line_text``.

    ``header`` is the array of field names that applies to a line, and ``names`` are those of
    holder, company and share. The three values are null unless the status is ``ok``. An empty
    share is 0.
    """
    fields = F.col("fields")
    text_columns = {
        alias: field_text(
            F.get(fields, (F.array_position(header, name) - 1).cast("int"))
        )
        for alias, name in zip(["party_text", "child_text", "share_text"], column_names)
    }
    party, child, share = map(F.col, text_columns)
    typed_columns = {
        "party_id": F.when(party.rlike(INTEGER_PATTERN), party.try_cast("bigint")),
        "child_id": F.when(child.rlike(INTEGER_PATTERN), child.try_cast("bigint")),
        "relations_value": F.when(share == "", 0.0).when(
            share.rlike(NUMBER_PATTERN), share.try_cast("double")
        ),
    }
    status = (
        F.when(fields.isNull() | (F.size(fields) != F.size(header)), "field_count")
        .when((party == "") | (child == ""), "missing_id")
        .when(F.isnull("party_id") | F.isnull("child_id"), "bad_id")
        .when(~is_finite("relations_value"), "bad_share")
        .otherwise("ok")
    )
    return (
        lines.filter(F.trim("line_text") != "")
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == "ok", F.col(name))
                for name in typed_columns
            }
        )
        .select(*lines.columns, "status", *typed_columns)
    )
