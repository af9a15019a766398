"""Parse exported CSV line by line, so a malformed line cannot affect other records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import all_of, with_columns_evaluated_once
from spreadlake.functions.numbers import DECIMAL_PATTERN, NON_FINITE_PATTERN
from spreadlake.operators.quotes import with_second
from spreadlake.schemas import SPREAD_COLUMNS

_NUMERIC_COLUMNS = ("bid", "ask", "spread")
_CSV_SCHEMA = ", ".join(f"{name} STRING" for name in (*SPREAD_COLUMNS, "malformed"))
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into the five spread columns, and add `second` and `reject_reason`.

    A valid line has exactly five fields: a valid timestamp, a book, and three doubles. Any field
    except the timestamp may be empty, quoted or not, and is then parsed as null.
    """
    parsed_df = with_columns_evaluated_once(
        lines_df, fields=F.from_csv("line", _CSV_SCHEMA, _CSV_OPTIONS)
    )
    fields_df = with_second(parsed_df.select("*", "fields.*"))
    double_pattern = rf"\A(?:{DECIMAL_PATTERN}|{NON_FINITE_PATTERN})\z"
    has_valid_numbers = all_of(
        F.isnull(name) | F.col(name).rlike(double_pattern) for name in _NUMERIC_COLUMNS
    )
    reject_reason = (
        F.when(F.isnotnull("malformed") | (F.col("line") == ""), "not_five_fields")
        .when(F.isnull("second"), "bad_timestamp")
        .when(~has_valid_numbers, "bad_number")
    )
    return with_columns_evaluated_once(fields_df, reject_reason=reject_reason).select(
        *lines_df.columns,
        "orderbook_timestamp",
        "book",
        *(F.col(name).try_cast("double").alias(name) for name in _NUMERIC_COLUMNS),
        "second",
        "reject_reason",
    )


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the valid lines with their five spread columns and `second`."""
    return (
        validate_lines(lines_df).filter(F.isnull("reject_reason")).drop("reject_reason")
    )
