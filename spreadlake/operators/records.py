"""Validate posted spread records and split the result into accepted and rejected rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import all_of, with_columns_evaluated_once
from spreadlake.functions.documents import has_path, with_parsed_document
from spreadlake.functions.numbers import is_finite, parse_price
from spreadlake.schemas import (
    RECORD_SCHEMA,
    RECORD_KEYS,
    SPREAD_COLUMNS,
    MAX_COLUMN_LENGTHS,
)

MESSAGE_REJECT_REASONS = ("not_object", "missing_key", "bad_text", "bad_number")

# Maps each numeric column of the table to its JSON key in a record.
_NUMERIC_JSON_KEYS = {"bid": "bids", "ask": "asks", "spread": "spread"}
# A non-string JSON value parsed as a string yields its raw JSON, which this pattern matches.
_NON_STRING_PATTERN = r"\A(?:[\[{]|(?:true|false|[-+.\deE]+)\z)"


def validate_messages(
    messages_df: DataFrame, max_lengths: Mapping[str, int] = MAX_COLUMN_LENGTHS
) -> DataFrame:
    """Add the five spread columns and a `reject_reason`, which is null for accepted records.

    The keys `bids` and `asks` map to `bid` and `ask`. Explicit nulls, extra keys, unparseable timestamps
    and incorrect spreads are all accepted, and nothing is recomputed. Supports batch and streaming input.
    """
    is_fast_path = F.isnull("unusual")
    record = F.col("document")
    numeric_columns = {
        name: F.when(is_fast_path, record[key]).otherwise(
            parse_price(_get_variant_field(key, "string"))
        )
        for name, key in _NUMERIC_JSON_KEYS.items()
    }
    has_required_keys = all_of(has_path("unusual", f"$.{key}") for key in RECORD_KEYS)
    has_valid_strings = all_of(
        F.schema_of_variant(_get_variant_field(key)).isin("STRING", "VOID")
        for key in MAX_COLUMN_LENGTHS
    )
    has_valid_numbers = all_of(
        F.isnotnull(name) | F.is_variant_null(_get_variant_field(key))
        for name, key in _NUMERIC_JSON_KEYS.items()
    )
    reject_reason = (
        F.when(F.isnull(record), "not_object")
        .when(~is_fast_path & ~has_required_keys, "missing_key")
        .when(
            has_long_text(max_lengths) | (~is_fast_path & ~has_valid_strings),
            "bad_text",
        )
        .when(~has_valid_numbers, "bad_number")
    )
    parsed_df = with_columns_evaluated_once(
        with_parsed_document(messages_df, RECORD_SCHEMA, _has_expected_types),
        **{key: record[key] for key in MAX_COLUMN_LENGTHS},
        **numeric_columns,
    )
    validated_df = with_columns_evaluated_once(parsed_df, reject_reason=reject_reason)
    return validated_df.select(*messages_df.columns, *SPREAD_COLUMNS, "reject_reason")


def _has_expected_types(record: Column) -> Column:
    has_string_types = all_of(
        ~record[key].rlike(_NON_STRING_PATTERN) for key in MAX_COLUMN_LENGTHS
    )
    return has_string_types & is_finite(
        *(record[key] for key in _NUMERIC_JSON_KEYS.values())
    )


def _get_variant_field(key: str, kind: str = "variant") -> Column:
    return F.try_variant_get("unusual", f"$.{key}", kind)


def has_long_text(max_lengths: Mapping[str, int] = MAX_COLUMN_LENGTHS) -> Column:
    """Check whether the timestamp or book exceeds its maximum length, by default the spread table's."""
    return ~all_of(
        F.length(name) <= max_length for name, max_length in max_lengths.items()
    )


def apply_reject_rules(validated_df: DataFrame, **rules: Column) -> DataFrame:
    """Set `reject_reason` to the name of the first matching rule for rows not already rejected."""
    rule_reasons = (F.when(condition, reason) for reason, condition in rules.items())
    return validated_df.withColumn(
        "reject_reason", F.coalesce("reject_reason", *rule_reasons)
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a reject reason, dropping the raw body."""
    return validated_df.filter(F.isnull("reject_reason")).drop("reject_reason", "body")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows as received, with their `reject_reason`."""
    return validated_df.filter(F.isnotnull("reject_reason")).drop(
        *SPREAD_COLUMNS, "second"
    )


def clear_accepted_bodies(validated_df: DataFrame) -> DataFrame:
    """Set `body` to null for accepted rows, so the validated rows are cheap to persist."""
    return validated_df.withColumn(
        "body", F.when(F.isnotnull("reject_reason"), F.col("body"))
    )


def parse_valid_records(messages_df: DataFrame) -> DataFrame:
    """Return the accepted messages as spread rows, with their ID and arrival time."""
    return filter_accepted(validate_messages(messages_df))
