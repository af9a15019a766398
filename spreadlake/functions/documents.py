"""Strict JSON parsing against a declared schema, without raising on malformed input."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import with_sequential_columns

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def with_parsed_document(
    df: DataFrame,
    fields: str,
    fast_path_check: Callable[[Column], Column] = F.isnotnull,
) -> DataFrame:
    """Parse `fields` from `body` into `document`, which is null unless the whole body is one JSON object.

    `from_json` is fast, but it fails on type mismatches and cannot distinguish a null from a missing
    key. Such bodies, and those whose document fails `fast_path_check`, fall back to being parsed as a
    VARIANT and cast value by value. That VARIANT is added as `unusual`, null for all other bodies.
    For duplicate keys, the last value is used.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Both parsers stop after the first value, so wrap the body in an array with a sentinel to detect
    # trailing content. The sentinel is a hash of the body, so the body cannot contain it.
    sentinel = F.xxhash64("body")
    wrapped_json = F.concat(
        F.lit('{"listed":['),
        "body",
        F.lit(',{"end_of_body":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    schema = f"STRUCT<{fields}, end_of_body BIGINT>"
    fast_parse = F.from_json(
        wrapped_json, f"listed ARRAY<{schema}>, malformed STRING", _STRICT_JSON_OPTIONS
    )
    fast_document = F.get("quick.listed", 0)
    fast_path_ok = (
        F.isnull("quick.malformed")
        & (F.get("quick.listed", 1).end_of_body == sentinel)
        & fast_path_check(fast_document)
    )
    fallback_parse = F.when(F.col("suffices"), None).otherwise(
        F.try_parse_json(wrapped_json)
    )
    is_single_value = (
        F.try_variant_get("careful", "$.listed[1].end_of_body", "bigint") == sentinel
    )
    fallback_variant = F.when(
        is_single_value, F.try_variant_get("careful", "$.listed[0]", "variant")
    )
    document = F.when(F.col("suffices"), fast_document).otherwise(
        F.try_variant_get("unusual", "$", schema)
    )
    parsed_df = with_sequential_columns(
        df,
        quick=fast_parse,
        suffices=fast_path_ok,
        careful=fallback_parse,
        unusual=fallback_variant,
        document=document,
    )
    return parsed_df.drop("quick", "suffices", "careful")


def has_path(variant_col: str, path: str) -> Column:
    """Return whether a path exists in a VARIANT column, even if its value is an explicit null."""
    return F.try_variant_get(variant_col, path, "variant").isNotNull()
