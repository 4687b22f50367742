"""Strict JSON parsing: a value is accepted only if it has the requested JSON type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import as_column, finite_or_null

ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, as JSON does, keeping the last value. Spark only supports this session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column | str) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is wrapped in
    an array with its own hash as a sentinel: the hash is the second element only if there is no trailing content.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        )

    return F.transform(F.array(wrapped), unwrap)[0]


def json_string(value: Column | str) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", as_column(value).cast("string")
    )


def json_number(value: Column | str) -> Column:
    """Return the variant as a double if it is a JSON number within double range, otherwise null."""
    is_number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(is_number, finite_or_null(as_column(value).try_cast("double")))


def json_integer(value: Column | str) -> Column:
    """Return the variant's exact value if it is an integral JSON number within bigint range, otherwise null."""
    int_value = as_column(value).try_cast("bigint")
    return F.when(int_value == json_number(value), int_value)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse a timestamp like 2025-06-24T09:00:00, with up to six fractional digits and no zone; null if invalid."""
    return F.when(
        as_column(text).rlike(ISO_TIMESTAMP_PATTERN),
        as_column(text).try_cast("timestamp_ntz"),
    )
