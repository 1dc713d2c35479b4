"""Strict JSON parsing of record values using Spark's variant type.

Spark stops reading after the first JSON value and would accept ``{} junk``. To detect this, the
text is wrapped in an array with its own hash appended. The hash is parsed as the second element
only if the text is exactly one value. The ``payload`` column holds this array and should be read
with this module's functions. Long strings that Spark rejects may simply exceed its parser limits;
only those are sent to Python to be validated and shrunk.

``JSON_SETTINGS`` must stay set on the session until the result is computed or its stream starts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.errors import SettingsError
from logweir.functions import oversized_json

# By default Spark rejects objects with duplicate keys; with this setting it keeps the last value.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_payloads(df: DataFrame) -> DataFrame:
    """Parse ``value_text``, adding ``parse_state`` and, for objects only, ``payload``.

    The state is ``null`` for a null value, ``object`` for a single JSON object, ``other`` for any
    other JSON value and ``malformed`` otherwise.
    """
    state = (
        F.when(F.isnull("value_text"), "null")
        .when(
            F.isnotnull("payload"),
            F.when(_starts_with_brace(), "object").otherwise("other"),
        )
        .otherwise("malformed")
    )
    return (
        _with_payload(df)
        .withColumn("parse_state", state)
        .withColumn(
            "payload", F.when(F.col("parse_state") == "object", F.col("payload"))
        )
    )


def filter_json_objects(df: DataFrame) -> DataFrame:
    """Return the rows whose ``value_text`` is a single JSON object, adding ``payload``."""
    return _with_payload(df).filter(
        F.when(F.isnotnull("payload"), _starts_with_brace())
    )


def _with_payload(df: DataFrame) -> DataFrame:
    for name, value in JSON_SETTINGS.items():
        if df.sparkSession.conf.get(name).lower() != value:
            raise SettingsError(f"parsing payloads needs {name}={value}")
    wrapped_json = F.concat(
        F.lit("["), "value_text", F.lit(","), _value_hash(), F.lit("]")
    )
    is_oversized = F.isnull("_parsed") & (
        F.length("value_text") >= oversized_json.MIN_CHARS
    )
    shrunk = oversized_json.shrink_column(F.when(is_oversized, F.col("value_text")))
    payload = F.coalesce(
        F.when(_is_single_json_value(), F.col("_parsed")),
        F.try_parse_json(F.concat(F.lit("["), shrunk, F.lit("]"))),
    )
    # The explode blocks predicate pushdown, so downstream filters don't parse the JSON again.
    parsed = df.withColumn(
        "_parsed", F.explode(F.array(F.try_parse_json(wrapped_json)))
    )
    return parsed.withColumn("payload", F.explode(F.array(payload))).drop("_parsed")


def _value_hash() -> Column:
    return F.xxhash64("value_text").cast("string")


def _is_single_json_value() -> Column:
    return F.to_json(F.try_variant_get("_parsed", "$[1]", "variant")) == _value_hash()


def _starts_with_brace() -> Column:
    return F.col("value_text").rlike(r"\A\s*\{")


def explode_fields(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each ``payload``'s top-level fields into ``place``, ``field_name`` and ``value``.

    An empty object yields one row of nulls. Spark decodes an escaped lone surrogate as ``?``;
    field names that collide as a result are deduplicated.
    """
    entries = F.variant_get("payload", "$[0]", "map<string, variant>")
    long_names = F.try_variant_get("payload", "$[1]", "map<string, string>")
    index, name = F.col("place"), F.col("field_name")
    is_duplicate = name.contains("?") & (
        F.array_position(F.map_keys(entries), name) <= index
    )
    return (
        df.select(
            "*", F.posexplode_outer(entries).alias("place", "field_name", "value")
        )
        .filter(F.when(is_duplicate, False).otherwise(True))
        .select(
            *keep_cols,
            index,
            F.coalesce(long_names[name], name).alias("field_name"),
            "value",
        )
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    type_names = F.map_from_arrays(
        F.lit([*_JSON_TYPES]), F.lit([*_JSON_TYPES.values()])
    )
    return type_names[spark_type]


def string_field(path: str) -> Column:
    """Extract the string at a dotted path in ``payload``.

    Like the accessors below, returns null on a type mismatch.
    """
    # Spark casts any JSON value to string, but only JSON strings to binary.
    return _field(path, "binary").cast("string")


def number_field(path: str) -> Column:
    return F.when(
        json_type(_field(path, "variant")) == "number", _field(path, "double")
    )


def integer_field(path: str) -> Column:
    """Extract a number that is written without a fraction or exponent and fits in 64 bits."""
    return F.when(
        F.schema_of_variant(_field(path, "variant")) == "BIGINT", _field(path, "bigint")
    )


def array_length(path: str) -> Column:
    return F.array_size(_field(path, "array<variant>"))


def _field(path: str, spark_type: str) -> Column:
    return F.try_variant_get("payload", f"$[0].{path}", spark_type)
