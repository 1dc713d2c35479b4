"""Column expressions for raw records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.schemas import NO_TIMESTAMP


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def decode_utf8(column: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with one U+FFFD."""
    return F.make_valid_utf8(as_column(column).cast("string"))


def is_invalid_utf8(column: Column | str) -> Column:
    """Return true for non-null bytes that are not valid UTF-8; never null."""
    return F.is_valid_utf8(as_column(column).cast("string")).eqNullSafe(False)


def byte_count(column: Column | str) -> Column:
    """Return the length in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("bigint")


def has_key_and_value() -> Column:
    """Return true if both the key and the value are non-null, as the staged job requires."""
    return F.col("record_key").isNotNull() & F.col("record_value").isNotNull()


def has_timestamp() -> Column:
    return F.col("ts_type") != NO_TIMESTAMP


def lane_index(num_lanes: Column | int) -> Column:
    """Return the zero-based index of the lane assigned to a record's partition."""
    return F.pmod("partition_no", F.lit(num_lanes))


def header_count() -> Column:
    return F.coalesce(F.array_size("headers"), F.lit(0))


def last_header(name: str) -> Column:
    """Return the decoded value of the last header named ``name``; null if missing or null."""
    reverse_pos = F.array_position(F.reverse("headers.header_key"), name)
    # array_position returns 0 for a missing name, which puts the index just past the last entry.
    return decode_utf8(
        F.get(
            "headers", (F.array_size("headers") - reverse_pos).cast("int")
        ).header_value
    )


def all_headers(name: str) -> Column:
    """Return the decoded non-null values of all headers named ``name``, in order; never null."""
    matches = F.filter(
        "headers", lambda h: (h.header_key == name) & h.header_value.isNotNull()
    )
    return F.coalesce(
        F.transform(matches, lambda h: decode_utf8(h.header_value)), F.array()
    )


def id_header(name: str) -> Column:
    """Return the value of an id header, treating an empty string as null."""
    return F.nullif(last_header(name), F.lit(""))
