"""Shrinks valid JSON that exceeds Spark's parser limits, without changing its fields.

Spark rejects JSON with 1,000 nesting levels, a 1,000-digit number or a 50,000-character key.
Python's parser also rejects deeply nested input, so the grammar is validated without recursion.
"""

import hashlib
import json
import re
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shorter input cannot exceed any parser limit.
MIN_CHARS = 1000
KEPT_LEVELS = 100
KEPT_CHARS = 500

_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)
        | (?P<constant>true|false|null)
        | (?P<mark>.|\Z)
    )""",
    re.VERBOSE | re.DOTALL,
)
_CLOSING = {"{": "}", "[": "]"}
_VALUE_STARTS = frozenset(("string", "number", "constant", *_CLOSING))


def shrink_column(text: Column) -> Column:
    """Apply ``shrink`` to a column. Nulls are skipped, so null out values that don't need it."""

    @F.arrow_udf("string")
    def shrink_batch(texts: pa.Array) -> pa.Array:
        results = pa.array(map(shrink, texts.drop_null().to_pylist()), texts.type)
        return pc.replace_with_mask(texts, texts.is_valid(), results)

    return shrink_batch(text)


def shrink(text: str) -> str | None:
    """Return ``<shrunk value>,<key map>``, or None if the text is not one strict JSON value.

    Containers nested beyond ``KEPT_LEVELS`` are emptied, and long numbers are rounded to the nearest
    double. Long keys are replaced by their digests, which the key map resolves to the originals.
    """
    output_tokens = []
    keys_by_digest = {}
    stack = [""]
    expected, is_key = _VALUE_STARTS, False
    for match in _TOKEN.finditer(text):
        token = match[match.lastgroup]
        kind = token if match.lastgroup == "mark" else match.lastgroup
        if kind not in expected:
            return None
        if kind == stack[-1] and not stack.pop():
            return f"{''.join(output_tokens)},{json.dumps(keys_by_digest)}"

        if len(stack) <= KEPT_LEVELS:
            if len(token) > KEPT_CHARS and kind == "number":
                token = f"{float(token):.17e}".replace("inf", "1e999")
            elif len(token) > KEPT_CHARS and is_key:
                token = _shorten_name(json.loads(token), keys_by_digest)
            output_tokens.append(token)

        if kind in _CLOSING:
            stack.append(_CLOSING[kind])
        if kind in (*_CLOSING, ",", ":"):
            is_key = kind != ":" and stack[-1] == "}"
            expected = {"string"} if is_key else _VALUE_STARTS
            expected = {*expected, stack[-1]} if kind in _CLOSING else expected
        else:
            expected = (
                {":"} if is_key and kind == "string" else {stack[-1], stack[-1] and ","}
            )
    return None


def _shorten_name(name: str, keys_by_digest: dict[str, str]) -> str:
    if len(name) > KEPT_CHARS:
        digest = hashlib.sha256(json.dumps(name).encode()).hexdigest()
        keys_by_digest[digest], name = name, digest
    return json.dumps(name)
