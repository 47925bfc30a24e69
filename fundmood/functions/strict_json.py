"""Strict JSON parsing that accepts exactly one complete value.

Spark's parser ignores any content after the first value. To detect this, the input is wrapped in
an array, followed by a sentinel, under a random key that the input cannot predict. The input is
exactly one complete value only if the sentinel is parsed as the second and last element.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmood.functions.text import enclose

_SENTINEL_KEY = f"k{secrets.token_hex(8)}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def decode_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse exactly one JSON object matching ``fields_ddl`` into a struct, or return null."""
    decoded = _decode(
        text, f"struct<{fields_ddl}, {_SENTINEL_KEY} boolean>", _SENTINEL_JSON
    )
    valid_pairs = F.filter(decoded, lambda pair: pair[1][_SENTINEL_KEY])
    return F.get(
        F.transform(valid_pairs, lambda pair: pair[0].dropFields(_SENTINEL_KEY)), 0
    )


def decode_array(text: Column | str, fields_ddl: str) -> Column:
    """Parse exactly one JSON array of objects that all match ``fields_ddl``, or return null."""

    def is_valid(pair: Column) -> Column:
        return F.get(pair[1], 0)[_SENTINEL_KEY] & F.forall(
            pair[0], lambda item: item.isNotNull()
        )

    decoded = _decode(
        text,
        f"array<struct<{fields_ddl}, {_SENTINEL_KEY} boolean>>",
        f"[{_SENTINEL_JSON}]",
    )
    items = F.get(F.filter(decoded, is_valid), 0)[0]
    return F.transform(items, lambda item: item.dropFields(_SENTINEL_KEY))


def _decode(text: Column | str, value_type: str, sentinel: str) -> Column:
    """Return an array containing the parsed (value, sentinel) pair, or an empty array if invalid.

    Filtering a single-element array validates the result without parsing the text again.
    """
    envelope_json = enclose(f'{{"{_SENTINEL_KEY}":[', text, f",{sentinel}]}}")
    decoded = F.from_json(
        envelope_json, f"{_SENTINEL_KEY} array<{value_type}>, unparsed string", _OPTIONS
    )

    def is_pair(envelope: Column) -> Column:
        return envelope["unparsed"].isNull() & (
            F.array_size(envelope[_SENTINEL_KEY]) == 2
        )

    return F.filter(F.array(decoded), is_pair)[_SENTINEL_KEY]
