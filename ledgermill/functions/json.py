"""Strict JSON parsing that accepts only a single complete object."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ledgermill.functions.columns import ColumnOrName

_SENTINEL_FIELD = "_end_of_text"
# Randomized so that input cannot forge the sentinel element to pass the completeness check.
_SENTINEL_VALUE = secrets.randbits(63)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json_object(text: ColumnOrName, schema: str | None = None) -> Column:
    """Parse the fields in ``schema``, or return null if the text is not one valid JSON object.

    Spark's parser is lenient in two ways. First, it ignores content after the first value, so the
    text is wrapped in an array with a trailing sentinel, which is only reached for well-formed text.
    Second, it continues past both type mismatches and syntax errors in a declared field, so in that
    rare case a second parse without a schema determines validity.
    """
    element_schema = (StructType.fromDDL(schema) if schema else StructType()).add(
        _SENTINEL_FIELD, "long"
    )
    wrapper_schema = (
        StructType().add("pair", ArrayType(element_schema)).add("fault", "string")
    )
    wrapped_json = concat(
        lit('{"pair":['), text, lit(f',{{"{_SENTINEL_FIELD}":{_SENTINEL_VALUE}}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        pair = parsed["pair"]
        is_valid = parsed["fault"].isNull()
        if schema:
            is_valid |= is_json_object(text)
        has_sentinel = (size(pair) == 2) & (
            get(pair, 1)[_SENTINEL_FIELD] == _SENTINEL_VALUE
        )
        return when(has_sentinel & is_valid, get(pair, 0))

    # Binding the result to a lambda argument makes Spark parse the text once, even in filters.
    return transform(
        array(from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether the text is one complete JSON object; false for truncated or null input."""
    return parse_json_object(text).isNotNull()
