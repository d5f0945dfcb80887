"""Strict JSON parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_TAG = "_"
_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_string_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level string fields of a JSON object into a struct.

    The struct is null unless `text` is exactly one valid JSON object. Missing and non-string fields
    are null. For duplicate keys, the last value is used.

    `from_json` alone is too lenient: it coerces `404` to the string "404" and ignores anything after
    the first value. To distinguish real strings from coerced values, every string is prefixed with a
    tag. To detect trailing content, the text is wrapped in an array with an untagged sentinel, which
    is the second element only if the text is a single complete value.
    """
    fields = [StructField(_TAG + name, StringType()) for name in field_names]
    item_schema = StructType([*fields, StructField("end", BooleanType())])
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("error", StringType()),
        ]
    )
    tagged = regexp_replace(text, _STRING_TOKEN, f'"{_TAG}$1')
    wrapped = concat(lit('{"items":['), tagged, lit(',{"end":true}]}'))

    def strip_tag(value: Column) -> Column:
        return when(value.startswith(_TAG), substr(value, lit(len(_TAG) + 1)))

    def unwrap(parsed: Column) -> Column:
        document = get(parsed["items"], 0)
        sentinel = get(parsed["items"], 1)
        is_single_object = (
            parsed["error"].isNull() & document.isNotNull() & sentinel["end"]
        )
        return when(
            is_single_object,
            struct(
                *[strip_tag(document[_TAG + name]).alias(name) for name in field_names]
            ),
        )

    # Passing the parsed value through a lambda makes Spark parse once rather than once per field.
    return transform(
        array(from_json(wrapped, envelope_schema, _STANDARD_JSON)), unwrap
    )[0]
