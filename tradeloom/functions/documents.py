"""Column expressions for extracting top-level keys and values from JSON strings."""

import json
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_json_fields(document: Column, *keys: str) -> Column:
    """Extract the given top-level keys into a struct of strings, parsing the document once.

    A field is null if its key is missing, its value is JSON null, or the document is not a valid JSON object.
    For duplicate keys, the last value is used.
    """
    return _parse_object(
        document, StructType([StructField(key, StringType()) for key in keys]), keys[0]
    )


def json_text(document: Column, key: str) -> Column:
    """Extract one top-level field as a string; see ``extract_json_fields``."""
    return extract_json_fields(document, key).getField(key)


def json_number_text(document: Column, key: str) -> Column:
    """Like ``json_text``, but preserve the precision of unquoted numbers instead of parsing them as doubles."""
    number_pattern = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    field_pattern = rf'("{re.escape(key)}"\s*:\s*)({number_pattern})(?=\s*[,}}])'
    return json_text(regexp_replace(document, field_pattern, '$1"$2"'), key)


def json_keys(document: Column) -> Column:
    """Return the distinct top-level keys, or null if the document is not a valid JSON object."""
    return array_distinct(
        map_keys(_parse_object(document, MapType(StringType(), StringType()), "seal"))
    )


def _parse_object(document: Column, schema: DataType, sentinel_key: str) -> Column:
    # Spark's parser ignores content after the first JSON value. To detect it, wrap the document in an array followed
    # by a sentinel object containing the document's hash, which the document cannot forge. The sentinel is the
    # second element only if the document is exactly one value.
    checksum = xxhash64(document).cast("string")
    wrapped_json = concat(
        lit("["),
        document,
        lit(f',{{{json.dumps(sentinel_key)}:"'),
        checksum,
        lit('"}]'),
    )
    parsed = from_json(wrapped_json, ArrayType(schema), _STRICT_JSON_OPTIONS)
    return get(parsed, when(get(parsed, 1)[sentinel_key] == checksum, 0))
