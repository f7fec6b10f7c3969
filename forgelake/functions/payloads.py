"""Strict parsing of JSON records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, MapType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def parse_json_object(json_col: Column | str, schema: StructType | MapType) -> Column:
    """Parse a string as `schema`, returning null unless it is exactly one JSON object.

    Plain `from_json` ignores content after the first object and returns partial results for
    malformed input. To detect both cases, the input is wrapped in an array and followed by a
    sentinel object. The sentinel holds the input's hash, which the input cannot contain itself,
    and parses as the second element only if the input is exactly one value.

    The result is a single-row generator expression, so it is evaluated once per input row. With a
    plain column, the optimizer would repeat the parse in every filter that references it.
    """
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType(list(schema)).add(_SENTINEL_FIELD, LongType())
        if is_struct
        else schema
    )
    checksum = xxhash64(json_col)
    wrapped_json = concat(
        lit("["),
        json_col,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        lit("}]"),
    )

    def extract_valid_record(parsed: Column) -> Column:
        is_valid = (size(parsed) == 2) & (
            get(parsed, 1)[_SENTINEL_FIELD].try_cast("bigint") == checksum
        )
        record = get(parsed, 0)
        return when(
            is_valid, record.dropFields(_SENTINEL_FIELD) if is_struct else record
        )

    parsed = from_json(wrapped_json, ArrayType(element_type), _STRICT_JSON_OPTIONS)
    return explode_outer(transform(array(parsed), extract_valid_record))


def default_if_missing(field: Column, data_type: str, default: int | str) -> Column:
    """Cast a field to `data_type`, using `default` if its key is missing. A JSON null stays null.

    The field must be declared as a variant, the only type that distinguishes the two cases.
    """
    return when(field.isNull(), lit(default)).otherwise(field.try_cast(data_type))
