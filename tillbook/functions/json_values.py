"""Strictly typed access to JSON.

`from_json` coerces the number 5 to the string '5' and cannot distinguish missing fields from nulls.
Documents are therefore parsed into variants, and each value is only read as its actual JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillbook.functions.dates import iso_instant
from tillbook.functions.evaluation import evaluate_once

KEEP_NULLS = {"ignoreNullFields": "false"}

_END_SENTINEL = "end of line 7c1f52e9"


def parse_object(text: Column) -> Column:
    """Parse `text` into a variant, or return null unless it is exactly one JSON object.

    The parser stops after one value, so the text is wrapped in an array ending with a sentinel.
    Any trailing content either makes the array invalid or displaces the sentinel.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap(json_array: Column) -> Column:
        is_single_value = (
            F.try_variant_get(json_array, "$[1]", "string") == _END_SENTINEL
        )
        return F.when(is_single_value, F.try_variant_get(json_array, "$[0]", "variant"))

    return F.when(text.rlike(r"\A[ \t\r\n]*+\{"), evaluate_once(wrapped, unwrap))


def to_json_text(value: Column) -> Column:
    """Serialize a value to JSON, including null fields."""
    return F.to_json(value, KEEP_NULLS)


def get_field(value: Column, name: str) -> Column:
    """Extract an object field, returning SQL null if missing and a variant null for JSON null."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def json_type_of(value: Column) -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null if missing."""
    json_types = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    type_map = F.create_map(
        *[F.lit(name) for pair in json_types.items() for name in pair]
    )
    return F.try_element_at(
        type_map, F.regexp_extract(F.schema_of_variant(value), r"\A[A-Z]+", 0)
    )


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object.

    Only objects can be cast to a struct, and the cast does not need to traverse their contents.
    """
    return value.try_cast("struct<any_field:variant>").isNotNull()


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for other types.

    Any variant can be cast to string, but only strings can be cast to binary.
    """
    return value.try_cast("binary").cast("string")


def as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _literal(value: Column) -> Column:
    """Return a value's literal text without trailing zeros, or null for JSON strings."""
    return F.when(value.try_cast("binary").isNull(), value.cast("string"))


def as_number(value: Column, target_type: DecimalType) -> Column:
    """Round a JSON number to `target_type`, returning null for non-numbers or on overflow."""
    return _literal(value).try_cast(target_type)


def as_exact_number(value: Column, target_type: DecimalType) -> Column:
    """Cast a JSON number to `target_type`, or return null if it cannot be represented exactly."""

    def cast_if_exact(literal: Column) -> Column:
        rounded = literal.try_cast(target_type)
        is_exact = F.when(
            literal.contains("E"), literal.try_cast("double") == rounded.cast("double")
        ).otherwise(~literal.rlike(rf"\.[0-9]{{{target_type.scale}}}0*+[1-9]"))
        return F.when(is_exact, rounded)

    return evaluate_once(_literal(value), cast_if_exact)


def decode(value: Column, target_type: DataType) -> Column:
    """Decode a variant as `target_type`, which may be nested. Incompatible values become null.

    Integers must be whole numbers within range, so 3.0 becomes 3 and 1.5 becomes null. Unknown
    fields are ignored, and array elements of the wrong type become nulls in the same position.
    """
    match target_type:
        case StringType():
            return as_string(value)
        case IntegerType():
            return as_exact_number(value, DecimalType(10, 0)).try_cast(target_type)
        case LongType():
            return as_exact_number(value, DecimalType(19, 0)).try_cast(target_type)
        case DecimalType():
            return as_number(value, target_type)
        case TimestampNTZType():
            return iso_instant(as_string(value))
        case ArrayType():
            return F.transform(
                as_array(value), lambda item: decode(item, target_type.elementType)
            )
        case StructType():
            return F.when(
                is_object(value), F.struct(*decode_fields(value, target_type))
            )
    raise TypeError(f"no JSON decoding for {target_type.simpleString()}")


def decode_fields(value: Column, schema: StructType) -> list[Column]:
    """Decode a JSON object into one aliased column per field in `schema`."""
    return [decode(get_field(value, f.name), f.dataType).alias(f.name) for f in schema]
