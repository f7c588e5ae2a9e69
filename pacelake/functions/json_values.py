"""Strict, typed JSON parsing: a field that is missing, null or of the wrong type becomes null.

`from_json` alone is too lenient. It ignores trailing content after the first value, coerces numbers in string
fields, and nulls an entire array if one element has the wrong type. It is fast, though, so it serves as the fast
path when none of those cases can apply. The few remaining payloads fall back to variant parsing, field by field.

Both paths parse the payload alongside its own hash, a checksum that lands in the expected position only if the
payload is one complete value. Expressions grow with the schema, so they are built as SQL and sent in one Spark call.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"

# Matches the output of `from_json` when it coerces an array, object, boolean or number to a string.
_COERCED_STRING_PATTERN = (
    r"^([\[{]|(true|false|-?[0-9.]+([eE][-+]?[0-9]+)?|.-?Infinity.)\z)"
)


def is_valid_json(column: str) -> Column:
    """Check whether a string column contains exactly one valid JSON value."""
    return F.expr(_is_single_json_value(column))


def parse_json_object(column: str, schema: StructType | MapType) -> Column:
    """Parse a string column with `schema`; null unless it is one valid JSON object. Integer fields are truncated."""
    variant_fields = _bind_variable(
        "parsed",
        _parse_with_checksum(column),
        _cast_variant_field("parsed", schema, "$[0]"),
    )
    fallback_expr = rf"if({column} RLIKE r'^\s*\{{' AND {_is_single_json_value(column)}, {variant_fields}, NULL)"
    if "map<" in schema.simpleString():
        # Skip the fast path: `from_json` would keep both entries for a duplicate map key.
        return F.expr(fallback_expr)
    return F.expr(f"coalesce({_parse_well_typed(column, schema)}, {fallback_expr})")


def extract_identifier(column: str, field_name: str) -> Column:
    """Extract a string or integer field from a JSON object as a string; null for any other type."""
    string_expr, long_expr = (
        _cast_variant_field("parsed", data_type, f"$.{field_name}")
        for data_type in (StringType(), LongType())
    )
    return F.expr(
        _bind_variable(
            "parsed",
            f"try_parse_json({column})",
            f"coalesce({string_expr}, string({long_expr}))",
        )
    )


def _bind_variable(name: str, value: str, expression: str) -> str:
    """Build SQL that binds `name` to `value` within `expression`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _parse_with_checksum(column: str) -> str:
    return (
        f"try_parse_json('[' || {column} || ',' || string(xxhash64({column})) || ']')"
    )


def _is_single_json_value(column: str) -> str:
    return f"try_variant_get({_parse_with_checksum(column)}, '$[1]', 'bigint') <=> xxhash64({column})"


def _parse_well_typed(column: str, schema: StructType) -> str:
    """Build SQL that parses `column` between two checksums; null on any error or possible string coercion."""
    checksum_json = f"""'{{"_seal":' || string(xxhash64({column})) || '}}'"""
    wrapped_json = f"""'{{"items":[' || {checksum_json} || ',' || {column} || ',' || {checksum_json} || ']}}'"""
    item_schema = _widen_integers_to_double(schema).add("_seal", "long").simpleString()
    parsed = f"from_json({wrapped_json}, 'items array<{item_schema}>, error string', {_STRICT_JSON_OPTIONS})"

    payload = "get(result.items, 1)"
    validity_checks = [
        "result.error IS NULL",
        f"{payload} IS NOT NULL",
        f"get(result.items, 0)._seal = xxhash64({column})",
        "get(result.items, 2)._seal = get(result.items, 0)._seal",
        *(
            f"({check}) IS NOT TRUE"
            for check in _string_coercion_checks(payload, schema)
        ),
    ]
    fields = ", ".join(f"{payload}.`{name}`" for name in schema.names)
    typed_struct = f"try_cast(struct({fields}) AS {schema.simpleString()})"
    return _bind_variable(
        "result", parsed, f"if({' AND '.join(validity_checks)}, {typed_struct}, NULL)"
    )


def _widen_integers_to_double(data_type: DataType) -> DataType:
    """Recursively replace longs with doubles in `data_type`, since JSON may encode an integer as 52.0."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _widen_integers_to_double(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType(elementType=element_type):
            return ArrayType(_widen_integers_to_double(element_type))
        case LongType():
            return DoubleType()
    return data_type


def _string_coercion_checks(value: str, data_type: DataType) -> list[str]:
    """Build one SQL predicate per string field in `value`, true if it may have been coerced from another type."""
    match data_type:
        case StructType():
            return [
                check
                for field in data_type
                for check in _string_coercion_checks(
                    f"{value}.`{field.name}`", field.dataType
                )
            ]
        case ArrayType(elementType=element_type):
            return [
                f"exists({value}, element -> {check})"
                for check in _string_coercion_checks("element", element_type)
            ]
        case StringType():
            return [f"{value} RLIKE r'{_COERCED_STRING_PATTERN}'"]
    return []


def _cast_variant_field(variant: str, data_type: DataType, path: str = "$") -> str:
    """Build SQL that extracts the field at `path` from `variant` as `data_type`."""

    def get_field(as_type: str) -> str:
        return f"try_variant_get({variant}, '{path}', '{as_type}')"

    match data_type:
        case StructType():
            fields = (
                f"'{f.name}', {_cast_variant_field(variant, f.dataType, f'{path}.{f.name}')}"
                for f in data_type
            )
            return f"named_struct({', '.join(fields)})"
        case ArrayType(elementType=element_type):
            return f"transform({get_field('array<variant>')}, element -> {_cast_variant_field('element', element_type)})"
        case MapType(valueType=value_type):
            return f"transform_values({get_field('map<string, variant>')}, (_, entry) -> {_cast_variant_field('entry', value_type)})"
    target_type = data_type.simpleString()
    type_check = (
        "NOT IN ('STRING', 'BOOLEAN')"
        if isinstance(data_type, NumericType)
        else f"= '{target_type.upper()}'"
    )
    return f"if(schema_of_variant({get_field('variant')}) {type_check}, {get_field(target_type)}, NULL)"
