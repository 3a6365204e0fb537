"""Validate and query JSON documents stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventquay.schema import METADATA_FIELDS

# Spark's JSON parser accepts single quotes and unquoted NaN by default; databases don't.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fast path: most metadata has only the declared fields, in order, as strings without escapes.
# Matching that format and splitting on quotes is five times faster than parsing it.
_SIMPLE_FIELDS_PATTERN = ", ?".join(
    rf'"{name}": ?"[^"\\\x00-\x1f]*+"' for name in METADATA_FIELDS
)
_SIMPLE_METADATA_PATTERN = rf"^\{{{_SIMPLE_FIELDS_PATTERN}\}}\z"

# Matches a declared field, or a key with an escape, whose value is or may contain a number.
_NUMERIC_FIELD_PATTERN = (
    rf'(?:"(?:{"|".join(METADATA_FIELDS)})|\\u00\w++)"\s*+:\s*+[-\d\[{{]'
)

# Captures the text before the next number, then the number itself. Assumes valid JSON.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)'
# Unicode noncharacters, which are reserved for internal use.
_NUMBER_SENTINEL = "\ufdd0\ufdef\ufdd0"

# Maps each SQL type to a pattern for the `schema_of_variant` type names it accepts.
_JSON_TYPE_PATTERNS = {
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "int": "^BIGINT",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "array<variant>": "^ARRAY",
}

# Maps a JSON value's first character to its type. Any other character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
    "n": "null",
}


def is_simple_metadata(text: Column | str) -> Column:
    """Check that `text` is an object of just the declared fields, in order, as plain strings."""
    return F.rlike(text, F.lit(_SIMPLE_METADATA_PATTERN))


def is_json(text: Column | str) -> Column:
    """Check that `text` is exactly one complete JSON value. False for null.

    Spark ignores content after the first value, so `17 apples` would pass a plain parse. The text
    is therefore parsed as the first element of an array, followed by its own hash as a sentinel.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    parsed_sentinel = F.try_variant_get(F.try_parse_json(wrapped), "$[1]", "bigint")
    return F.when(is_simple_metadata(text), True).otherwise(
        F.equal_null(parsed_sentinel, sentinel)
    )


def is_json_object(text: Column | str) -> Column:
    """Check that `text` is exactly one complete JSON object. False for null."""
    return is_json(text) & F.rlike(text, F.lit(r"^\s*\{"))


def parse_metadata(text: Column | str) -> Column:
    """Parse the declared fields into a struct of strings, all null if the JSON isn't an object.

    Numbers keep their original formatting. The struct itself is null if `text` isn't valid JSON.
    """
    split_fields = F.struct(
        *(
            F.substring_index(
                F.substring_index(text, '"', 4 * position), '"', -1
            ).alias(name)
            for position, name in enumerate(METADATA_FIELDS, 1)
        )
    )
    # Validate first: from_json alone would return partial results for a truncated document.
    valid_json = F.when(is_json(text), F.col(text) if isinstance(text, str) else text)
    parsed = F.from_json(
        valid_json,
        ", ".join(f"{n} string" for n in METADATA_FIELDS),
        STRICT_JSON_OPTIONS,
    )
    has_numbers = F.rlike(text, F.lit(_NUMERIC_FIELD_PATTERN)) & is_json(text)
    return (
        F.when(is_simple_metadata(text), split_fields)
        .when(has_numbers, _parse_preserving_numbers(text))
        .otherwise(parsed)
    )


def strip_byte_order_mark(line: Column | str) -> Column:
    """Strip a leading BOM unless it is the only character, matching Spark's JSON reader."""
    return F.regexp_replace(line, "(?s)^\ufeff(?=.)", "")


def get_metadata_value(
    document: Column | str, path: str, sql_type: str = "string"
) -> Column:
    """Extract the value at `path`, or null if its JSON type doesn't match `sql_type`.

    `document` is a variant, e.g. from `try_parse_json`, so one parse can be reused across paths.
    Unlike `variant_get`, this never coerces types: `"7"` is not an int and `7` is not a string.
    """
    value_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    return F.when(
        value_type.rlike(_JSON_TYPE_PATTERNS[sql_type]),
        F.try_variant_get(document, path, sql_type),
    )


def get_metadata_string(text: Column | str, key: str) -> Column:
    """Extract the string value of a top-level `key`. Optimized for sparse keys.

    A document is parsed only if it contains the key or an escape sequence that could encode it.
    """
    may_have_key = F.contains(text, F.lit(key)) | F.contains(text, F.lit("\\"))
    value = get_metadata_value(F.try_parse_json(text), f"$['{key}']")
    return F.when(may_have_key & is_json(text), value)


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    type_map = F.map_from_arrays(
        F.lit([*_JSON_TYPE_BY_FIRST_CHAR]), F.lit([*_JSON_TYPE_BY_FIRST_CHAR.values()])
    )
    return F.coalesce(
        F.try_element_at(type_map, F.substring(F.to_json(value), 1, 1)), F.lit("number")
    )


def _parse_preserving_numbers(text: Column | str) -> Column:
    """Extract the declared fields from valid JSON, parsing numbers as sentinel-wrapped strings.

    Otherwise the parser would rewrite `1.50` as `1.5` and `12345678.9` as `1.23456789E7`.
    """
    quoted = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )
    values = {name: F.get_json_object(quoted, f"$.{name}") for name in METADATA_FIELDS}
    number_pattern = rf'"?{_NUMBER_SENTINEL}([\d.eE+-]++){_NUMBER_SENTINEL}"?'
    return F.struct(
        *(
            F.regexp_replace(v, number_pattern, "$1").alias(name)
            for name, v in values.items()
        )
    )
