"""Strict JSON validation with built-in expressions.

`from_json` alone is too permissive for a sink: it ignores trailing content after the first value, and for a
string field it returns the same text for `7` and `"7"`. Rewriting the input solves both problems:

    {"a":"7","b":7}   is parsed as   {"values":[{" a" :" 7" ," b" :7},{"end":1}]}

* A space (the string tag) is inserted after every quotation mark. Outside a string it is insignificant whitespace.
  Each field is then read as text (its token), which starts with the tag only if the value was a string.
* The sentinel key `end` is untagged, so no input can spoof it. The sentinel is the second element of `values`
  only if the input is exactly one JSON value.

Spark's parser limits nesting to about 1,000 levels and numbers to 1,000 digits. Input that exceeds these limits
is treated as malformed, even in a field that is not read.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from lanewatch.functions.times import parse_timestamp
from lanewatch.schemas import make_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_TAG = " "
_END_SENTINEL = '{"end":1}'
_NUMBER_PATTERN = r"\A[ \t\r\n]*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?[ \t\r\n]*\z"


def _tag_strings(payload: Column) -> Column:
    text = unicode_escaped = F.try_validate_utf8(payload.cast("string"))
    # Convert escaped backslashes and quotes to Unicode escapes first, so every remaining quote delimits a string.
    for char in ("\\", '"'):
        unicode_escaped = F.replace(
            unicode_escaped, F.lit("\\" + char), F.lit(f"\\u{ord(char):04x}")
        )
    normalized = F.when(
        payload.cast("string").contains('\\"'), unicode_escaped
    ).otherwise(text)
    return F.replace(normalized, F.lit('"'), F.lit('"' + _STRING_TAG))


def _parse_validated_values(
    payload: Column, element_type: DataType, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse `payload` wrapped in a `values` array. Return null if malformed or if the sentinel is not second."""
    wrapped = F.concat(
        F.lit('{"values":['), _tag_strings(payload), F.lit(f",{_END_SENTINEL}]}}")
    )
    parsed = F.from_json(
        wrapped,
        make_schema(values=ArrayType(element_type), corrupt=StringType()),
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        return F.when(
            result["corrupt"].isNull() & is_sentinel(F.get(result["values"], 1)),
            result["values"],
        )

    # Passing the result through a lambda parses the text once instead of once per reference.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def parse_object(payload: Column, field_names: Iterable[str]) -> Column:
    """Parse the named fields into tokens for `get_token`; null unless `payload` is exactly one UTF-8 JSON object."""
    schema = make_schema(
        **{_STRING_TAG + name: StringType() for name in field_names}, end=StringType()
    )
    return _parse_validated_values(
        payload, schema, lambda element: element["end"].isNotNull()
    )[0]


def is_single_json_value(payload: Column) -> Column:
    """Return whether `payload` is exactly one JSON value of any type. This parses the payload again."""
    return _parse_validated_values(
        payload, StringType(), lambda element: element == _END_SENTINEL
    ).isNotNull()


def get_token(tokens: Column, field_name: str) -> Column:
    """Return a field's token, or null if the field is missing or null. For duplicate keys, the last value is used."""
    return tokens[_STRING_TAG + field_name]


def matches_json_type(token: Column, kind: DataType) -> Column:
    """Return whether `token` is null or has the JSON type expected for the Spark type `kind`."""
    if kind.typeName() in ("string", "timestamp"):
        return token.isNull() | token.startswith(_STRING_TAG)
    if kind.typeName() == "boolean":
        return token.isNull() | token.isin("true", "false")
    return token.isNull() | (
        ~token.startswith(_STRING_TAG) & typed(token, kind).isNotNull()
    )


def typed(token: Column, kind: DataType) -> Column:
    """Cast a token that satisfies `matches_json_type` to `kind`. Unparseable timestamps become null."""
    if kind.typeName() in ("string", "timestamp"):
        text = F.substr(token, F.lit(len(_STRING_TAG) + 1))
        return text if kind.typeName() == "string" else parse_timestamp(text)
    if kind.typeName() == "double":
        # A number that overflows a double has the token "Infinity", including the quotes.
        token = F.btrim(token, F.lit('"'))
    return token.try_cast(kind)


def lenient_number(token: Column, kind: DataType) -> Column:
    """Cast a number or numeric string to `kind`. Return null for any other token."""
    return F.when(
        ~token.startswith(_STRING_TAG) | token.rlike(_NUMBER_PATTERN),
        typed(token, kind),
    )
