"""Strict CSV and JSON parsing for cases where Spark's built-in parsers are too permissive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.expressions import bind_once
from creditloom.functions.numbers import parse_number

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CSV_CELL_CONTENT_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
# Matches one cell and its trailing comma, anchored at the end of the previous match.
_CSV_CELL_PATTERN = rf"\G({_CSV_CELL_CONTENT_PATTERN}),"

# Matches a JSON string after its opening quote, through the closing quote or end of input.
_JSON_STRING_TAIL_PATTERN = r'(?s)([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def csv_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cell values, returning null if its quoting is malformed."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    def unquote_if_fully_matched(cells: Column) -> Column:
        return F.when(F.array_join(cells, ",") == line, F.transform(cells, unquote))

    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_CELL_PATTERN), 1
    )
    return F.when(
        line.contains('"'), bind_once(raw_cells, unquote_if_fully_matched)
    ).otherwise(F.split(line, ","))


def is_valid_csv_record(text: Column, num_cells: int) -> Column:
    """Return whether ``text`` has exactly ``num_cells`` cells and valid quoting."""
    return text.rlike(
        rf"\A(?>(?>{_CSV_CELL_CONTENT_PATTERN}),){{{num_cells - 1}}}(?>{_CSV_CELL_CONTENT_PATTERN})\z"
    )


def tag_json_strings(text: Column) -> Column:
    """Tag every string in JSON text with a leading space, without affecting the JSON's validity.

    Spark can read any JSON value into a string field, but discards the original type. When read
    from tagged text, this raw value (a *token*) starts with a space if and only if it was a string.
    """
    tagged_by_regex = F.regexp_replace(text, '"' + _JSON_STRING_TAIL_PATTERN, '" $1')
    # Without escapes, every quote opens or closes a string; a space after a closing one is ignored.
    tagged_by_replace = F.replace(text, F.lit('"'), F.lit('" '))
    return F.when(text.contains("\\"), tagged_by_regex).otherwise(tagged_by_replace)


def parse_json_members(tagged_json: Column, names: Sequence[str]) -> Column:
    """Extract the named members of a tagged JSON object as tokens, or null if not a valid object.

    Missing and null members yield null. For duplicate keys, the last value is used.
    """
    # from_json ignores trailing content, so parse the text as the first element of an array that
    # ends in a sentinel. The sentinel's key is untagged, so tagged input cannot spoof it.
    wrapped_json = F.concat(F.lit('{"values":['), tagged_json, F.lit(',{"end":true}]}'))
    fields_ddl = "".join(f"` {name}` string, " for name in names)
    schema = f"values array<struct<{fields_ddl}end boolean>>, unreadable string"

    def extract_tokens(parsed: Column) -> Column:
        members = F.get(parsed["values"], 0)
        sentinel = F.get(parsed["values"], 1)
        is_object = (
            parsed["unreadable"].isNull() & members.isNotNull() & sentinel["end"]
        )
        return F.when(is_object, F.array(*(members[f" {name}"] for name in names)))

    return bind_once(
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_tokens
    )


def parse_json_elements(token: Column) -> Column:
    """Parse a JSON array token into element tokens, returning null if it is not an array."""
    return F.when(token.startswith("["), F.from_json(token, "array<string>"))


def json_string(token: Column) -> Column:
    """Return the token's decoded string value, or null if it is not a string."""
    return F.when(token.startswith(" "), F.substr(token, F.lit(2)))


def json_number(token: Column) -> Column:
    """Convert a finite number, numeric string or boolean token to a double, otherwise null."""
    value = (
        F.when(token == "true", 1.0)
        .when(token == "false", 0.0)
        .otherwise(parse_number(token))
    )
    return F.when(token.isNotNull(), value)


def untag_json_token(token: Column) -> Column:
    """Strip the string tags from a token for display."""
    return F.coalesce(
        json_string(token),
        F.regexp_replace(token, '" ?' + _JSON_STRING_TAIL_PATTERN, '"$1'),
    )
