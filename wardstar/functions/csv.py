"""CSV record splitting and strict field parsing.

``from_csv`` maps columns by position, treats empty and missing fields the same and casts leniently
('2025' becomes a date). Loads must detect these cases, so records are split with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.schema import BIGINT, BOOLEAN, DATE, INT, TEXT, Field

BYTE_ORDER_MARK = "\ufeff"

_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_PARSE_ERROR_BY_TYPE = {
    INT: "bad_integer",
    BIGINT: "bad_integer",
    BOOLEAN: "bad_boolean",
    DATE: "bad_date",
}


def split_record(record: Column) -> Column:
    """Split a record into fields, keeping quotes. Records without quotes skip the slower regex."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Remove a field's outer quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def header_names(record: Column) -> Column:
    """Return the column names in a header record, ignoring any leading byte order mark."""
    return F.transform(
        split_record(F.regexp_replace(record, rf"\A{BYTE_ORDER_MARK}", "")), unquote
    )


def header_position(names: Column, name: Column) -> Column:
    """Return the zero-based index of the last header field called ``name``, or null if absent."""
    position_from_end = F.nullifzero(F.array_position(F.reverse(names), name))
    return (F.size(names) - position_from_end).cast("int")


def parse_field(text: Column, field: Field) -> Column:
    """Parse ``text`` as the field's type, returning null if it is invalid.

    Integers are optionally signed ASCII digits that fit in 32 bits; surrounding spaces are allowed.
    Booleans use the same format and are true if nonzero. Dates must be valid and match yyyy-MM-dd.
    """
    if field.dtype == TEXT:
        return text
    if field.dtype == DATE:
        return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).cast(field.dtype)


def parse_error_code(text: Column, field: Field) -> Column:
    """Return the parse error code for ``text``, or null if valid. Optional fields may be empty."""
    absent_error = F.when(text.isNull(), "absent")
    if field.dtype == TEXT:
        return absent_error
    needs_value = F.lit(field.required) | (text != "")
    return absent_error.when(
        needs_value & parse_field(text, field).isNull(),
        _PARSE_ERROR_BY_TYPE[field.dtype],
    )
