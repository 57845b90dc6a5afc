"""Extract the reply text from logged JSON responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.text import strip_and_drop_blanks
from wardstar.operators.frames import with_pushdown_barrier

# Schema of the response fields that contain text. Fields with a mismatched type are cast to null.
RESPONSE_SCHEMA = "struct<output: array<struct<content: array<struct<text: variant>>>>>"

# By default the parser accepts some invalid JSON, and rejects very long or deeply nested JSON.
_STRICT_JSON_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def with_reply_text(responses: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``reply_text``, its ``text_count`` and an ``error_code``.

    The reply joins the stripped, non-blank strings at ``output[].content[].text`` with a blank line
    between them. The error is 'invalid_json' unless the payload is one complete JSON object, and
    'no_text' if it has no such string. If an object has duplicate keys, the last value is used.
    """
    texts = F.col("_texts")
    error_code = F.when(texts.isNull(), "invalid_json").when(
        F.size(texts) == 0, "no_text"
    )
    raw_texts = F.coalesce(
        _extract_texts_from_variant(F.col(payload_col)),
        _extract_texts_by_level(F.col(payload_col)),
    )
    return with_pushdown_barrier(
        responses, _texts=strip_and_drop_blanks(raw_texts)
    ).select(
        *responses.columns,
        F.when(F.size(texts) > 0, F.array_join(texts, "\n\n")).alias("reply_text"),
        F.zeroifnull(F.array_size(texts)).alias("text_count"),
        error_code.alias("error_code"),
    )


def _parse_single_json_value(json: Column, schema: str) -> Column:
    """Parse ``json`` into a one-element array, empty or null unless it is exactly one JSON value.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect this, a
    sentinel containing the input's hash is appended. It is parsed as the second element only if the
    first value spans the entire input.
    """
    sentinel_hash = F.xxhash64(json)
    wrapped_json = F.concat(
        F.lit("["), json, F.lit(',{"seal":'), sentinel_hash, F.lit("}]")
    )

    def is_single_value(values: Column) -> Column:
        return F.to_json(F.get(values, 1)) == F.concat(
            F.lit('{"seal":'), sentinel_hash, F.lit("}")
        )

    parsed = F.array(
        F.from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    )
    return F.transform(F.filter(parsed, is_single_value), lambda values: values[0])


def _extract_texts_from_variant(payload: Column) -> Column:
    """Return the reply's strings, or null if the payload is invalid or unparsable as a variant."""

    def get_text_if_string(part: Column) -> Column:
        return F.when(
            F.schema_of_variant(part["text"]) == "STRING", part["text"].cast("string")
        )

    def extract_texts(response: Column) -> Column:
        parts = F.flatten(F.array_compact(response["output"]["content"]))
        return F.when(
            response.isNotNull(),
            F.nvl(F.transform(parts, get_text_if_string), F.array()),
        )

    responses = _parse_single_json_value(payload, "variant").try_cast(
        f"array<{RESPONSE_SCHEMA}>"
    )
    return F.get(F.transform(responses, extract_texts), 0)


def _extract_texts_by_level(payload: Column) -> Column:
    """Return the reply's strings by parsing the payload one nesting level at a time.

    This is the slower fallback for payloads that have duplicate keys or exceed the variant size
    limit. Each level is read as text. Every string, including keys, is first prefixed with an
    underscore so that it can't be mistaken for a serialized number, array or object.
    """

    def get_field(json: Column, name: str) -> Column:
        return F.from_json(json, f"_{name} string", _STRICT_JSON_OPTIONS)[f"_{name}"]

    def extract_objects(json: Column) -> Column:
        items = F.when(
            json.startswith("["),
            F.from_json(json, "array<string>", _STRICT_JSON_OPTIONS),
        )
        return F.filter(F.nvl(items, F.array()), lambda item: item.startswith("{"))

    def extract_texts(response: Column) -> Column:
        parts = F.transform(
            extract_objects(response["_output"]),
            lambda x: extract_objects(get_field(x, "content")),
        )
        raw_values = F.transform(F.flatten(parts), lambda part: get_field(part, "text"))
        texts = F.transform(
            raw_values, lambda x: F.when(x.startswith("_"), F.substr(x, F.lit(2)))
        )
        return F.when(response.isNotNull(), texts)

    prefixed_json = F.regexp_replace(payload, _JSON_STRING_PATTERN, '"_$1')
    responses = _parse_single_json_value(
        prefixed_json, "struct<_output: string, seal: long>"
    )
    return F.get(F.transform(responses, extract_texts), 0)
