"""Column functions that decode the record envelope and parse sensor payloads.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run the same way on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.schemas import PAYLOAD_SCHEMA

# A partition key counts as a number when, after trimming white space, it is
# a plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Payload timestamps: a date, 'T' or a space, a time with up to six fraction
# digits, and an optional 'Z' or +hh:mm offset.  Without a zone they are UTC,
# whatever the session zone; anything else is null (no lenient fallback).
TIMESTAMP_PATTERN = "yyyy-MM-dd[' ']['T']HH:mm:ss[.SSSSSS][XXX]"
JSON_OPTIONS = {
    "timeZone": "UTC",
    "mode": "PERMISSIVE",
    "timestampFormat": TIMESTAMP_PATTERN,
    "enableDateTimeParsingFallback": "false",
    "allowSingleQuotes": "false",
}

# The parser takes NaN and infinities without quotes, which JSON doesn't have,
# for numbers.  Text that may hold one is checked by a strict parser first.
BARE_WORD = r"[:,\[]\s*[-+]?(NaN|INF|Infinity)"
# It also stops at the end of the first object.  Only text with a brace before its
# last one can hold more, so only that is checked for being one object.
INNER_BRACE = r"(?s)\}.*\}"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def key_to_double(partition_key: Column) -> Column:
    """Read a partition key as a double; null unless it is a plain decimal.

    ``' 1017'`` and ``'1017.0'`` give 1017.0, while ``'T1017'`` or a gateway
    name give null, so one odd sender can never stop the ingest.
    """
    trimmed = strip_blanks(partition_key)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(T.DoubleType()))


def payload_text(data: Column) -> Column:
    """The payload bytes as UTF-8 text, unchanged."""
    return data.cast(T.StringType())


def parse_payload(value: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Parse JSON text against a fixed schema, keeping what fits.

    Keys match exactly.  A JSON number gives its value and the text ``"NaN"``
    gives NaN; other text, other JSON types or a missing key give null for
    that field only.  A timestamp string may use ``T`` or a space, up to six
    fraction digits and an optional ``Z`` or offset (UTC when absent); a JSON
    integer is epoch seconds.  Text that is not exactly one JSON object gives null.
    """
    elements = F.json_array_length(F.concat(F.lit("["), value, F.lit("]")))
    whole = (
        value.rlike(r"}\s*$")
        & (~value.rlike(BARE_WORD) | F.try_parse_json(value).isNotNull())
        & (~value.rlike(INNER_BRACE) | F.coalesce(elements == 1, F.lit(False)))
    )
    return F.from_json(F.when(whole, value), schema, JSON_OPTIONS)


def _json_string(c: Column) -> Column:
    """``c`` as a quoted, escaped JSON string literal."""
    as_array = F.to_json(F.array(c))
    return as_array.substr(F.lit(2), F.length(as_array) - 2)


def _top_level(value: Column) -> Column:
    """The payload with objects inside it, up to two deep, cut out."""
    inside = F.regexp_replace(value, r"^\s*\{", "")
    return F.regexp_replace(F.regexp_replace(inside, r"\{[^{}]*\}", "null"), r"\{[^{}]*\}", "null")


def _raw_value(value: Column, top: Column, key: Column) -> Column:
    """The text of the number, object or array that follows the first ``"key":``, as sent.

    Objects and arrays are found up to two levels deep.
    """
    escaped = F.call_function("regexp_replace", key, F.lit(r"([\\.^$|?*+()\[\]{}])"), F.lit(r"\\$1"))
    name = F.concat(F.lit('"'), escaped, F.lit(r'"\s*:\s*'))
    number = F.call_function("regexp_extract", top, F.concat(name, F.lit(r"(-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?)")), F.lit(1))
    inner = r"(\{(?:[^{}]++|\{[^{}]*+\})*+\}|\[(?:[^\[\]]++|\[[^\[\]]*+\])*+\])"
    nested = F.call_function("regexp_extract", value, F.concat(name, F.lit(inner)), F.lit(1))
    return F.when(number != F.lit(""), number).otherwise(nested)


def strict_numbers(value: Column, parsed: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """``parsed`` with infinite values that were sent as text (``"Infinity"``) set to null.

    Only a JSON number or the text ``"NaN"`` counts as a number.  The text
    check runs only for infinite values, which are rare.
    """
    fields = []
    for f in schema.fields:
        v = parsed.getField(f.name)
        if isinstance(f.dataType, T.DoubleType):
            quoted = value.rlike(r'"' + f.name + r'"\s*:\s*"')
            v = F.when((F.abs(v) == F.lit(float("inf"))) & quoted, F.lit(None).cast("double")).otherwise(v)
        fields.append(v.alias(f.name))
    return F.when(parsed.isNotNull(), F.struct(*fields))


def rescued_fields(value: Column, parsed: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """JSON text of the payload fields that the schema cannot hold, or null.

    A field is rescued when its key is not in the schema (matched exactly),
    or when it is a schema key whose non-null value did not parse.  Values
    keep their JSON type and the text they were sent with.  A key sent more
    than once is rescued each time.
    """
    known = [f.name for f in schema.fields]
    # Read as a map, since a key may be sent more than once.
    fields = F.from_json(value, "map<string,variant>")

    def misfit(k: Column, v: Column) -> Column:
        bad = F.lit(False)
        for name in known:
            bad = bad | ((k == F.lit(name)) & ~F.is_variant_null(v) & parsed.getField(name).isNull())
        return ~k.isin(known) | bad

    kept = F.filter(F.map_entries(fields), lambda e: misfit(e["key"], e["value"]))
    top = _top_level(value)

    def as_json(e: Column) -> Column:
        raw, own = _raw_value(value, top, e["key"]), F.to_json(e["value"])
        # The text as sent counts only if it means the same: the key may also occur elsewhere.
        text = F.when(F.to_json(F.try_parse_json(raw)) == own, raw).otherwise(own)
        return F.concat(_json_string(e["key"]), F.lit(":"), text)

    body = F.array_join(F.transform(kept, as_json), ",")
    return F.when(F.size(kept) > 0, F.concat(F.lit("{"), body, F.lit("}")))


def only_object(value: Column) -> Column:
    """The one JSON object that ``value`` holds, alone or as an array's only element, or null."""
    elements = lambda text: F.from_json(text, "array<string>", {"allowSingleQuotes": "false"})
    strict = ~value.rlike(BARE_WORD) | F.try_parse_json(value).isNotNull()
    whole = strict & value.rlike(r"[}\]]\s*$") & (F.size(elements(F.concat(F.lit("["), value, F.lit("]")))) == 1)
    listed = elements(F.when(value.rlike(r"^\s*\[\s*\{"), value))
    return F.when(whole, F.when(value.rlike(r"^\s*\{"), value).when(F.size(listed) == 1, F.get(listed, F.lit(0))))


def any_case_fields(obj: Column, names: list[str]) -> Column:
    """Entries of a JSON object whose keys are among the upper-case ``names`` in any spelling.

    Keys come out in upper case and in the order in which they count: exact
    spellings after all others, so that the last one of a name is the one to read.
    """
    entries = F.map_entries(F.from_json(obj, "map<string,variant>"))
    known = F.filter(entries, lambda e: F.upper(e["key"]).isin(names))
    exact = lambda e: e["key"] == F.upper(e["key"])
    ordered = F.concat(F.filter(known, lambda e: ~exact(e)), F.filter(known, exact))
    return F.transform(ordered, lambda e: F.struct(F.upper(e["key"]).alias("name"), F.to_json(e["value"]).alias("json")))


def fields_to_json(fields: Column) -> Column:
    """The entries of ``any_case_fields`` as a JSON object, text in the letter case that the parser expects."""
    text = lambda json: F.when(~json.startswith('"'), json).when(
        json.contains("\\"), F.lit("null")).when(F.upper(json) == F.lit('"NAN"'), F.lit('"NaN"')).otherwise(F.upper(json))
    pairs = F.transform(fields, lambda f: F.concat(F.lit('"'), f["name"], F.lit('":'), text(f["json"])))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
