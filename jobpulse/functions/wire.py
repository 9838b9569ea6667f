"""The seven-field JSON event message: decoding, typing and encoding.

The wire types are strict: a JSON number becomes a DOUBLE (the NaN and
Infinity tokens included), a JSON string stays text, and anything else (a
quoted number, an object, JSON null, an absent key) is NULL.

Two parses serve that. The fast one reads the fields straight into their
Spark types; it is right for nearly every message. Its reader also accepts the
strings "NaN" and "Infinity" as numbers and renders a non-string event type as
its JSON text, so the few values that could be either are settled by a second
parse into VARIANT fields, whose JSON types are known. That parse sits inside
the branch for those values only, so ordinary messages are parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from jobpulse.schemas import WIRE_FIELDS, WIRE_TEXT

CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = ", ".join([f"{name} variant" for name in WIRE_FIELDS] + [f"{CORRUPT} string"])
_TYPED_SCHEMA = ", ".join([f"{name} {'string' if name in WIRE_TEXT else 'double'}" for name in WIRE_FIELDS]
                          + [f"{CORRUPT} string"])
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_VALUE_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# Typed event-type text that may stand for a non-string JSON value (number, object, array, true, false,
# NaN, Infinity); such values are checked against the VARIANT parse.
_MAYBE_NOT_STRING = r"^[-+0-9{\[tfNI]"

# schema_of_variant names of JSON numbers: integers and doubles (NaN and Infinity included), and
# decimals, which carry their precision ("DECIMAL(3,2)").
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_DECIMAL_PREFIX = "DECIMAL"


def _is_number_type(kind: Column) -> Column:
    return kind.isin(*_NUMBER_TYPES) | kind.startswith(_DECIMAL_PREFIX)


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text, invalid byte sequences replaced."""
    return F.make_valid_utf8(value.cast("string"))


def is_one_value(text: Column) -> Column:
    """Whether the text is exactly one JSON value; Spark's parser ignores whatever follows the first one.

    The text is read as the first element of an array that ends with the text's own hash. Only if
    the value ends where the text does is that hash the second element.
    """
    end = F.xxhash64(text).cast("string")
    values = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), "array<string>", _VALUE_OPTIONS)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == end), F.lit(False))


def parse_message(text: Column) -> Column:
    """Parse message text into a struct of one VARIANT per wire field plus the corrupt-record text."""
    return F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)


def parse_typed(text: Column) -> Column:
    """Parse message text straight into the wire types (see the module notes for its few ambiguities)."""
    return F.when(is_one_value(text), F.from_json(text, _TYPED_SCHEMA, _PARSE_OPTIONS))


def decoded_fields(text: Column, typed: Column) -> list[Column]:
    """``is_object`` and the seven strictly typed fields from the typed parse, settling doubtful values.

    A numeric field that reads NaN or Infinity, an event type that may be
    non-string JSON, and an all-NULL record flagged as corrupt are re-read from
    the VARIANT parse of the same text; nothing else is.
    """
    exact = parse_message(text)
    fields = []
    for name in WIRE_FIELDS:
        value = typed.getField(name)
        if name in WIRE_TEXT:
            if name == "custom_track":
                value = F.when(value.rlike(_MAYBE_NOT_STRING), text_value(exact.getField(name))).otherwise(value)
        else:
            doubtful = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
            value = F.when(doubtful, number_value(exact.getField(name))).otherwise(value)
        fields.append(value.alias(name))
    any_field = F.lit(False)
    for name in WIRE_FIELDS:
        any_field = any_field | typed.getField(name).isNotNull()
    usable = text.isNotNull() & (F.trim(text) != F.lit("")) & typed.isNotNull()
    is_object = (F.when(~usable, F.lit(False))
                 .when(typed.getField(CORRUPT).isNull() | any_field, F.lit(True))
                 .otherwise(is_json_object(text, exact)))
    return [is_object.alias("is_object")] + fields


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is a JSON object (possibly empty); False for NULL, blank or any other JSON."""
    return (text.isNotNull() & (F.trim(text) != F.lit(""))
            & parsed.isNotNull() & parsed.getField(CORRUPT).isNull() & is_one_value(text))


def json_kind(field: Column) -> Column:
    """'absent', 'null', 'number', 'string' or 'other' for one parsed field."""
    kind = F.schema_of_variant(field)
    return (F.when(field.isNull(), F.lit("absent"))
            .when(kind == F.lit("VOID"), F.lit("null"))
            .when(_is_number_type(kind), F.lit("number"))
            .when(kind == F.lit("STRING"), F.lit("string"))
            .otherwise(F.lit("other")))


def number_value(field: Column) -> Column:
    """A JSON number as DOUBLE (NaN allowed); NULL for strings, null, absent or other JSON."""
    return F.when(_is_number_type(F.schema_of_variant(field)), F.try_variant_get(field, "$", "double"))


def text_value(field: Column) -> Column:
    """A JSON string unchanged; NULL for any other JSON value or an absent key."""
    return F.when(F.schema_of_variant(field) == F.lit("STRING"),
                  F.try_variant_get(field, "$", "string"))


def typed_fields(parsed: Column) -> list[Column]:
    """The seven wire fields typed: ts and custom_track as text, the rest as DOUBLE."""
    out = []
    for name in WIRE_FIELDS:
        field = parsed.getField(name)
        out.append((text_value(field) if name in WIRE_TEXT else number_value(field)).alias(name))
    return out


def json_string(c: Column) -> Column:
    """A text column as a JSON string literal (escaped by Spark's JSON writer), or null."""
    quoted = F.to_json(F.array(c))
    return F.when(c.isNull(), F.lit("null")).otherwise(F.substring(quoted, F.lit(2), F.length(quoted) - 2))


def json_number(c: Column) -> Column:
    """A DOUBLE as a JSON number; NaN and Infinity as the bare tokens a JSON reader with them enabled accepts."""
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.isnan(c), F.lit("NaN"))
            .otherwise(c.cast("string")))


def encode_event(fields: dict[str, Column]) -> Column:
    """Serialise the seven wire fields, in wire order, as UTF-8 JSON bytes with explicit nulls.

    Numbers are written bare, NaN and Infinity included, so a reader sees a NaN
    id as a number (which the funnel fills with 0), never as a string.
    """
    parts = []
    for i, name in enumerate(WIRE_FIELDS):
        value = json_string(fields[name]) if name in WIRE_TEXT else json_number(fields[name])
        parts += [F.lit(("{" if i == 0 else ",") + f'"{name}":'), value]
    return F.concat(*parts, F.lit("}")).cast("binary")
