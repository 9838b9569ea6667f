"""Fields of one tracker-export CSV line.

Lines are split by Spark's CSV parser (``from_csv``): comma-separated, a field
in double quotes may hold commas, and a doubled quote inside it is one quote.
Numbers are validated before casting, so only plain decimal text (optional
sign, digits, one decimal point, optional exponent) or NaN / Infinity become
numbers; anything else (``abc``, ``1,25``, ``$0.40``, ``1.0d``, padded text) is
NULL rather than whatever a lenient parser would make of it.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from jobpulse.schemas import EXPORT_COLUMNS, EXPORT_NAMES

# Plain decimal number text, or the NaN / Infinity tokens.
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z|^(NaN|[+-]?Infinity)\z"
# A whole number (for the INT row index).
WHOLE_NUMBER = r"^[+-]?\d+\z"

CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in EXPORT_NAMES])
NUMERIC_COLUMNS = [n for n, t in EXPORT_COLUMNS if not isinstance(t, T.StringType)]


def strict_double(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def strict_int(text: Column) -> Column:
    """A whole number that fits 32 bits, else NULL."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def strict_value(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.IntegerType):
        return strict_int(text)
    if isinstance(kind, T.DoubleType):
        return strict_double(text)
    return text


def split_fields(line: Column) -> Column:
    """The line's first 30 fields as text, bound by position (missing trailing fields NULL, extras ignored)."""
    return F.from_csv(line, TEXT_SCHEMA.simpleString(), CSV_OPTIONS)


def field_count(line: Column) -> Column:
    """Number of fields on the line: one more than the commas outside quoted fields.

    A quoted field starts right after a comma (or at the line start); an
    unclosed quote runs to the end of the line, as the CSV parser reads it.
    """
    unquoted = F.regexp_replace(line, r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)', "$1")
    unquoted = F.regexp_replace(unquoted, r'(^|,)".*$', "$1")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + F.lit(1)
