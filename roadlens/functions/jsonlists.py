"""Lists delivered as JSON text, parsed JVM-side through ``variant``.

``from_json(cell, 'array<variant>')`` keeps every element's JSON type: numbers stay
numbers (the bare ``NaN`` token becomes a double NaN, a literal too large for a double
becomes infinity), strings stay strings, and a cell that is not a JSON array becomes
null. The helpers below are SQL lambda bodies over one element ``e``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON scalar types that count as numbers.
NUMERIC_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')"


def allow_repeated_names(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a name; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_number(e: str = "e") -> str:
    """The element is a JSON number (NaN included; strings excluded)."""
    return f"(schema_of_variant({e}) IN {NUMERIC_TYPES} OR schema_of_variant({e}) LIKE 'DECIMAL%')"


def is_string(e: str = "e") -> str:
    """The element is a JSON string."""
    return f"(schema_of_variant({e}) = 'STRING')"


def is_json_null(e: str = "e") -> str:
    """The element is absent or JSON null."""
    return f"({e} IS NULL OR schema_of_variant({e}) = 'VOID')"


def finite(x: str) -> str:
    """x, or null when x is infinite."""
    return f"(CASE WHEN abs({x}) = double('Infinity') THEN NULL ELSE {x} END)"


def number_as_double(e: str = "e") -> str:
    """A JSON number as a double (NaN kept, infinity null); any other element null."""
    value = finite(f"try_variant_get({e}, '$', 'double')")
    return f"(CASE WHEN {is_number(e)} THEN {value} END)"


def _string_value(e: str) -> str:
    return f"variant_get({e}, '$', 'string')"


def numeric_as_double(e: str = "e") -> str:
    """A JSON number or numeric string as a double; other elements null."""
    return (f"(CASE WHEN {is_number(e)} THEN {number_as_double(e)} "
            f"WHEN {is_string(e)} THEN {finite(f'try_cast({_string_value(e)} AS DOUBLE)')} END)")


def number_as_long(e: str = "e") -> str:
    """A JSON number truncated toward zero to a 64-bit integer; null when NaN, out of
    range or not a number."""
    return f"(CASE WHEN {is_number(e)} THEN try_variant_get({e}, '$', 'bigint') END)"


def numeric_as_long(e: str = "e") -> str:
    """Like ``number_as_long`` but numeric strings count as their number."""
    return (f"(CASE WHEN {is_number(e)} THEN try_variant_get({e}, '$', 'bigint') "
            f"WHEN {is_string(e)} THEN try_cast(try_cast({_string_value(e)} AS DECIMAL(38, 10)) AS BIGINT) END)")


def is_numeric(e: str = "e") -> str:
    """A JSON number, or a string that reads as a number."""
    return f"({is_number(e)} OR ({is_string(e)} AND try_cast({_string_value(e)} AS DOUBLE) IS NOT NULL))"


def is_nan_value(e: str = "e") -> str:
    """A NaN number, or the string 'NaN'."""
    return f"(isnan({numeric_as_double(e)}))"


def _with_end(cell: str, element: str) -> str:
    # A cell that is one whole JSON value, and nothing else, is the first of exactly two
    # elements. The second is a mark that the cell can't hold itself, as it is the cell's hash.
    return (f"from_json(concat('[', `{cell}`, ', \"', {_mark(cell)}, '\"]'), 'array<{element}>', "
            f"map('allowSingleQuotes', 'false'))")


def _mark(cell: str) -> str:
    return f"hex(xxhash64(`{cell}`))"


def _begins_list(cell: str) -> Column:
    return F.rlike(cell, F.lit(r"^[ \t\r\n]*\["))


def parse_list(cell: str) -> Column:
    """The cell's JSON array as ``array<variant>``; null for null cells and all other text.

    An object that repeats a name is an element like any other if the session has
    ``spark.sql.variant.allowDuplicateKeys`` set (see ``allow_repeated_names``).
    """
    whole = F.expr(_with_end(cell, "variant"))
    ended = F.try_variant_get(F.get(whole, F.lit(1)), "$", "string") == F.expr(_mark(cell))
    return F.when((F.size(whole) == 2) & ended & _begins_list(cell),
                  F.try_variant_get(F.get(whole, F.lit(0)), "$", "array<variant>"))


def json_kind(cell: str) -> Column:
    """'null', 'unparseable', 'array' or 'other' for a JSON text cell (NaN tokens allowed)."""
    whole = F.expr(_with_end(cell, "string"))
    ended = (F.size(whole) == 2) & (F.get(whole, F.lit(1)) == F.expr(_mark(cell)))
    return (F.when(F.col(cell).isNull(), "null").when(~F.coalesce(ended, F.lit(False)), "unparseable")
             .when(_begins_list(cell), "array").otherwise("other"))
