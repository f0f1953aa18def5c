"""Strict JSON parsing and value tests on Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Strict JSON, with room for long strings and deep nesting.  Deeper values than
# this could exhaust a task's stack.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxNestingDepth": "1500",
                "maxStringLen": str(2**31 - 1), "maxNumLen": str(2**20)}


def parse_json_items(text: Column) -> Column:
    """The elements of a text that is one JSON array, or the one value it is otherwise, as VARIANTs.

    Each element becomes a VARIANT of its own, so an array's size is not limited
    by what one VARIANT can hold.  Null unless the text (trimmed) is exactly one
    strict JSON value.  Spark's parser ignores what follows the first value, so
    the SHA-256 of the text is added as a last element: it comes out as the last
    only if the text before it is complete (a text cannot contain its own digest).
    """
    is_array = text.startswith("[") & text.endswith("]") & (F.length(text) > 1)
    inner = F.when(is_array, F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(text)
    comma = F.when(is_array & inner.rlike(r"^[ \t\r\n]*\z"), F.lit("")).otherwise(F.lit(","))
    marker = F.sha2(text, 256)
    items = F.from_json(F.concat(F.lit("["), inner, comma, F.lit('"'), marker, F.lit('"]')), "array<variant>", JSON_OPTIONS)
    intact = F.try_variant_get(F.try_element_at(items, F.lit(-1)), "$", "string") == marker
    return F.when(intact & (is_array | (F.size(items) == 2)), F.slice(items, F.lit(1), F.size(items) - 1))


def is_json(text: Column) -> Column:
    """Whether a text is exactly one strict JSON value, of any size and depth: values are skipped, not held.

    As a member of an object, the text could be several values with keys between
    them; as an element of an array, several without.  Only one value fits both.
    """
    marker = F.sha2(text, 256)
    options = {**JSON_OPTIONS, "maxNestingDepth": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}

    def fits(before: str, after: str) -> Column:
        whole = F.concat(F.lit('{"value":' + before), text, F.lit(after + ',"end":"'), marker, F.lit('"}'))
        return F.coalesce(F.from_json(whole, "end string", options)["end"] == marker, F.lit(False))

    return fits("", "") & fits("[", "]")


def parse_stored_json(text: Column) -> Column:
    """A stored event's JSON as a VARIANT, or null."""
    return F.from_json(text, "variant", JSON_OPTIONS)


def variant_field(value: Column, path: str) -> Column:
    """The VARIANT at a JSON path, or SQL null when the path is absent."""
    return F.try_variant_get(value, path, "variant")


def variant_text(value: Column) -> Column:
    """Text of a VARIANT: strings as they are, numbers as decimal text, JSON for the rest."""
    text = F.try_variant_get(value, "$", "string")
    # whole numbers written with an exponent, such as 1e10, are held as doubles
    whole = F.try_variant_get(value, "$", "decimal(38,0)")
    exact = (F.schema_of_variant(value) == "DOUBLE") & (whole.cast("double") == F.try_variant_get(value, "$", "double"))
    return F.when(text.contains("E") & exact, whole.cast("string")).otherwise(text)


def is_object(value: Column) -> Column:
    """True when the VARIANT is a JSON object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


_FALSY_JSON = ["null", '""', "false", "[]", "{}"]
_ZERO_NUMBER = r"^-?0+(\.0*)?([eE][+-]?[0-9]+)?$"


def is_truthy_json(value: Column, as_json: Column) -> Column:
    """JSON truthiness from a VARIANT and its JSON text (one serialization per value).

    A missing value, null, "", any zero number, false, [] and {} are false;
    everything else -- including a string of spaces -- is true.
    """
    return value.isNotNull() & ~as_json.isin(*_FALSY_JSON) & ~as_json.rlike(_ZERO_NUMBER)
