"""Fields pulled out of an event's JSON: document title and owner, comment,
share recipient and edit size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON paths per payload field, in priority order; the first non-null wins.
PAYLOAD_PATHS = {
    "title": ["$.document.title", "$.title"],
    "owner_user_id": ["$.document.owner_user_id", "$.owner_user_id", "$.ownerUserId"],
    "comment_text": ["$.comment.text", "$.comment_text"],
    "shared_with_user_id": ["$.shared_with_user_id", "$.sharedWithUserId"],
    "edit_chars_delta": ["$.edit.chars_delta", "$.edit_chars_delta"],
}

_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _first_non_null(event: Column, paths: list[str]) -> Column:
    """First value that is present and not JSON null, as a VARIANT."""
    values = [F.try_variant_get(event, p, "variant") for p in paths]
    return F.coalesce(*[F.when(F.schema_of_variant(v) != "VOID", v) for v in values])


def integer_or_null(value: Column) -> Column:
    """A JSON integer, or a string holding only an optionally signed integer, as BIGINT.

    Fractions (even 1.0), words and out-of-range numbers give null.
    """
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(value, "$", "bigint"))
        .when((kind == "STRING") & as_text.rlike(r"^[+-]?[0-9]+\z"), as_text.try_cast("bigint"))
    )


def payload_fields(event: Column) -> dict[str, Column]:
    """Column expressions for the five payload fields of a VARIANT event.

    Null-coalescing over the paths: empty strings and zeros are kept and
    nothing is trimmed.  Strings are returned as they are.
    """
    out = {}
    for name, paths in PAYLOAD_PATHS.items():
        value = _first_non_null(event, paths)
        if name == "edit_chars_delta":
            out[name] = integer_or_null(value)
        else:
            out[name] = F.try_variant_get(value, "$", "string")
    return out
