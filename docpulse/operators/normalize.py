"""Turn schemaless event objects into the raw table's typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpulse.functions.json_values import is_truthy_json, variant_field, variant_text
from docpulse.functions.strings import strip_space

# Field aliases in priority order: the first truthy value wins.
TIME_ALIASES = ["timestamp", "event_timestamp", "ts", "time"]
USER_ALIASES = ["user_id", "userId", "uid"]
DOCUMENT_ALIASES = ["document_id", "documentId", "doc_id"]
SESSION_ALIASES = ["session_id", "sessionId"]

FIELD_ALIASES = {
    "time": TIME_ALIASES,
    "user": USER_ALIASES,
    "document": DOCUMENT_ALIASES,
    "session": SESSION_ALIASES,
}

REASON_MISSING_ID = "missing_event_id"
REASON_MISSING_TYPE = "missing_event_type"


def reject_reason(event_id: Column, event_type: Column) -> Column:
    """Why an event is rejected, or null when it is accepted.  The id is checked first."""
    return (
        F.when(event_id.isNull(), F.lit(REASON_MISSING_ID))
        .when(event_type.isNull(), F.lit(REASON_MISSING_TYPE))
    )


def normalize_events(exploded: DataFrame, keep: list[str], event_col: str = "event") -> DataFrame:
    """Normalize exploded events, adding ``reject_reason`` and ``raw_json``.

    Rows are kept whether accepted or not, so that callers can count rejects
    and quarantine them; filter on ``reject_reason IS NULL`` for the accepted.

    The work is staged: every candidate value is looked up once, serialized
    once for the truthiness test, and only then chosen, trimmed and checked,
    so each expression is small and evaluated once per row.
    """
    event = F.col(event_col)
    alias_keys = [k for keys in FIELD_ALIASES.values() for k in keys]
    looked_up = exploded.select(
        *keep,
        F.to_json(event).alias("raw_json"),
        *[variant_text(variant_field(event, f"$['{k}']")).alias(f"_t_{k}") for k in ("event_id", "event_type")],
        *[variant_field(event, f"$['{k}']").alias(f"_v_{k}") for k in alias_keys],
    )
    serialized = looked_up.select(
        "*", *[F.to_json(F.col(f"_v_{k}")).alias(f"_j_{k}") for k in alias_keys])

    def choose(keys: list[str], fallback: bool) -> Column:
        picks = [F.when(is_truthy_json(F.col(f"_v_{k}"), F.col(f"_j_{k}")), F.col(f"_v_{k}")) for k in keys]
        if fallback:
            picks[-1] = F.col(f"_v_{keys[-1]}")
        return variant_text(F.coalesce(*picks))

    chosen = serialized.select(
        *keep, "raw_json",
        strip_space(F.col("_t_event_id")).alias("_s_event_id"),
        strip_space(F.col("_t_event_type")).alias("_s_event_type"),
        choose(TIME_ALIASES, False).alias("event_ts_raw"),
        strip_space(choose(USER_ALIASES, True)).alias("_s_user_id"),
        strip_space(choose(DOCUMENT_ALIASES, True)).alias("_s_document_id"),
        strip_space(choose(SESSION_ALIASES, True)).alias("_s_session_id"),
    )

    def nonempty(name: str) -> Column:
        return F.when(F.col(f"_s_{name}") != "", F.col(f"_s_{name}"))

    typed = chosen.select(
        *keep,
        nonempty("event_id").alias("event_id"),
        F.lower(nonempty("event_type")).alias("event_type"),
        "event_ts_raw",
        nonempty("user_id").alias("user_id"),
        nonempty("document_id").alias("document_id"),
        nonempty("session_id").alias("session_id"),
        "raw_json",
    )
    return typed.withColumn("reject_reason", reject_reason(F.col("event_id"), F.col("event_type")))


def alias_supplier(event: Column, aliases: list[str]) -> Column:
    """Name of the alias that supplied a field (first truthy), else 'none'."""
    out = F.lit("none")
    for key in reversed(aliases):
        value = variant_field(event, f"$['{key}']")
        out = F.when(is_truthy_json(value, F.to_json(value)), F.lit(key)).otherwise(out)
    return out
