"""Conversion between keyed JSON messages and typed sensor records."""

from pyspark.sql import DataFrame

from wearwatch.functions import record_json
from wearwatch.functions.flags import pack_flags, unpack_flags
from wearwatch.functions.numbers import is_finite
from wearwatch.functions.times import period_index
from wearwatch.operators.frames import with_columns_evaluated_once, with_columns
from wearwatch.schema import (
    MACHINE_NAME,
    RECORD_FIELDS,
    RECORD_FLAGS,
    RECORD_SENSORS,
    SENSORS,
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into record columns and a ``valid`` flag. Only invalid messages keep their raw text."""
    parsed_df = with_columns(
        messages, {"fields": record_json.parse_fields("msg_value")}
    )
    record_exprs = {name: f"fields.{name}" for name in (*RECORD_FIELDS, "prediction")}
    record_exprs["instant"] = record_json.parse_instant("fields.instant")
    validated_df = with_columns_evaluated_once(
        parsed_df,
        record_exprs
        | {"well_formed": record_json.is_well_formed("msg_value", "fields")},
    )
    is_valid = "(well_formed AND instant IS NOT NULL)"
    return validated_df.selectExpr(
        *(column for column in messages.columns if column != "msg_value"),
        *record_exprs,
        f"{period_index('instant', 1000)} AS instant_ms",
        f"{is_valid} AS valid",
        f"if({is_valid}, NULL, msg_value) AS msg_value",
    )


def _with_invalid_reason(parsed_df: DataFrame) -> DataFrame:
    invalid_df = with_columns_evaluated_once(
        parsed_df.where("NOT valid"), {"fields": record_json.parse_fields("msg_value")}
    )
    return with_columns(
        invalid_df, {"reason": record_json.rejection_reason("msg_value", "fields")}
    )


def get_invalid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return invalid messages with a ``reason``: 'not_object', 'missing_field', 'wrong_type' or 'bad_instant'."""
    return _with_invalid_reason(parsed_df).select(
        "msg_offset", "msg_key", "msg_value", "reason"
    )


def get_valid_records(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid records. With ``strict``, an invalid message fails the job instead of being dropped."""
    error_expr = "raise_error(concat('invalid message at offset ', msg_offset))"
    return parsed_df.where(
        f"if(valid, true, {error_expr})" if strict else "valid"
    ).drop("valid", "msg_value")


def decode_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    return get_valid_records(parse_messages(messages), strict)


def compact_records(records: DataFrame) -> DataFrame:
    """Select the columns needed for features and scoring, and pack the flags into a bitmask."""
    columns = (
        "machine",
        "msg_offset",
        "received_at",
        "instant",
        "instant_ms",
        "tick",
        *SENSORS,
        "prediction",
    )
    return records.selectExpr(
        *columns, f"{pack_flags({flag: flag for flag in RECORD_FLAGS})} AS flags"
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Set ``msg_key`` to each record's machine and ``msg_value`` to its JSON text."""
    return with_columns(
        records, {"msg_key": "machine", "msg_value": record_json.serialize_record()}
    )


def history_to_records(history_df: DataFrame) -> DataFrame:
    """Convert stored history to records, dropping null or non-finite readings, which messages cannot represent."""
    return history_df.where(" AND ".join(map(is_finite, RECORD_SENSORS))).selectExpr(
        f"{MACHINE_NAME} AS machine",
        "datetime AS instant",
        "tick",
        *RECORD_SENSORS,
        *unpack_flags(RECORD_FLAGS, "boolean"),
    )


def build_backfill_messages(records: DataFrame, offset_column: str) -> DataFrame:
    """Encode stored records as input messages, taking each key's offsets from ``offset_column``."""
    envelope = {
        "prediction": "double(NULL)",
        "msg_offset": offset_column,
        "received_at": "instant",
    }
    return encode_records(with_columns(records, envelope))
