"""JSON parsing and serialization of sensor records. Parsing is strict: standard JSON only, with no type coercion."""

from wearwatch.functions.numbers import is_finite
from wearwatch.functions.times import instant_text, parse_timestamp
from wearwatch.schema import RECORD_FIELDS, RECORD_FLAGS, RECORD_SENSORS

_FIELD_TYPES = {
    "machine": "string",
    "instant": "string",
    "tick": "bigint",
    **dict.fromkeys(RECORD_SENSORS, "double"),
    **dict.fromkeys(RECORD_FLAGS, "boolean"),
    "prediction": "double",
    "_unreadable": "string",
}
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}


def parse_fields(payload: str) -> str:
    """Parse JSON into a typed struct. A field of the wrong type becomes null and sets the corrupt record column."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _FIELD_TYPES.items()
    )
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_OPTIONS.items()
    )
    return f"from_json({payload}, '{schema}', map({options}))"


def parse_instant(text: str) -> str:
    return parse_timestamp(text, separator="T", fraction_digits=9, suffix="Z")


def _is_single_object(payload: str) -> str:
    """Check that no other content surrounds the JSON object, since Spark's parsers stop after the first value.

    If the payload still parses without its final brace, the object closed earlier and has trailing content.
    """
    trimmed = rf"btrim({payload}, ' \t\r\n')"
    truncated = f"substring({trimmed}, 1, length({trimmed}) - 1)"
    return f"(startswith({trimmed}, '{{') AND endswith({trimmed}, '}}') AND try_parse_json({truncated}) IS NULL)"


def _is_string_field(payload: str, name: str) -> str:
    """Check that a field's variant type is string, since ``from_json`` also accepts numbers and objects as strings."""
    return (
        f"schema_of_variant(from_json({payload}, '{name} variant').{name}) = 'STRING'"
    )


def _has_typed_values(fields: str) -> str:
    checks = [
        f"{fields}._unreadable IS NULL",
        *(is_finite(f"{fields}.{sensor}") for sensor in RECORD_SENSORS),
    ]
    return " AND ".join(
        checks + [f"{fields}.{name} IS NOT NULL" for name in ("tick", *RECORD_FLAGS)]
    )


def is_well_formed(payload: str, fields: str) -> str:
    """Check whether a message is a valid record, assuming its ``instant`` is a valid timestamp.

    Nearly every message starts with the ``machine`` field and has its only closing brace at the very end.
    That is a cheap fast-path check, so only the remaining messages are parsed a second time.
    """
    brace_offset = f"octet_length(substring_index({payload}, '}}', 1))"
    is_fast_path = f"""startswith({payload}, '{{"machine":"') AND {brace_offset} = octet_length({payload}) - 1"""
    passes_full_check = (
        f"{_is_single_object(payload)} AND {_is_string_field(payload, 'machine')}"
    )
    return f"coalesce({_has_typed_values(fields)} AND if({is_fast_path}, true, {passes_full_check}), false)"


def rejection_reason(payload: str, fields: str) -> str:
    """Return the reason code of the first validation check that an invalid message fails."""
    variant = f"try_parse_json({payload})"
    has_missing_field = " OR ".join(
        f"try_variant_get({variant}, '$.{name}', 'string') IS NULL"
        for name in RECORD_FIELDS
    )
    has_valid_types = f"{_has_typed_values(fields)} AND {_is_string_field(payload, 'machine')} AND {_is_string_field(payload, 'instant')}"
    return f"""CASE WHEN {variant} IS NULL OR NOT {_is_single_object(payload)} THEN 'not_object'
                    WHEN {has_missing_field} THEN 'missing_field'
                    WHEN {has_valid_types} THEN 'bad_instant'
                    ELSE 'wrong_type' END"""


def serialize_record() -> str:
    """Serialize the record columns as one JSON object, omitting a null prediction.

    A prediction that overflowed during parsing is written as a number that overflows again,
    rather than as Spark's "Infinity" string.
    """
    values = {name: name for name in (*RECORD_FIELDS, "prediction")} | {
        "instant": instant_text("instant")
    }
    fields = ", ".join(f"'{name}', {value}" for name, value in values.items())
    payload = f"to_json(named_struct({fields}), map('ignoreNullFields', 'true'))"
    overflow_payload = (
        f"""regexp_replace({payload}, '"(-?)Infinity"}}$', '$11e999}}')"""
    )
    return f"if(abs(prediction) = double('Infinity'), {overflow_payload}, {payload})"
