"""Tests for strict decoding and lossless encoding of sensor messages. All malformed messages are synthetic."""

import json
from datetime import datetime
from math import inf, isfinite

import pytest
from pyspark.errors import PySparkException

from tests.odd_fleet import START, make_message_json
from tests.support import assert_same_rows, run_sql
from wearwatch.operators.messages import (
    decode_messages,
    encode_records,
    get_invalid_messages,
    parse_messages,
)
from wearwatch.plans.history import history_backfill_messages
from wearwatch.plans.messages import message_decode, message_encode
from wearwatch.schema import MESSAGE_SCHEMA, RECORD_FIELDS, RECORD_FLAGS, SENSORS
from wearwatch.sources.topics import FolderTopic

VALID_MESSAGE = make_message_json()
MESSAGES_BY_REJECTION_REASON = {
    None: [
        VALID_MESSAGE,
        f" \n{VALID_MESSAGE}\t",
        json.dumps(dict(reversed(json.loads(VALID_MESSAGE).items())), indent=1),
        VALID_MESSAGE.replace('"volt"', '"\\u0076olt"'),
        make_message_json(machine=""),
        make_message_json(machine="a}b"),
        make_message_json(
            tick=-(2**63), volt=7, rotate=1e-320, pressure=10**30, prediction=None
        ),
        make_message_json(
            prediction=1, extra={"tick": "x", "list": [{}]}, Tick="x", _unreadable="x"
        ),
        make_message_json(instant="2024-02-29T23:59:59.9Z"),
    ],
    "not_object": [
        None,
        "",
        "null",
        "7",
        f"[{VALID_MESSAGE}]",
        json.dumps(VALID_MESSAGE),
        VALID_MESSAGE[:-1],
        VALID_MESSAGE + VALID_MESSAGE,
        VALID_MESSAGE + " x",
        VALID_MESSAGE.replace('"', "'"),
        VALID_MESSAGE.replace("}", ",}"),
        VALID_MESSAGE.replace("1.5", "NaN"),
        VALID_MESSAGE.replace("1.5", "01.5"),
        VALID_MESSAGE.replace("Machine1", "Machine\t1"),
    ],
    "missing_field": [
        "{}",
        VALID_MESSAGE.replace("volt", "Volt"),
        make_message_json(machine=None),
        make_message_json(instant=None),
        make_message_json(service4=None, tick="1"),
        f'{{"record":{VALID_MESSAGE}}}',
    ],
    "wrong_type": [
        make_message_json(machine=1),
        make_message_json(machine={"name": "Machine1"}),
        make_message_json(instant=20240308),
        make_message_json(tick=1.0),
        make_message_json(tick=2**63),
        make_message_json(tick="1", instant="never"),
        VALID_MESSAGE.replace('"tick":1', '"tick":1e2'),
        VALID_MESSAGE.replace("1.5", "1e999"),
        *(make_message_json(volt=value) for value in ("1.5", "NaN", "", True, [1.5])),
        *(make_message_json(error1=value) for value in (1, "true")),
        *(
            make_message_json(prediction=value)
            for value in ("0.5", "", "NaN", False, {})
        ),
    ],
    "bad_instant": [
        make_message_json(instant=text)
        for text in (
            "",
            "2023-02-29T00:00:00Z",
            "2024-03-08T24:00:00Z",
            "2024-03-08T23:59:60Z",
            "2024-03-08 00:00:00Z",
            "2024-03-08T00:00:00",
            "2024-03-08T00:00:00+00:00",
            "2024-03-08T00:00:00.Z",
            "2024-03-08T00:00:00.1234567890Z",
            "2024-03-08T00:00:00Z\n",
        )
    ],
}


def messages(spark, payloads):
    return spark.createDataFrame(
        [(offset, START, "key", payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


@pytest.mark.parametrize("reason", MESSAGES_BY_REJECTION_REASON)
def test_message_is_decoded_or_rejected_with_first_matching_reason(spark, reason):
    payloads = MESSAGES_BY_REJECTION_REASON[reason]
    messages_df = messages(spark, payloads)
    rejections = {
        row.msg_value: row.reason
        for row in get_invalid_messages(parse_messages(messages_df)).collect()
    }
    assert rejections == (dict.fromkeys(payloads, reason) if reason else {})
    assert decode_messages(messages_df).count() == len(payloads) - len(rejections)


def test_timestamps_are_truncated_to_microseconds_and_encoded_with_shortest_fraction(
    spark,
):
    expected_by_input = {
        "1969-12-31T23:59:59.999999999Z": "1969-12-31T23:59:59.999999Z",
        "2024-03-10T02:30:00.5Z": "2024-03-10T02:30:00.500Z",
        "2024-03-10T02:30:10.000000009Z": "2024-03-10T02:30:10Z",
        "0001-01-01T00:00:00.00001Z": "0001-01-01T00:00:00.000010Z",
    }
    decoded_df = decode_messages(
        messages(spark, [make_message_json(instant=text) for text in expected_by_input])
    )
    rows = encode_records(decoded_df).orderBy("msg_offset").collect()
    assert [json.loads(row.msg_value)["instant"] for row in rows] == list(
        expected_by_input.values()
    )
    assert (rows[0].instant, rows[0].instant_ms) == (
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        -1,
    )


def test_overflowing_prediction_round_trips_as_infinity(spark):
    payloads = [
        f'{VALID_MESSAGE[:-1]},"prediction":{number}}}'
        for number in ("1e999", "-2e400", "0.5")
    ]
    encoded_df = encode_records(decode_messages(messages(spark, payloads))).select(
        "msg_offset", "msg_value"
    )
    assert [
        row.prediction
        for row in decode_messages(encoded_df).orderBy("msg_offset").collect()
    ] == [inf, -inf, 0.5]


def test_strict_decoding_raises_on_invalid_message(spark):
    assert decode_messages(messages(spark, [VALID_MESSAGE]), strict=True).count() == 1
    with pytest.raises(PySparkException, match="invalid message at offset 1"):
        decode_messages(messages(spark, [VALID_MESSAGE, "{}"]), strict=True).count()


def test_encoding_round_trip_is_lossless_and_idempotent(spark, odd_dir, tmp_path):
    result_df = message_encode(spark, odd_dir, output=str(tmp_path))
    written_df = FolderTopic(str(tmp_path)).read(spark)
    decoded_df = decode_messages(written_df)
    assert sorted(decoded_df.drop("msg_key").collect()) == sorted(
        message_decode(spark, odd_dir).drop("msg_key").collect()
    )
    assert_same_rows(encode_records(decoded_df).select(written_df.columns), written_df)
    for row in result_df.collect():
        fields = json.loads(row.msg_value)
        assert list(fields) == [*RECORD_FIELDS, *["prediction"] * row.has_prediction]
        assert (fields["machine"], fields["instant"]) == (row.msg_key, row.instant_text)


def test_backfill_encodes_every_complete_history_row_losslessly(spark, odd_dir):
    expected = {
        (f"Machine{row['machineid']}", row["tick"]): row
        for row in run_sql(odd_dir, "history").to_pylist()
        if all(row[sensor] is not None and isfinite(row[sensor]) for sensor in SENSORS)
    }
    backfill_df = history_backfill_messages(spark, odd_dir)
    assert decode_messages(backfill_df.select("msg_value")).count() == len(expected)
    last_ticks = {}
    for message in backfill_df.collect():
        fields, row = json.loads(message.msg_value), expected.pop(
            (message.msg_key, message.tick)
        )
        assert list(fields) == list(RECORD_FIELDS) and " " not in message.msg_value
        assert all(
            fields[name] == row[name] for name in ("tick", *SENSORS, *RECORD_FLAGS)
        )
        assert fields["instant"] == message.instant_text
        assert (
            datetime.fromisoformat(message.instant_text.removesuffix("Z"))
            == row["datetime"]
        )
        assert message.tick > last_ticks.get(message.msg_key, 0)
        last_ticks[message.msg_key] = message.tick
