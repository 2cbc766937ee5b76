"""Tests for message decoding and encoding. All payloads, including the corrupt ones, are synthetic."""

import json
import math

from swipewatch.session import create_small_dataframe
from swipewatch.sources.messages import decode, encode_alerts, usable
from swipewatch.sources.schemas import ARRIVAL_ORDER, ddl
from swipewatch.sources.topics import from_kafka_records
from tests.support import at, column_by_key, to_rows

MINIMAL_MESSAGE = {
    "transaction_id": "t",
    "user_id": "u",
    "timestamp": "2025-01-01T00:00:00",
}


def _build_message_json(**fields) -> str:
    return json.dumps(MINIMAL_MESSAGE | fields)


def _decode_field(spark, payloads, column: str) -> list:
    rows = [(offset, 0, at(), None, payload) for offset, payload in enumerate(payloads)]
    values_by_offset = column_by_key(
        decode(create_small_dataframe(spark, rows, ddl("raw_transactions"))),
        column,
        by="topic_offset",
    )
    return [values_by_offset[offset] for offset in range(len(rows))]


def test_decode_reports_first_matching_reject_reason(spark):
    not_single_object = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{_build_message_json()}]",
        f"{_build_message_json()},{_build_message_json()}",
    ]
    invalid_json = [
        _build_message_json()[:-1],
        f"{_build_message_json()} trailing",
        f"{_build_message_json()}}}",
        f"{_build_message_json()}]}}",
        f"{_build_message_json()},",
    ]
    invalid_json += [
        _build_message_json(amount=math.nan),
        _build_message_json().replace('"', "'"),
    ]
    missing_id = [
        "{}",
        _build_message_json(user_id=None),
        _build_message_json(transaction_id="", timestamp="soon"),
        json.dumps({"in": MINIMAL_MESSAGE}),
    ]
    bad_timestamps = [
        None,
        "",
        "now",
        "2025-01-01",
        "2025-02-29T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:00+25",
    ]
    expected_reasons = {
        **dict.fromkeys(not_single_object + invalid_json, "malformed"),
        **dict.fromkeys(missing_id, "missing_id"),
        **dict.fromkeys(
            (_build_message_json(timestamp=timestamp) for timestamp in bad_timestamps),
            "bad_timestamp",
        ),
        **dict.fromkeys(
            [
                _build_message_json(),
                f" \n{_build_message_json(user_id=' ')}\t",
                _build_message_json(note="x" * 100_000, complete=[{}]),
            ],
            None,
        ),
    }
    assert (
        dict(
            zip(
                expected_reasons,
                _decode_field(spark, expected_reasons, "reject_reason"),
            )
        )
        == expected_reasons
    )


def test_decode_rejects_json_envelope_injection(spark):
    injection_payloads = [
        f'{_build_message_json()}], "x": [1',
        f'{_build_message_json()}], "complete": true}} garbage',
        f'], "objects": [{_build_message_json()}',
        f'{{}}], "objects": [{{}}, {_build_message_json()}',
        f'{_build_message_json()}, {{"_seal": ""}}]}}',
    ]
    assert _decode_field(
        spark, [*injection_payloads, _build_message_json(_seal=1)], "reject_reason"
    ) == ["malformed"] * len(injection_payloads) + [None]


def test_timestamps_default_to_utc_unless_offset_is_given(spark):
    time_strings = [
        "12:00:00.25",
        "12:00:00.250000Z",
        "17:30:00.25+05:30",
        "04:00:00.25-08:00",
    ]
    payloads = [
        _build_message_json(timestamp=f"2025-01-01T{time_string}")
        for time_string in time_strings
    ]
    assert set(_decode_field(spark, payloads, "timestamp")) == {
        at(hours=12, seconds=0.25)
    }


def test_type_mismatch_decodes_to_null_without_rejecting_message(spark):
    values = [12.5, 3, 1e-7, True, False, "12.5", "true", [1], {"value": 1}, None]
    payloads = [
        _build_message_json(amount=value, card_present=value) for value in values
    ]
    assert _decode_field(spark, payloads, "amount") == [12.5, 3.0, 1e-7] + [None] * 7
    assert (
        _decode_field(spark, payloads, "card_present")
        == [None] * 3 + [True, False] + [None] * 5
    )
    assert set(_decode_field(spark, payloads, "reject_reason")) == {None}


def test_encoded_alert_fields_round_trip(spark):
    merchant = 'Caf\u00e9 "Q" \\ \n \U0001f6d2'
    schema = "topic_partition int, topic_offset int, transaction_id string, timestamp timestamp, merchant string"
    alert = encode_alerts(
        create_small_dataframe(
            spark, [(1, 2, "t", at(microseconds=1), merchant)], schema
        )
    ).first()
    expected_fields = {
        "transaction_id": "t",
        "timestamp": "2025-01-01T00:00:00.000001Z",
        "merchant": merchant,
    }
    assert (alert.key, json.loads(alert.value)) == ("t", expected_fields)


def test_kafka_records_decode_like_topic_rows(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = create_small_dataframe(
        spark,
        [
            (
                b"u",
                _build_message_json(amount=5).encode(),
                "payments",
                3,
                17,
                at(seconds=2),
            )
        ],
        schema,
    )
    (row,) = to_rows(
        usable(decode(from_kafka_records(kafka_df))).select(
            *ARRIVAL_ORDER, "timestamp", "amount"
        )
    )
    assert list(row.values()) == [at(seconds=2), 3, 17, at(), 5.0]
