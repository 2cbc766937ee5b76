"""Generators for small input tables that cover edge cases and malformed data.

All users, merchants and messages, including the corrupt ones, are synthetic. The data is skewed: one user makes a
third of the payments. Timestamps come from a coarse grid, so ties and gaps of exactly one window length are common.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tests.support import at

USERS = ["fleet"] * 5 + [
    "ann",
    "bo",
    "cy",
    "di",
    "Ann",
    "é",
    "￦",
    "\U0001f600",
    "stranger",
    "idle",
]
MERCHANTS = ["Mart"] * 4 + [
    "mart",
    "Mart ",
    "Café",
    "Café",
    'Q"\\',
    "x" * 2000,
    "\U0001f6d2",
    "￦",
    "",
    None,
]
LOCATIONS = ["Town"] * 3 + ["Port", "FOREIGN", "foreign", "FOREIGN ", "", None]
AMOUNTS = [
    *"0.00 0.01 1.03 5.00 5.01 10.00 10.00 -10.00 50.00 1000.00 1000.01 9000.50".split(),
    None,
]
EXTREME_SPENDERS = {
    "zeros": ["0.00"] * 3,
    "even": ["2000.00", "-2000.00"],
    "rich": ["9999999999.99"] * 2,
}
DAYS = [0, 1, 7, 8, 30, 31, 37, 60, 67, 68]
SECONDS = [
    0,
    0,
    1e-6,
    60,
    120,
    120.000001,
    600,
    600.000001,
    1200,
    2400,
    3600,
    4200,
    4200.000001,
    86399.999999,
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "link down",
    '{"transaction_id": "cut", "user_id": "ann", "timest',
    '{"user_id": "ann", "timestamp": "2025-03-01T00:00:00"}',
    '{"transaction_id": "", "user_id": "ann", "timestamp": "soon"}',
    '{"transaction_id": "odd", "user_id": "ann", "timestamp": "2025-02-30T00:00:00"}',
    '{"transaction_id": "odd", "user_id": "ann"}',
]


def _random_timestamp(rng: random.Random, days: list[int] = DAYS) -> datetime:
    return at(days=rng.choice(days), seconds=rng.choice(SECONDS))


def _random_payment(
    rng: random.Random, transaction_id: str, days: list[int] = DAYS
) -> dict:
    amount = rng.choice(AMOUNTS)
    return {
        "transaction_id": transaction_id,
        "user_id": rng.choice(USERS[:-1]),
        "timestamp": _random_timestamp(rng, days),
        "merchant": rng.choice(MERCHANTS),
        "location": rng.choice(LOCATIONS),
        "amount": amount and Decimal(amount),
        "card_type": rng.choice(["blue", "gold", None]),
        "card_present": rng.choice([True, True, False, None]),
    }


def _random_labels(rng: random.Random) -> dict:
    return {
        name: rng.choice([True, False, False, False, None])
        for name in ("is_flagged_fraud", "is_confirmed_fraud")
    }


def _deduplicate(rows: list[dict], *key: str) -> list[dict]:
    return list({tuple(row[name] for name in key): row for row in rows}.values())


def _generate_history(rng: random.Random) -> list[dict]:
    ids = [f"t{rng.randrange(2000)}" for _ in range(420)] + ["copied"] * 30
    rows = [_random_payment(rng, transaction_id) for transaction_id in ids]
    card_testing_fields = {
        "user_id": "fleet",
        "card_present": False,
        "amount": Decimal("1.03"),
        "merchant": "Mart",
    }
    rows += [
        _random_payment(rng, f"p{i % 35}", [7, 8]) | card_testing_fields
        for i in range(40)
    ]
    for user, amounts in EXTREME_SPENDERS.items():
        for i, amount in enumerate(amounts):
            overrides = {"user_id": user, "merchant": "Mart", "amount": Decimal(amount)}
            rows.append(_random_payment(rng, f"{user}{i}", [67]) | overrides)
    return _deduplicate(
        [row | _random_labels(rng) for row in rows],
        "user_id",
        "timestamp",
        "transaction_id",
    )


def _generate_history_by_time(rng: random.Random, history: list[dict]) -> list[dict]:
    rows, corruptions = [], [
        {"user_id": None},
        {"merchant": None},
        {"amount": Decimal("90000.00")},
    ]
    for row in history + [_random_payment(rng, f"only{i}") for i in range(20)]:
        if row["timestamp"] >= at(days=30):
            for day_offset in rng.choice([[0]] * 8 + [[], [1], [0, 1]]):
                corruption = rng.choice([{}] * 8 + corruptions)
                rows.append(
                    row
                    | corruption
                    | {
                        "date_bucket": f"{row['timestamp'] + timedelta(days=day_offset):%Y-%m-%d}"
                    }
                )
    rows += [rows[0] | {"date_bucket": bucket} for bucket in ("", "not/a=day*")]
    return _deduplicate(rows, "date_bucket", "timestamp", "transaction_id")


def _random_payload(rng: random.Random, row: dict) -> str:
    event_time = row["timestamp"]
    naive = event_time.replace(tzinfo=None).isoformat()
    timestamp_str = rng.choice(
        [
            naive,
            naive,
            f"{naive}Z",
            event_time.astimezone(timezone(timedelta(hours=-5.5))).isoformat(),
        ]
    )
    edge_cases = [
        {"amount": value}
        for value in (
            1.005,
            -2.675,
            1000.004,
            12,
            2e10,
            5e11,
            2e13,
            "12.5",
            {"cents": 1},
        )
    ]
    edge_cases += [
        {"card_present": "true"},
        {"till": {"amount": 5000, "location": "FOREIGN"}},
        {"Amount": 5000},
    ]
    fields = list(
        (
            row | {"timestamp": timestamp_str} | rng.choice(edge_cases + [{}] * 30)
        ).items()
    )
    rng.shuffle(fields)
    return json.dumps(dict(fields), default=float, ensure_ascii=rng.random() < 0.5)


def _generate_messages(rng: random.Random, history: list[dict]) -> list[dict]:
    """Generate raw transaction messages in arrival order."""
    payments = [
        _random_payment(rng, f"m{rng.randrange(600)}", [67, 68, 69]) for _ in range(260)
    ]
    payments += [_random_payment(rng, "flood", [67, 68, 69]) for _ in range(20)]
    amendments = [{}, {"amount": Decimal("7000.00")}, {"merchant": "Moved"}]
    payments += [row | rng.choice(amendments) for row in rng.sample(history, 50)]
    payments += rng.sample(payments, 40)
    delays = [0] * 6 + [
        1,
        900,
        7200,
        86400,
        86400.000001,
        40 * 86400,
        -3600,
        -30 * 86400,
    ]
    arrivals = [
        (
            row["timestamp"] + timedelta(seconds=rng.choice(delays)),
            _random_payload(rng, row),
        )
        for row in payments
    ]
    arrivals += [
        (_random_timestamp(rng, [67, 69]), payload) for payload in INVALID_PAYLOADS
    ]
    messages = sorted(
        ((received_at, rng.randrange(3), payload) for received_at, payload in arrivals),
        key=lambda message: message[:2],
    )
    return [
        {
            "received_at": received_at,
            "topic_partition": partition,
            "topic_offset": offset,
            "message_value": payload,
        }
        for offset, (received_at, partition, payload) in enumerate(messages)
    ]


def _random_profile(rng: random.Random, user: str) -> dict:
    return {
        "user_id": user,
        "name": rng.choice([f"Holder {rng.randrange(99)}", None]),
        "spending_pattern": rng.choice(["low", "high", "High", None]),
        "usual_merchants": rng.choice(
            [None, [], ["Mart", None, "Mart"], rng.sample(MERCHANTS, 4)]
        ),
        "usual_locations": rng.choice(
            [None, [], [None, "Town"], rng.sample(LOCATIONS, 2)]
        ),
        "card_type": rng.choice(["green", None]),
        "risk_score": rng.choice([rng.random(), rng.random(), None]),
        "created_at": at(days=-100),
        "last_updated": rng.choice(
            [at(days=1), at(days=1), at(days=30), _random_timestamp(rng), None]
        ),
    }


def _random_alert(rng: random.Random, row: dict, alert_id: str) -> dict:
    alert_fields = {
        "alert_id": alert_id,
        "score": rng.choice([0.55, 0.6, 0.7, 0.7, 0.85, 0.95, 1.0, None]),
        "reason": rng.choice(["old reason", None]),
        "status": rng.choice(["NEW", "CLOSED", None]),
    }
    return (
        row
        | alert_fields
        | rng.choice([{}] * 8 + [{"user_id": None}, {"timestamp": None}])
    )


def _random_decision(rng: random.Random, decision_id: int, row: dict) -> dict:
    return {
        "decision_id": decision_id,
        "transaction_id": row["transaction_id"],
        "decided_at": row["timestamp"]
        + timedelta(seconds=rng.choice([-1e-6, 0, 0, 5400, 604800, 604800.000001])),
        "is_confirmed_fraud": rng.choice([True, False, None]),
        "review_notes": rng.choice([f"note {decision_id}\nsecond line", "", None]),
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = _generate_history(rng)
    flagged = rng.sample(history, 130)
    updates = [
        {"update_id": i} | _random_profile(rng, rng.choice(USERS + ["newcomer"]))
        for i in range(45)
    ]
    decisions = [
        _random_decision(rng, i, rng.choice(flagged + history[:10])) for i in range(190)
    ]
    alerts = [_random_alert(rng, row, row["transaction_id"]) for row in flagged]
    review_queue = [
        row
        | {
            "is_reviewed": is_reviewed,
            "fraud_score": rng.choice([0.51, 0.9, None]),
            "review_notes": f"was {is_reviewed}",
        }
        for row in flagged[:90]
        for is_reviewed in rng.choice([[False], [False], [True], [False, True]])
    ]
    return {
        "transactions_by_user": history,
        "transactions_by_time": _generate_history_by_time(rng, history),
        "raw_transactions": _generate_messages(rng, history),
        "user_profiles": [
            _random_profile(rng, user) for user in sorted(set(USERS) - {"stranger"})
        ],
        "user_profile_updates": updates + updates[:5],
        "fraud_alerts": _deduplicate(
            [*alerts, _random_alert(rng, flagged[0], "second alert")], "alert_id"
        ),
        "flagged_transactions": _deduplicate(
            review_queue, "is_reviewed", "timestamp", "transaction_id"
        ),
        "review_decisions": decisions + decisions[:10],
    }
