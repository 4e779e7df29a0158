"""A small synthetic e-commerce dataset that oversamples edge cases rarely seen in real traffic.

Timestamps lie on a coarse grid around the boundaries that jobs depend on, producing ties, exact
ten-minute gaps and midnight events. One hot order, customer and email address each account for a
third of the rows, and any field may be null or out of range.
"""

import random
from pathlib import Path

from tests.support import HOUR, MINUTE, checkout, deliver, millis_to_datetime, payment

NAN, INFINITY = float("nan"), float("inf")

# The epoch, a restart and load boundary, the following midnight in IST, and another load boundary.
_BASE_TIMESTAMPS = [
    20 * MINUTE,
    1_709_649_750_000,
    1_709_663_400_000,
    1_709_908_950_000,
]
_EDGE_CASE_TIMESTAMPS = [
    -1,
    0,
    2**63 - 1,
    -(2**63),
    253_370_764_799_999,
    253_370_764_800_000,
]
_DELAYS = [0, 0, 0, -MINUTE, 2 * MINUTE, 2 * MINUTE + 1, 15 * MINUTE, 80 * HOUR]
_RARE_STATUSES = ["PENDING", "REVERSED", "authorized "]

CATALOGUE = [
    {
        "product_id": f"prd_{n}",
        "product_name": f"Item {n}",
        "category": "Home",
        "list_price": price,
    }
    for n, price in enumerate(
        [500.0, 0.1, 10.05, 127.02, 2499.99, 20000.0, 1.15, 333.33]
    )
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7, size: int = 700) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_skewed_key(prefix: str, cardinality: int) -> str:
        return (
            f"{prefix}hot"
            if rng.random() < 1 / 3
            else f"{prefix}{rng.randrange(cardinality)}"
        )

    def generate_envelope() -> dict:
        order_id = choice(
            [generate_skewed_key("o", size // 4)] * 30 + ["", "Ohot", "ohot "]
        )
        base_ts = (
            choice(_BASE_TIMESTAMPS)
            if "hot" in order_id
            else _BASE_TIMESTAMPS[sum(order_id.encode()) % 4]
        )
        event_ts = (
            base_ts + rng.randint(-10, 10) * 2 * MINUTE + choice([0, 0, 0, 0, 1, -1])
        )
        return {
            "event_id": f"e{rng.randrange(3 * size)}",
            "event_ts": (
                choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.04 else event_ts
            ),
            "order_id": order_id,
            "received_at": millis_to_datetime(event_ts + choice(_DELAYS)),
        }

    def corrupt_and_duplicate(rows: list[dict]) -> list[dict]:
        for row in rows:
            if row["event_ts"] > 2 * _BASE_TIMESTAMPS[-1]:
                row["received_at"] = millis_to_datetime(
                    _BASE_TIMESTAMPS[-1] + 80 * HOUR
                )
            for name, value in row.items():
                if name != "received_at" and rng.random() < 0.025:
                    edge_values = [None, NAN, INFINITY, -INFINITY, 0.0, -0.0, -1.0]
                    row[name] = (
                        choice(edge_values) if isinstance(value, float) else None
                    )
        duplicates = rng.sample(rows, size // 10)
        redelivered = [
            row | {"received_at": choice(rows)["received_at"]}
            for row in duplicates[::2]
        ]
        return rows + duplicates + redelivered

    checkouts = [
        checkout(
            **generate_envelope(),
            customer_id=choice(
                [generate_skewed_key("c", 90)] * 40 + ["", "é", "\U0001f600", "￮"]
            ),
            customer_email=choice(
                [generate_skewed_key("m", 400)] * 8 + [" MHOT ", "  "]
            ),
            customer_tier=choice(
                ["standard", "STANDARD", "Silver", "GOLD", "gold ", "trial"]
            ),
            product_id=f"prd_{rng.randrange(9)}",
            category=choice(["Home", "home", "Décor"]),
            quantity=choice([1, 2, 2, 2, 2, 2, 2, 0, 2**31 - 1]),
            unit_price=choice([500.0] * 8 + [63.51, 2499.998, 10000.0, 0.5025]),
            discount_amount=choice([0.0] * 8 + [0.005, 50.0, 100.0, 1000.0]),
            currency=choice(["inr"] * 9 + ["USD", "INR "]),
            shipping_city=choice(["North", "North", "north", "Süd", ""]),
            sales_channel=choice(["web", "WEB", "app"]),
        )
        for _ in range(size)
    ]
    payments = [
        payment(
            **generate_envelope(),
            payment_id=f"p{rng.randrange(size)}",
            payment_method=choice(["card", "CARD", "wallet"]),
            payment_status=choice(["authorized", "Failed"] * 5 + _RARE_STATUSES),
            amount=choice(
                [1000.0] * 8 + [1001.0, 1001.01, 999.5, 128.02, 1.005, 5000.0, 950.0]
            ),
            currency=choice(["INR"] * 9 + ["usd"]),
            gateway=choice(["Gate", "gate", "Pörte", ""]),
            fraud_score=choice(
                [0.0, 0.5005, 0.799, 0.8, 1.0, 1.001, *(rng.random(),) * 4]
            ),
            failure_reason=choice(
                [None, "", " declined ", "DECLINED: a\nb:c", ":x", "\ttimeout"]
            ),
        )
        for _ in range(size)
    ]
    payments += [row | {"payment_status": "reversed"} for row in payments[::7]]
    label_values = [True, False, False, None]
    labels = [
        {"payment_id": f"p{rng.randrange(size + 50)}", "is_fraud": choice(label_values)}
        for _ in range(size)
    ]
    checkouts = corrupt_and_duplicate(checkouts)
    return deliver(
        output_dir,
        checkout_events=checkouts,
        payment_events=corrupt_and_duplicate(payments),
        cart_requests=checkouts,
        product_catalog=CATALOGUE,
        fraud_labels=labels,
    )
