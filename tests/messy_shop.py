"""Generate a few hundred rows of synthetic shop data with a wide range of data quality issues.

Values are sampled from short lists, so ties, duplicates and nulls are common. Customer 7 and one
order ID are hot keys. Some timestamps fall in New York's daylight saving time gap.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import version

RUNS = ["2024-03-01-02-00", "2024-03-16-02-00", "2024-04-01-02-00", "2024-04-16-02-00"]
PRIOR_RUNS = [
    "2024-01-01-02-00",
    "2024-01-16-02-00",
    "2024-02-01-02-00",
    "2024-02-16-02-00",
]
HOT_CUSTOMER = 7
CUSTOMERS = [*range(10, 30), 5_000_000_001]

STATES = ["NY", "NY", "CA", "TX", "ny", " CA ", "", "É", None]
FIRST_NAMES = ["Ann", "ann ", "Bob", "Zoë", "Zoë", "Cy", "Di", "Ed", "Flo", "", None]
LAST_NAMES = ["Lee", " LEE", "Kim", "李", "Ng", "Oz", "Poe", "Ray", None]
ITEM_NAMES = ["lamp", "Lamp ", "rug", "tent", 'a "b"\n', "😀", "￮", " ", None]
TIMES = [
    start + offset
    for start in (
        datetime(2024, 1, 1),
        datetime(2024, 2, 29, 23, 30),
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 17, 2),
        datetime(2024, 5, 2, 9),
    )
    for offset in (
        timedelta(0),
        timedelta(milliseconds=250),
        timedelta(minutes=30),
        timedelta(minutes=60, microseconds=1),
    )
]


def generate_messy_tables(seed: int) -> dict[str, list]:
    generator = _ShopGenerator(random.Random(seed))
    dimension = generator.dimension()
    return {
        "dim_customer_prior": dimension,
        "customer_feed": generator.customer_feed(),
        "order_feed": generator.order_feed(),
        "fct_orders_prior": generator.facts(
            [row["customer_surrogate_id"] for row in dimension]
        ),
        "order_bucket": generator.lines(),
        "quality_rules": [(rule_id, *rule) for rule_id, rule in enumerate(_RULES)],
        "customer": [(1, "Customer#1", 0), (2, None, 1), (3, "x", 9), (4, "y", None)],
        "orders": [
            (n, generator.pick([1, 1, 2, 3, 4, 5, None]), generator.time())
            for n in range(60)
        ],
        "nation": [(0, "PERU"), (1, "KENYA")],
    }


_RULES = [
    ("customer_feed", "not_null", "state_id"),
    ("customer_feed", "not_null", "run_tag"),
    ("order_feed", "unique", "delivered_on"),
    ("order_feed", "unique", "delivered_on"),
    ("dim_customer_prior", "unique", "customer_surrogate_id"),
    ("order_feed", "unique", "ORDER_ID"),
    ("order_feed", "max_length", "order_id"),
    ("order_bucket", "not_null", "line_no"),
    (None, "not_null", "id"),
    ("fct_orders_prior", None, None),
]


class _ShopGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def customer_id(self, *extra_ids):
        return (
            HOT_CUSTOMER
            if self.chance.random() < 0.35
            else self.pick([*CUSTOMERS, *extra_ids])
        )

    def time(self):
        return self.pick([*TIMES, None, None])

    def person(self) -> dict:
        names = {
            "first_name": self.pick(FIRST_NAMES),
            "last_name": self.pick(LAST_NAMES),
        }
        return names | {"datetime_created": self.time()}

    def order(self) -> dict:
        return {
            "order_id": self.pick(
                ["hot", None, *(f"o{self.chance.randrange(70)}",) * 3]
            ),
            "customer_id": self.customer_id(None, 40, 41, 98, 99),
            "item_id": self.pick([*"abcdefgh", None]),
            "item_name": self.pick(ITEM_NAMES),
            "delivered_on": self.pick([self.time(), self.time(), datetime(1970, 1, 1)]),
            "datetime_order_placed": self.time(),
        }

    def dimension(self) -> list[dict]:
        """Generate SCD2 histories with gaps, overlaps, empty intervals, and zero or multiple current versions."""
        rows = []
        for customer_id in [HOT_CUSTOMER, *CUSTOMERS[3:]]:
            num_versions = (
                15 if customer_id == HOT_CUSTOMER else self.chance.randint(1, 4)
            )
            start_times = sorted(self.chance.sample(TIMES[:17], num_versions))
            attributes = self.person() | {"state": self.pick(STATES)}
            for valid_from, next_valid_from in zip(
                start_times, [*start_times[1:], None]
            ):
                if self.chance.random() < 0.4:
                    attributes = self.person() | {"state": self.pick(STATES)}
                valid_to = self.pick([next_valid_from] * 6 + [None, self.pick(TIMES)])
                run_tag = self.pick(PRIOR_RUNS)
                rows.append(
                    version(
                        customer_id, valid_from, valid_to, run_tag=run_tag, **attributes
                    )
                )
        return rows

    def customer_feed(self) -> list[dict]:
        """Generate the customer feed. Only the second run has null IDs, and the third has no rows."""
        rows = [
            self.person()
            | {"id": self.customer_id(40, 41), "state_id": self.pick(STATES)}
            | {
                "datetime_updated": self.time(),
                "run_tag": self.pick([*RUNS[:2], RUNS[3]]),
            }
            for _ in range(110)
        ]
        null_key_rows = [row | {"id": None, "run_tag": RUNS[1]} for row in rows[:4]]
        valid_row = {
            "id": 50,
            "state_id": "WA",
            "datetime_updated": TIMES[0],
            "run_tag": RUNS[0],
        }
        return [*rows, *rows[:15], *null_key_rows, *null_key_rows, valid_row]

    def order_feed(self) -> list[dict]:
        """Generate the order feed. The first run has no rows, and the last passes all quality checks."""
        rows = [self.order() | {"run_tag": self.pick(RUNS[1:3])} for _ in range(220)]
        resent_rows = [row | {"run_tag": RUNS[2]} for row in rows[:30]]
        duplicate_rows = [
            rows[0] | {"customer_id": HOT_CUSTOMER, "datetime_order_placed": TIMES[9]}
        ] * 50
        valid_rows = [
            self.order()
            | {"order_id": f"o{number}", "customer_id": 50, "run_tag": RUNS[3]}
            for number in range(10)
        ]
        return [*rows, *resent_rows, *duplicate_rows, *valid_rows]

    def facts(self, keys: list[str]) -> list[dict]:
        rows = [
            self.order()
            | {
                "customer_surrogate_id": self.pick(
                    [None, "gone", keys[0], *[self.pick(keys)] * 3]
                )
            }
            | {"etl_inserted": TIMES[0], "run_tag": self.pick([*PRIOR_RUNS, RUNS[1]])}
            for _ in range(120)
        ]
        return [*rows, *rows[:10]]

    def lines(self) -> list[tuple]:
        rows = []
        for line_no in range(1, 80):
            fields = self.order() | self.pick(
                [
                    {},
                    {},
                    {"promo": {"code": [1]}},
                    {"customer_id": "7"},
                    {"delivered_on": "soon"},
                ]
            )
            text = json.dumps(fields, default=str, ensure_ascii=line_no % 2 == 0)
            text = self.pick(
                [text] * 8 + [text[:30], text + text, "", "  ", "[]", "null", "{}"]
            )
            rows.append(
                (f"{RUNS[line_no % 2]}/till.jsonl", line_no, text, RUNS[line_no % 2])
            )
        return rows
