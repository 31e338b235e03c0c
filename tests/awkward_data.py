"""Small test tables with many edge cases. All names, addresses and corrupt values are synthetic.

The data satisfies only the invariants that jobs may rely on: required columns are non-null, stored
ids are unique, and feed rows with the same id are exact duplicates. Every other constraint is
violated somewhere, one hot key accounts for a third of each child table, and dates and amounts
cluster on ties and boundary values.
"""

import math
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from stayline import schema

BOUNDARY_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2019-12-31 2020-01-30 2020-02-29 2021-07-31 2022-12-31 2023-01-31 2023-02-28 2023-03-31 "
        "2023-04-30 2023-06-29 2023-06-30 2023-07-31 2023-11-28 2023-11-29 2024-01-30 2024-02-29 "
        "2024-03-29 2024-03-30 2024-03-31 2024-04-01 2024-05-31 2024-06-01 2024-06-30 2024-07-01 "
        "2024-09-30 2024-10-01"
    ).split()
]
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        "tab\there",
        "#hash",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\nend\r",
        "\n",
        "null",
        "NULL",
        "\\N",
        "Ünï 霧 🌿",
        "\ufeffmark",
    ),
]
AGE_TEXTS = [
    *("17", "18", "100", "101", "042", "0" * 30 + "42"),
    *(" 51", "51\n", "+30", "3e1", "４２", ""),
]
DATE_TEXTS = [
    "2024-02-29",
    "2023-02-29",
    "2024-6-3",
    "2024-06",
    "0000-01-01",
    "2024-06-01\n",
    "",
]
REASONS = [
    *("Too dear", "too  DEAR ", " Too dear", "Too\tdear"),
    *("DÉMÉNAGÉ", "déménagé", "Unknown", " "),
]
CHARGES = ["0.00", "0.01", "10.00", "-10.00", "19.99", "20.00", "33.33"]
FEED_AMOUNTS = [
    "10.005",
    "-10.005",
    "0.0049",
    "99999999.9949",
    "99999999.995",
    "-99999999.995",
]
VOLUMES = [
    1.005,
    2.675,
    -0.125,
    1e-9,
    99999999.994,
    99999999.995,
    1e300,
    math.nan,
    math.inf,
]
MINUTES = [
    0.5,
    1.5,
    2.5,
    -2.5,
    2147483647.4,
    2147483647.5,
    -2147483648.5,
    math.nan,
    -math.inf,
]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.service_ids = self.ids(9)
        self.customer_ids = self.ids(150)
        self.subscription_ids = self.ids(260)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "services": [self.service(n) for n in self.service_ids],
            "customers": [self.customer(n) for n in self.customer_ids],
            "subscriptions": [self.subscription(n) for n in self.subscription_ids],
            "usage_metrics": [self.reading(n) for n in self.ids(1_500)],
            "payments": [self.payment(n) for n in self.ids(1_500)],
            "customer_intake": self.feed("intake_id", 200, self.form),
            "subscription_intake": self.feed("intake_id", 200, self.new_contract),
            "usage_intake": self.feed("intake_id", 300, self.new_reading),
            "payment_intake": self.feed("intake_id", 400, self.attempt),
            "subscription_changes": self.feed("change_id", 400, self.change),
            "retention_offers": self.feed("offer_id", 250, self.offer),
        }

    def ids(self, count: int) -> list[int]:
        """Return unique, unordered ids with gaps, some negative or beyond double precision."""
        base_ids = self.random.sample(range(-5, 3 * count), count)
        return [n + 2**60 if self.random.random() < 0.1 else n for n in base_ids]

    def value(
        self, typical_values: Sequence, odd: Sequence = (), nulls: float = 0.08
    ) -> object:
        draw = self.random.random()
        if draw < nulls:
            return None
        return self.random.choice(odd if odd and draw > 0.9 else typical_values)

    def key(self, parent_ids: Sequence[int]) -> object:
        return (
            parent_ids[0]
            if self.random.random() < 0.33
            else self.value(parent_ids, [-99, 2**62])
        )

    def label(self, labels: Sequence[str]) -> object:
        return self.value(labels, [*labels, labels[0].lower(), f"{labels[0]} ", ""])

    def text(self, max_length: int, nulls: float = 0.08) -> object:
        return self.value(
            EDGE_CASE_TEXTS,
            ["🌿" * max_length, "é" * max_length, "x" * (max_length + 1)],
            nulls,
        )

    def day(self, nulls: float = 0.0) -> object:
        random_date = date(2024, 7, 20) - timedelta(self.random.randrange(500))
        return self.value(
            [random_date, random_date, self.random.choice(BOUNDARY_DAYS)], nulls=nulls
        )

    def moment(self, nulls: float = 0.0) -> object:
        timestamp = datetime(2024, 5, 1) + timedelta(
            hours=12 * self.random.randrange(125)
        )
        return self.value(
            [timestamp], [timestamp + timedelta(microseconds=n) for n in (-1, 1)], nulls
        )

    def money(
        self, nulls: float = 0.0, odd: Sequence[str] = ("99999999.99", "5.55")
    ) -> object:
        return self.value([*map(Decimal, CHARGES)], [*map(Decimal, odd)], nulls)

    def email(self) -> object:
        address = f"user{self.random.randrange(250)}@example.com"
        edge_cases = [
            address.upper(),
            f" {address} ",
            "",
            " ",
            "É@example.com",
            "é@example.com",
            "e" * 101,
        ]
        return self.value([address] * 4 + ["shared@example.com"], edge_cases)

    def person(self) -> dict:
        phone_suffix = self.random.randrange(1, 120)
        phones = [f"(000)000-{phone_suffix:04}", f"000.000.{phone_suffix:04}"]
        return {
            "email": self.email(),
            "phone": self.value(phones, ["", "n/a", "000", "٤٢", "1" * 21]),
            "gender": self.label(schema.GENDERS),
            "city": self.text(50),
            "state": self.value(["QA"] * 8 + ["qa", ""], ["s" * 50, "s" * 51]),
            "customer_segment": self.label(schema.SEGMENTS),
        }

    def service(self, service_id: int) -> dict:
        return {
            "service_id": service_id,
            "service_name": self.text(100, nulls=0),
            "service_type": self.label(schema.SERVICE_TYPES),
            "monthly_price": self.money(),
            "setup_fee": self.money(nulls=0.2),
            "contract_length_months": self.value([1, 1, 3, 6, 12, 0, -1, 2**31 - 1]),
        }

    def customer(self, customer_id: int) -> dict:
        return self.person() | {
            "customer_id": customer_id,
            "customer_name": self.text(100, nulls=0),
            "age": self.value(range(18, 101), [17, 18, 100, 101, -3]),
            "country": self.text(50),
            "signup_date": self.day(),
            "created_at": self.moment(nulls=0.1),
        }

    def terms(self) -> dict:
        return {
            "service_id": self.key(self.service_ids),
            "monthly_charges": self.money(),
            "is_active": self.value([True, False]),
            "churn_date": self.day(nulls=0.65),
            "churn_reason": self.value(
                REASONS, [*EDGE_CASE_TEXTS[:4], "é" * 200, "x" * 201], nulls=0.4
            ),
        }

    def contract(self) -> dict:
        contract = self.terms() | {
            "customer_id": self.key(self.customer_ids),
            "start_date": self.day(),
            "end_date": self.day(nulls=0.85),
            "payment_method": self.label(schema.PAYMENT_METHODS),
            "paperless_billing": self.value([True, False], nulls=0.3),
        }
        if contract["customer_id"] == self.customer_ids[0]:
            short_duration = timedelta(self.random.randrange(-1, 6))
            contract["churn_date"] = contract["start_date"] + short_duration
        return contract

    def subscription(self, subscription_id: int) -> dict:
        return self.contract() | {
            "subscription_id": subscription_id,
            "total_charges": self.money(0.3),
        }

    def reading(self, metric_id: int) -> dict:
        return {
            "metric_id": metric_id,
            "customer_id": self.key(self.customer_ids[:120]),
            "record_date": self.day(),
            "data_usage_gb": self.money(nulls=0.2),
            "call_minutes": self.value(range(-2, 9), [2**31 - 1], nulls=0.2),
            "support_tickets": self.value(range(4), [-1, 7], nulls=0.2),
            "website_visits": self.value(range(50)),
            "app_logins": self.value(range(30)),
            "satisfaction_score": self.value(range(1, 11), [0, 11, -4], nulls=0.2),
        }

    def payment(self, payment_id: int) -> dict:
        return {
            "payment_id": payment_id,
            "customer_id": self.key(self.customer_ids[:1] + self.customer_ids[30:]),
            "payment_date": self.day(),
            "amount": self.money(),
            "payment_status": self.label(
                ("Failed", "Success") * 3 + schema.PAYMENT_STATUSES
            ),
            "late_fee": self.money(nulls=0.3),
        }

    def feed(
        self, id_column: str, count: int, make_row: Callable[[], dict]
    ) -> list[dict]:
        rows = [
            make_row() | {id_column: n, "received_at": self.moment()}
            for n in self.ids(count)
        ]
        rows += self.random.choices(rows, k=count // 5) + [rows[0]] * (count // 3)
        self.random.shuffle(rows)
        return rows

    def form(self) -> dict:
        return self.person() | {
            "customer_name": self.text(100, nulls=0.04),
            "age": self.value(["35"] * 50 + AGE_TEXTS),
            "signup_date": self.value(["2024-06-15"] * 30 + DATE_TEXTS, nulls=0.04),
        }

    def new_contract(self) -> dict:
        charge = self.money(nulls=0.04, odd=FEED_AMOUNTS)
        return self.contract() | {
            "start_date": self.day(nulls=0.04),
            "monthly_charges": charge,
        }

    def new_reading(self) -> dict:
        return self.reading(0) | {
            "record_date": self.moment(nulls=0.04),
            "data_usage_gb": self.value([12.5] * 20 + VOLUMES),
            "call_minutes": self.value([7.7] * 20 + MINUTES),
        }

    def attempt(self) -> dict:
        return self.payment(0) | {
            "payment_date": self.moment(nulls=0.04),
            "amount": self.money(nulls=0.06, odd=FEED_AMOUNTS),
            "late_fee": self.money(nulls=0.3, odd=FEED_AMOUNTS),
        }

    def change(self) -> dict:
        unchanged_values = {"monthly_charges": Decimal("20.00")}
        values = unchanged_values if self.random.random() < 0.4 else self.terms()
        return values | {
            "subscription_id": self.key(self.subscription_ids) or -99,
            "changed_at": self.moment(),
        }

    def offer(self) -> dict:
        midnight = datetime.combine(self.day(), datetime.min.time())
        return {
            "customer_id": self.key(self.customer_ids),
            "offer": self.label(schema.OFFERS),
            "offered_at": self.value(
                [midnight, midnight - timedelta(microseconds=1)], nulls=0
            ),
            "cost": self.value(
                [Decimal(0), Decimal("0.25"), Decimal("1.01")], [Decimal(-1)]
            ),
            "accepted": self.value([True, False]),
        }
