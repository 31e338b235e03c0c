"""Table and feed schemas: columns, types, defaults and constraints.

This module is the single source of truth for reader schemas and for the rules used by checks, loads
and rebuilds, so a new column or enum value is declared only once.
"""

from dataclasses import dataclass
from decimal import Decimal

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(38,2)"
FEED_MONEY = "decimal(14,4)"

# Allowed values for each categorical column.
GENDERS = ("Male", "Female", "Other")
SEGMENTS = ("Premium", "Standard", "Basic")
SERVICE_TYPES = ("Internet", "Phone", "TV", "Bundle")
PAYMENT_METHODS = ("Credit Card", "Bank Transfer", "Electronic Check", "Mailed Check")
PAYMENT_STATUSES = ("Success", "Failed", "Pending", "Refunded")
OFFERS = ("control", "discount", "service_call")

SUCCESS, FAILED, PENDING, REFUNDED = PAYMENT_STATUSES
CONTROL_OFFER = OFFERS[0]
DATA_SERVICE_TYPES = ("Internet", "Bundle")
SCORE_BOUNDS = (1, 10)

# Sentinel for columns that default to the row's load timestamp.
LOAD_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition. Nulls pass every rule except `required`.

    For a foreign key, `parent` names the referenced table.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    labels: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    parent: str | None = None
    default: object = None


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on one or more columns. Keys containing a null are exempt."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class RowCheck:
    """A check constraint: a multi-column SQL condition that must not evaluate to false."""

    name: str
    condition: str


@dataclass(frozen=True)
class TableSpec:
    """A table or feed definition. The first column is the primary key; feeds load into `target`."""

    name: str
    fields: tuple[Field, ...]
    unique: UniqueKey | None = None
    checks: tuple[RowCheck, ...] = ()
    target: "TableSpec | None" = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def governed_by(self) -> "TableSpec":
        """The spec whose constraints apply: the target for a feed, otherwise this spec."""
        return self.target or self

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.governed_by.fields if field.parent]

    @property
    def parents(self) -> "list[TableSpec]":
        return [SPECS[field.parent] for field in self.foreign_keys]


SERVICES = TableSpec(
    "services",
    (
        Field("service_id", "bigint", required=True),
        Field("service_name", "string", required=True, max_length=100),
        Field("service_type", "string", labels=SERVICE_TYPES),
        Field("monthly_price", MONEY, required=True),
        Field("setup_fee", MONEY, default=Decimal(0)),
        Field("contract_length_months", "int", default=12),
    ),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", "bigint", required=True),
        Field("customer_name", "string", required=True, max_length=100),
        Field("email", "string", max_length=100),
        Field("phone", "string", max_length=20),
        Field("age", "int", bounds=(18, 100)),
        Field("gender", "string", labels=GENDERS),
        Field("city", "string", max_length=50),
        Field("state", "string", max_length=50),
        Field("country", "string", max_length=50, default="USA"),
        Field("signup_date", "date", required=True),
        Field("customer_segment", "string", labels=SEGMENTS),
        Field("created_at", "timestamp_ntz", default=LOAD_TIME),
    ),
    unique=UniqueKey("email", ("email",)),
)

SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    (
        Field("subscription_id", "bigint", required=True),
        Field("customer_id", "bigint", parent="customers"),
        Field("service_id", "bigint", parent="services"),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        Field("monthly_charges", MONEY, required=True),
        Field("total_charges", MONEY),
        Field("payment_method", "string", labels=PAYMENT_METHODS),
        Field("paperless_billing", "boolean", default=False),
        Field("is_active", "boolean", default=True),
        Field("churn_date", "date"),
        Field("churn_reason", "string", max_length=200),
    ),
    checks=(RowCheck("valid_dates", "start_date <= end_date"),),
)

USAGE_METRICS = TableSpec(
    "usage_metrics",
    (
        Field("metric_id", "bigint", required=True),
        Field("customer_id", "bigint", parent="customers"),
        Field("record_date", "date", required=True),
        Field("data_usage_gb", "decimal(10,2)"),
        Field("call_minutes", "int"),
        Field("support_tickets", "int", default=0),
        Field("website_visits", "int", default=0),
        Field("app_logins", "int", default=0),
        Field("satisfaction_score", "int", bounds=SCORE_BOUNDS),
    ),
    unique=UniqueKey("customer_date", ("customer_id", "record_date")),
)

PAYMENTS = TableSpec(
    "payments",
    (
        Field("payment_id", "bigint", required=True),
        Field("customer_id", "bigint", parent="customers"),
        Field("payment_date", "date", required=True),
        Field("amount", MONEY, required=True),
        Field("payment_status", "string", labels=PAYMENT_STATUSES),
        Field("late_fee", MONEY, default=Decimal(0)),
    ),
)


def _make_feed_spec(name: str, target: TableSpec, **column_types: str) -> TableSpec:
    columns = {"intake_id": "bigint", "received_at": "timestamp_ntz", **column_types}
    return TableSpec(
        name, tuple(Field(*column) for column in columns.items()), target=target
    )


CUSTOMER_INTAKE = _make_feed_spec(
    "customer_intake",
    CUSTOMERS,
    customer_name="string",
    email="string",
    phone="string",
    age="string",
    gender="string",
    city="string",
    state="string",
    signup_date="string",
    customer_segment="string",
)

SUBSCRIPTION_INTAKE = _make_feed_spec(
    "subscription_intake",
    SUBSCRIPTIONS,
    customer_id="bigint",
    service_id="bigint",
    start_date="date",
    end_date="date",
    monthly_charges=FEED_MONEY,
    payment_method="string",
    paperless_billing="boolean",
    is_active="boolean",
    churn_date="date",
    churn_reason="string",
)

USAGE_INTAKE = _make_feed_spec(
    "usage_intake",
    USAGE_METRICS,
    customer_id="bigint",
    record_date="timestamp_ntz",
    data_usage_gb="double",
    call_minutes="double",
    support_tickets="int",
    website_visits="int",
    satisfaction_score="int",
)

PAYMENT_INTAKE = _make_feed_spec(
    "payment_intake",
    PAYMENTS,
    customer_id="bigint",
    payment_date="timestamp_ntz",
    amount=FEED_MONEY,
    payment_status="string",
    late_fee=FEED_MONEY,
)

SUBSCRIPTION_CHANGES = TableSpec(
    "subscription_changes",
    (
        Field("change_id", "bigint", required=True),
        Field("received_at", "timestamp_ntz", required=True),
        Field("subscription_id", "bigint", required=True, parent="subscriptions"),
        Field("changed_at", "timestamp_ntz", required=True),
        Field("service_id", "bigint", parent="services"),
        Field("monthly_charges", MONEY, required=True),
        Field("is_active", "boolean"),
        Field("churn_date", "date"),
        Field("churn_reason", "string"),
    ),
)

RETENTION_OFFERS = TableSpec(
    "retention_offers",
    (
        Field("offer_id", "bigint", required=True),
        Field("customer_id", "bigint"),
        Field("offer", "string", labels=OFFERS),
        Field("offered_at", "timestamp_ntz", required=True),
        Field("cost", MONEY),
        Field("accepted", "boolean"),
    ),
)

# Stored tables in foreign key dependency order: parent tables first, then child tables.
DEPENDENCY_LEVELS = ((SERVICES, CUSTOMERS), (SUBSCRIPTIONS, USAGE_METRICS, PAYMENTS))
STORED_TABLES = tuple(spec for level in DEPENDENCY_LEVELS for spec in level)
GROWING_TABLES = (CUSTOMERS, SUBSCRIPTIONS, USAGE_METRICS, PAYMENTS)
FEEDS = (CUSTOMER_INTAKE, SUBSCRIPTION_INTAKE, USAGE_INTAKE, PAYMENT_INTAKE)
LOGS = (SUBSCRIPTION_CHANGES, RETENTION_OFFERS)
SPECS = {spec.name: spec for spec in (*STORED_TABLES, *FEEDS, *LOGS)}
