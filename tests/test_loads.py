"""Test feed ingestion: inserts, quarantining, idempotency and recovery from interrupted runs.

All names and email addresses are synthetic.
"""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from stayline import schema
from stayline.plans.catalog import add_plans
from stayline.plans.loads import load_feeds, build_load_report
from stayline.plans.queries import customer_csv_transfer
from stayline.plans.rebuild import rebuild_warehouse
from stayline.plans.warehouse import Warehouse
from stayline.quality.rules import RejectedRowsError
from tests.support import records, to_sorted_tuples, write_dataset

AS_OF = date(2024, 6, 30)
NOON = datetime(2024, 6, 15, 12)

STORED_ROWS = {
    "services": records("service_id service_name monthly_price", (4, "Starter", 20)),
    "customers": records(
        "customer_id customer_name email signup_date",
        (10, "Ann", "ann@example.com", AS_OF),
    ),
    "payments": records("payment_id payment_date amount", (70, AS_OF, 1)),
}
SIGNUP_ROWS = records(
    "intake_id customer_name email age signup_date",
    (5, "Bo again", "bo@example.com", "31", "2024-06-02"),
    (3, "Bo", "bo@example.com", "030", "2024-06-01"),
    (3, "Bo", "bo@example.com", "030", "2024-06-01"),
    (2, None, "bo@example.com", "forty", "2024-06-01"),
    (4, "Ann again", "ann@example.com", None, "2024-06-01"),
    (6, "Cy", None, None, "2024-06-03"),
    (7, "Di", None, None, "2024-06-03"),
)


def make_payment_attempts(*ids):
    """Build payment intake rows with amount equal to ID. Non-positive IDs get a null date."""
    rows = ((n, 10, NOON if n > 0 else None, n) for n in ids)
    return records("intake_id customer_id payment_date amount", *rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        f"{tmp_path}/warehouse",
        write_dataset(tmp_path / "stored", **STORED_ROWS),
    )


@pytest.fixture
def deliver(spark, warehouse, tmp_path_factory):
    def load_batch(strict=False, **feeds):
        data_dir = write_dataset(
            tmp_path_factory.mktemp("delivery"), **STORED_ROWS, **feeds
        )
        specs = [schema.SPECS[name] for name in feeds]
        return load_feeds(spark, data_dir, warehouse.folder, AS_OF, specs, strict)

    return load_batch


def test_appends_valid_rows_and_quarantines_invalid_rows_with_reasons(
    warehouse, deliver
):
    loads = deliver(customer_intake=SIGNUP_ROWS)
    assert to_sorted_tuples(build_load_report(loads)) == [
        ("customers", 1, 7, 1, 1, 2, 3, 4)
    ]
    columns = ("customer_id", "customer_name", "age", "country", "created_at")
    assert to_sorted_tuples(warehouse.customers, *columns) == [
        (10, "Ann", None, None, None),
        (11, "Bo", 30, "USA", datetime(2024, 6, 30)),
        (12, "Cy", None, "USA", datetime(2024, 6, 30)),
        (13, "Di", None, "USA", datetime(2024, 6, 30)),
    ]
    quarantined_df = warehouse.quarantine(schema.CUSTOMER_INTAKE).read()
    assert to_sorted_tuples(quarantined_df, "intake_id", "age", "broken_rules") == [
        (2, "forty", ["required:customer_name", "range:age"])
    ]


def test_load_is_idempotent_after_interruption_at_each_commit(
    warehouse, deliver, stopped_before
):
    # The second payment references a customer inserted by this run, so every retry rejects it.
    feeds = {
        "customer_intake": SIGNUP_ROWS,
        "payment_intake": make_payment_attempts(1, 2, -3),
    }
    feeds["payment_intake"][1]["customer_id"] = 11
    commit_patterns = (
        "*/ledger/payment_intake/*/_COMMITTED",
        "*/warehouse/customers/*append*",
        "*/warehouse/payments/*append*",
        "*/payment_intake/*/_PUBLISHED",
    )
    for commit_pattern in commit_patterns:
        with stopped_before(commit_pattern):
            deliver(**feeds)
    for _ in range(2):
        assert to_sorted_tuples(build_load_report(deliver(**feeds))) == [
            ("customers", 1, 7, 1, 1, 2, 3, 4),
            ("payments", 1, 3, 0, 2, 0, 1, 2),
        ]
    assert to_sorted_tuples(warehouse.customers, "customer_id") == [
        (10,),
        (11,),
        (12,),
        (13,),
    ]
    assert to_sorted_tuples(warehouse.payments, "payment_id") == [(70,), (71,)]
    assert to_sorted_tuples(
        warehouse.quarantine(schema.PAYMENT_INTAKE).read(), "intake_id"
    ) == [(-3,), (2,)]


def test_next_load_completes_interrupted_batch(warehouse, deliver, stopped_before):
    with stopped_before("*/warehouse/payments/*append*"):
        deliver(payment_intake=make_payment_attempts(2, 3, -4))
    loads = deliver(payment_intake=make_payment_attempts(3, -4, 5))
    assert to_sorted_tuples(build_load_report(loads)) == [
        ("payments", 3, 3, 2, 0, 0, 1, 4)
    ]
    stored_rows = to_sorted_tuples(warehouse.payments, "payment_id", "amount")
    assert stored_rows == [(70, 1), (71, 2), (72, 3), (73, 5)]
    assert warehouse.quarantine(schema.PAYMENT_INTAKE).read().count() == 1


def test_batch_is_reloaded_only_if_rebuild_dropped_it(spark, warehouse, deliver):
    for spec in schema.STORED_TABLES:
        warehouse.adopt(spec)
    deliver(payment_intake=make_payment_attempts(1, -2))
    for source_dir in (warehouse.folder, warehouse.origin.folder):
        rebuild_warehouse(spark, source_dir, warehouse.folder, AS_OF)
        deliver(payment_intake=make_payment_attempts(1, -2))
        assert to_sorted_tuples(warehouse.payments, "payment_id") == [(70,), (71,)]
    assert warehouse.quarantine(schema.PAYMENT_INTAKE).read().count() == 1


def test_csv_export_includes_and_preserves_loaded_customers(spark, warehouse, deliver):
    deliver(customer_intake=SIGNUP_ROWS)
    imported_df = customer_csv_transfer(
        spark, warehouse.origin.folder, warehouse.folder
    )
    assert imported_df.count() == warehouse.customers.count() == 4


def test_strict_mode_fails_before_any_write(warehouse, deliver):
    with pytest.raises(RejectedRowsError, match=r"range:age \(1\)"):
        deliver(
            strict=True,
            payment_intake=make_payment_attempts(1),
            customer_intake=SIGNUP_ROWS,
        )
    assert not Path(warehouse.folder).exists()
    deliver(strict=True, payment_intake=make_payment_attempts(1))
    assert warehouse.payments.count() == 2


def test_add_plans_defaults_omitted_columns_and_preserves_explicit_nulls(warehouse):
    plan = {"service_name": "Starter", "monthly_price": Decimal("19.50")}
    for _ in range(2):
        catalog_df = add_plans(warehouse, [plan, plan | {"setup_fee": None}], "spring")
    columns = ("service_id", "setup_fee", "contract_length_months")
    assert to_sorted_tuples(catalog_df, *columns) == [
        (4, None, None),
        (5, 0, 12),
        (6, None, 12),
    ]


def test_add_plans_rejects_invalid_plans(warehouse):
    with pytest.raises(RejectedRowsError, match="required:monthly_price"):
        add_plans(warehouse, [{"service_name": "Free"}])
    with pytest.raises(ValueError, match="service_id"):
        add_plans(warehouse, [{"service_id": 1}])


@pytest.mark.parametrize("unknown", [3, 10_000])
def test_does_not_broadcast_ids_that_are_small_only_on_disk(
    spark, tmp_path, configure, row_counts, unknown
):
    configure("spark.sql.autoBroadcastJoinThreshold", "500k")
    ids = range(20_000)
    customers = records(
        "customer_id customer_name signup_date", *((n, "Ann", AS_OF) for n in ids)
    )
    rows = ((n, n + unknown, NOON, 1) for n in ids)
    feed = records("intake_id customer_id payment_date amount", *rows)
    data_dir = write_dataset(
        tmp_path / "data", customers=customers, payment_intake=feed
    )
    loads = load_feeds(
        spark, data_dir, str(tmp_path / "warehouse"), AS_OF, [schema.PAYMENT_INTAKE]
    )
    assert to_sorted_tuples(build_load_report(loads), "rejected", "inserted") == [
        (unknown, len(ids) - unknown)
    ]
    assert (
        max(
            count
            for _, count in row_counts("BroadcastExchange", "number of output rows")
        )
        < 100
    )
