"""Add plans to the service catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.numbers import zero_if_null
from stayline.plans.warehouse import Warehouse
from stayline.quality.rules import raise_if_invalid, validate
from stayline.schema import SERVICES
from stayline.sources.inline import create_arrow_dataframe


def add_plans(
    warehouse: Warehouse, plans: Sequence[Mapping[str, object]], label: str = ""
) -> DataFrame:
    """Append plans with the next sequential ids, and return the full catalog.

    Each plan maps column names to values. An omitted column takes its default, whereas an explicit
    `None` stays null. Plan names are not unique, so the call is idempotent only with a `label`.
    """
    writable_fields = SERVICES.fields[1:]
    unknown_columns = {name for plan in plans for name in plan} - {
        field.name for field in writable_fields
    }
    if unknown_columns:
        raise ValueError(f"A plan cannot set {sorted(unknown_columns)}.")
    max_id = warehouse.services.agg(zero_if_null(F.max(SERVICES.key))).first()[0]
    rows = [
        (
            service_id,
            *(plan.get(field.name, field.default) for field in writable_fields),
        )
        for service_id, plan in enumerate(plans, max_id + 1)
    ]
    plans_df = create_arrow_dataframe(warehouse.spark, rows, SERVICES.ddl)
    raise_if_invalid(validate(plans_df, SERVICES, {}), SERVICES)
    catalog = warehouse.adopt(SERVICES)
    catalog.append(plans_df, label)
    return catalog.read()
