"""Lead time, late delivery and defect predictions made at order placement.

The functions take cleaned orders with their origin. They train on orders delivered before a
cutoff date and score orders placed on or after it. Actual outcomes of the scored orders are
returned alongside the predictions but never used to make them.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.records import alias_columns
from quayside.models.effects import EffectsModel, Factor
from quayside.operators.together import run_concurrently
from quayside.orders.cleaning import is_delivered, known_lead_time
from quayside.sources.scratch import stage

LEAD_TIME_FACTORS = (
    Factor(["region", "freight_mode"], caution=2),
    Factor(["hs_code"], caution=20),
    Factor(["region", "month"], caution=50),
    Factor(["country"], caution=20),
    Factor(["supplier_id"], caution=4),
)
SLIP_FACTORS = (
    Factor(["region", "freight_mode"], caution=50),
    Factor(["region", "month"], caution=100),
    Factor(["supplier_id"], caution=20),
)
LATENESS_FACTORS = (
    Factor(["region", "month"], caution=100),
    Factor(["size_class"], caution=200),
    Factor(["supplier_id"], caution=12),
)
DEFECT_FACTORS = (
    Factor(["product_category"], caution=200),
    Factor(["size_class"], caution=200),
    Factor(["region"], caution=200),
    Factor(["supplier_id"], caution=25),
)


def order_features() -> list[Column | str]:
    """Return ``po_id`` and the features known at order placement, excluding the promised date."""
    size_class = F.floor(F.log2(F.when(F.col("quantity") > 0, F.col("quantity"))))
    attributes = [
        "supplier_id",
        "country",
        "region",
        "product_category",
        "hs_code",
        "freight_mode",
    ]
    return [
        "po_id",
        *attributes,
        *alias_columns(month=F.month("po_date"), size_class=size_class),
    ]


def _train_test_split(
    orders: DataFrame, outcome: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split orders at ``cutoff`` into training and test sets, with features and ``outcome``."""
    is_new = F.col("po_date") >= cutoff
    is_settled = (
        ~is_new & (F.col("actual_delivery_date") < cutoff) & outcome.isNotNull()
    )
    promised_days = F.datediff("promised_delivery_date", "po_date")
    extra_cols = alias_columns(
        promised_days=promised_days, outcome=outcome, is_new=is_new
    )
    df = stage(
        orders.filter(is_new | is_settled).select(*order_features(), *extra_cols)
    )
    return df.filter(~F.col("is_new")), df.filter("is_new")


def forecast_lead_times(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict lead time as promised days plus the expected slip for the route, season and supplier.

    Orders without a valid promised date fall back to the expected lead time of similar orders.
    """
    actual_days = F.when(
        is_delivered() & (known_lead_time() >= 0), F.col("lead_time_days")
    )
    train_df, test_df = _train_test_split(orders, actual_days, cutoff)
    promised_days = F.when(F.col("promised_days") >= 0, F.col("promised_days"))
    fit_tasks = [
        partial(
            EffectsModel.fit, train_df, F.col("outcome") - promised_days, SLIP_FACTORS
        ),
        partial(EffectsModel.fit, train_df, F.col("outcome"), LEAD_TIME_FACTORS),
    ]
    slip_model, lead_time_model = run_concurrently(orders.sparkSession, fit_tasks)
    predicted = F.greatest(
        F.coalesce(promised_days + F.col("slip"), "usual"), F.lit(0.0)
    )
    return lead_time_model.predict(slip_model.predict(test_df, "slip"), "usual").select(
        "po_id",
        *alias_columns(
            actual_lead_time_days=F.col("outcome"), predicted_lead_time_days=predicted
        ),
    )


def predict_lateness_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of late delivery from season, order size and supplier history."""
    is_late = F.col("actual_delivery_date") > F.col("promised_delivery_date")
    train_df, test_df = _train_test_split(
        orders, F.when(is_delivered(), is_late.cast("int")), cutoff
    )
    model = EffectsModel.fit(train_df, F.col("outcome"), LATENESS_FACTORS, chances=True)
    return model.predict(test_df, "late_probability").select(
        "po_id", F.col("outcome").alias("was_late"), "late_probability"
    )


def predict_defect_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of a defect from product, order size, region and supplier history."""
    flag = F.col("defect_flag")
    had_defect = F.when(is_delivered() & flag.isin("Y", "N"), (flag == "Y").cast("int"))
    train_df, test_df = _train_test_split(orders, had_defect, cutoff)
    model = EffectsModel.fit(train_df, F.col("outcome"), DEFECT_FACTORS, chances=True)
    return model.predict(test_df, "defect_probability").select(
        "po_id", F.col("outcome").alias("had_defect"), "defect_probability"
    )
