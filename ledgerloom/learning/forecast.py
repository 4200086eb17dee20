"""Forecast each category's monthly spending from its level, trend and yearly seasonality.

Spark aggregates the ledger into one short time series per category, and a pandas UDF fits each series.
"""

from datetime import date

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    lit,
    pandas_udf,
    posexplode,
    size,
)

from ledgerloom.analytics.spending import compute_monthly_category_totals
from ledgerloom.functions.dates import month_index
from ledgerloom.learning import seasonal
from ledgerloom.schemas import TOTAL

cloudpickle.register_pickle_by_value(seasonal)


def forecast_spending(
    expense: DataFrame, cutoff: date, horizon: int = 3, min_months: int = 12
) -> DataFrame:
    """Forecast ``horizon`` months from ``cutoff``, the first day of a month, training only on earlier rows.

    A category needs data in at least ``min_months`` earlier months. Each forecast includes the actual
    spending and a ``baseline``, the mean of the twelve months before the cutoff.
    """
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}")

    @pandas_udf("array<double>")
    def forecast_udf(months: pd.Series, amounts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                seasonal.forecast_series(*history, horizon)
                for history in zip(months, amounts)
            ]
        )

    category_series = (
        compute_monthly_category_totals(
            expense.where(col("txn_date") < add_months(lit(cutoff), horizon))
        )
        .withColumn("month", month_index("month_start") - month_index(lit(cutoff)))
        .groupBy("category")
        .agg(
            expr(
                "sort_array(collect_list(struct(month, amount)) FILTER (WHERE month < 0)) AS past"
            ),
            expr(
                "map_from_entries(collect_list(struct(month, amount)) FILTER (WHERE month >= 0)) AS actual"
            ),
            expr(
                "double(sum(if(month BETWEEN -12 AND -1, amount, 0))) / 12 AS baseline"
            ),
        )
        .where(size("past") >= min_months)
    )
    forecasts = forecast_udf("past.month", col("past.amount").cast("array<double>"))
    return category_series.select(
        "*", posexplode(forecasts).alias("month", "forecast")
    ).select(
        "category",
        add_months(lit(cutoff), "month").alias("month_start"),
        expr("coalesce(try_element_at(actual, month), 0)")
        .cast(TOTAL)
        .alias("actual_amount"),
        "baseline",
        "forecast",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the number of ``forecasts`` and the total absolute errors of the forecast and baseline."""
    errors = (
        f"sum(abs({column} - actual_amount)) AS {column}_error"
        for column in ("forecast", "baseline")
    )
    return forecasts.selectExpr("count(*) AS forecasts", *errors)
