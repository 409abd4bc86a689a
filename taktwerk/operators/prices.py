"""Validate order line prices against the price agreements effective on the order date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.functions.names import not_null_predicate
from taktwerk.functions.times import to_utc_ntz
from taktwerk.operators.lookup import lookup

_PRICE_JOIN_KEYS = ("item_code", "currency_code")
_STATUS_SQL = """
    CASE WHEN agreed_price IS NULL THEN 'no_agreement'
         WHEN unit_price IS NULL THEN 'no_price'
         WHEN unit_price > agreed_price THEN 'above'
         WHEN unit_price < agreed_price THEN 'below'
         ELSE 'equal' END"""


def check_prices(order_lines: DataFrame, agreements: DataFrame) -> DataFrame:
    """Deduplicate order lines and add the UTC ``day``, ``agreed_price``, ``status`` and ``excess``.

    Among the priced agreements for a line's item and currency that are effective on that day
    (bounds inclusive), the one with the latest start date applies. Ties go to the lowest price.
    """
    day = F.to_date(to_utc_ntz(F.col("registered_at")))
    prices = _get_effective_prices(
        order_lines.select(*_PRICE_JOIN_KEYS, day.alias("day")), agreements
    )
    priced_lines = lookup(
        order_lines.distinct().withColumn("day", day),
        prices,
        [*_PRICE_JOIN_KEYS, "day"],
    )
    excess = F.expr("cast(quantity * (unit_price - agreed_price) AS decimal(38, 2))")
    return priced_lines.withColumns({"status": F.expr(_STATUS_SQL), "excess": excess})


def _get_effective_prices(
    lookup_keys_df: DataFrame, agreements: DataFrame
) -> DataFrame:
    """Return the agreed price for each requested item, currency and day that has one.

    Order lines are aggregated to distinct days per item, and agreements to the lowest price per
    period. Both are bounded by the date range, even when a catch-all item code skews the data.
    """
    order_days = (
        lookup_keys_df.dropna()
        .groupBy(*_PRICE_JOIN_KEYS)
        .agg(F.collect_set("day").alias("days"))
    )
    last_day = F.expr("coalesce(agreement_end, DATE '9999-12-31') AS last_day")
    periods = (
        agreements.filter(
            not_null_predicate([*_PRICE_JOIN_KEYS, "unit_price", "agreement_start"])
        )
        .groupBy(*_PRICE_JOIN_KEYS, "agreement_start", last_day)
        .agg(F.min("unit_price").alias("agreed_price"))
    )
    # Among agreements with the same start date, a higher price applies only after lower ones expire.
    lower_price_window = (
        Window.partitionBy(*_PRICE_JOIN_KEYS, "agreement_start")
        .orderBy("agreed_price", "last_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_day = F.greatest(
        "agreement_start", F.date_add(F.max("last_day").over(lower_price_window), 1)
    )
    covered_days = F.filter(
        "days", lambda day: day.between(F.col("first_day"), F.col("last_day"))
    )
    return (
        periods.withColumn("first_day", first_day)
        .join(order_days, list(_PRICE_JOIN_KEYS))
        .withColumn("day", F.explode(covered_days))
        .groupBy(*_PRICE_JOIN_KEYS, "day")
        .agg(F.max_by("agreed_price", "agreement_start").alias("agreed_price"))
    )
