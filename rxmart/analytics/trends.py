"""Brand and pack sales trends over the year.

Sales are pre-aggregated by pack, so a window partition holds at most one market's brands.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, rank, when

from rxmart.functions.measures import dollars_to_double, unrounded_percent
from rxmart.functions.periods import BY_MONTH, BY_QUARTER
from rxmart.operators.aggregation import sum_by
from rxmart.operators.projection import drop_null_rows
from rxmart.silver.totals import packs, sum_sales, yearly

_BRAND_KEYS = ("market_code", "brand_name")


def _aggregate_by_brand(
    per_pack: DataFrame,
    products: DataFrame,
    measures: Iterable[str],
    periods: Sequence[str] = (),
) -> DataFrame:
    """Roll up packs that have a market and a brand to brand level, filling null totals with zero."""
    with_brand = per_pack.join(
        drop_null_rows(packs(products, *_BRAND_KEYS), _BRAND_KEYS), "product_id"
    )
    return sum_by(with_brand, [*_BRAND_KEYS, *periods], measures).fillna(0)


def brand_share_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's quarterly units, market share, market rank and growth.

    Growth is null unless the previous quarter's units are positive.
    """
    per_pack = sum_sales(sales, ["product_id"], yearly("trx_unit"), BY_QUARTER)
    units = col("trx_unit")
    market_window = Window.partitionBy("market_code", "quarter")
    prev_units = lag(units).over(Window.partitionBy(*_BRAND_KEYS).orderBy("quarter"))
    # Repartition by market so that both windows share one shuffle.
    brands = _aggregate_by_brand(
        per_pack, products, ["trx_unit"], ["quarter"]
    ).repartition("market_code")
    return brands.withColumns(
        {
            "share_pct": unrounded_percent(units, F.sum(units).over(market_window)),
            "rank_in_market": rank().over(market_window.orderBy(units.desc())),
            "growth_pct": when(
                prev_units > 0, unrounded_percent(units - prev_units, prev_units)
            ),
        }
    )


def product_monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute each pack's monthly TRx, three-month rolling units and year-to-date totals."""
    monthly = sum_sales(
        sales, ["product_id"], yearly("trx_unit", "trx_dollar"), BY_MONTH
    )
    product_window = Window.partitionBy("product_id").orderBy("month_num")
    running_totals = {
        "rolling_unit": F.sum("trx_unit").over(product_window.rangeBetween(-2, 0)),
        "ytd_unit": F.sum("trx_unit").over(product_window),
        "ytd_dollar": F.sum("trx_dollar").over(product_window),
    }
    return dollars_to_double(monthly.withColumns(running_totals))


def new_refill_mix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's market share of new (NRx) and total (TRx) prescriptions.

    Refills lag new prescriptions, so a brand whose NRx share exceeds its TRx share is gaining share.
    """
    totals = yearly("nrx_unit", "rrx_unit", "trx_unit")
    market_window = Window.partitionBy("market_code")
    return _aggregate_by_brand(
        sum_sales(sales, ["product_id"], totals), products, totals
    ).withColumns(
        {
            "new_pct": unrounded_percent("nrx_unit", "trx_unit"),
            "nrx_share_pct": unrounded_percent(
                "nrx_unit", F.sum("nrx_unit").over(market_window)
            ),
            "trx_share_pct": unrounded_percent(
                "trx_unit", F.sum("trx_unit").over(market_window)
            ),
        }
    )
