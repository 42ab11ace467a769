"""Price-volume decomposition of brand revenue, and market concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when

from rxmart.functions.measures import dollars_to_double, unrounded_percent
from rxmart.functions.periods import BY_QUARTER
from rxmart.operators.aggregation import sum_by
from rxmart.operators.joins import lookup_required
from rxmart.operators.projection import drop_null_rows
from rxmart.silver.totals import Total, packs, sum_sales


def price_volume_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each brand's quarter-over-quarter dollar change into additive effects.

    For packs with positive units in both quarters, ``volume_effect`` is the change in units at the
    previous price, and ``price_effect`` is the residual. ``range_effect`` is the change for all
    other packs, such as launches and withdrawals. Prices are computed per pack because units are
    not comparable across packs.
    """
    measures = {"unit": Total("trx_unit"), "dollar": Total("trx_dollar")}
    pack_window = Window.partitionBy("product_id").orderBy("quarter")
    per_pack = sum_sales(sales, ["product_id"], measures, BY_QUARTER).fillna(0)
    lagged = per_pack.withColumns(
        {f"old_{name}": lag(name).over(pack_window) for name in measures}
    )

    dollar_change = col("dollar") - col("old_dollar")
    is_continuing = expr("unit > 0 and old_unit > 0")
    volume_effect = expr(
        "cast(double(old_dollar) * (unit - old_unit) / old_unit as decimal(28, 4))"
    )
    effects = {
        "dollar_change": dollar_change,
        "volume_effect": when(is_continuing, volume_effect).otherwise(0),
        "price_effect": when(is_continuing, dollar_change - volume_effect).otherwise(0),
        "range_effect": when(is_continuing, 0).otherwise(dollar_change),
    }
    pack_effects = lagged.where("old_unit is not null").withColumns(effects)
    with_brands = lookup_required(
        pack_effects, packs(products, "brand_name"), "product_id", "brand_name"
    )
    return dollars_to_double(sum_by(with_brands, ["brand_name", "quarter"], effects))


def market_concentration(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each market's top manufacturer and Herfindahl-Hirschman index by quarterly units.

    ``hhi`` sums the squared percentage shares, so a monopoly scores 10,000. Only known
    manufacturers with positive units are included. Ties for the lead are broken by name.
    """
    group_keys = ["market_code", "prod_mnf"]
    per_pack = sum_sales(sales, ["product_id"], {"unit": Total()}, BY_QUARTER)
    with_manufacturers = per_pack.join(
        drop_null_rows(packs(products, *group_keys), group_keys), "product_id"
    )
    per_manufacturer = sum_by(
        with_manufacturers, [*group_keys, "quarter"], ["unit"]
    ).where("unit > 0")
    return per_manufacturer.groupBy("market_code", "quarter").agg(
        count("*").alias("manufacturer_count"),
        F.sum("unit").alias("trx_unit"),
        expr("min(struct(-unit, prod_mnf)).prod_mnf").alias("leader"),
        unrounded_percent(F.max("unit"), F.sum("unit")).alias("leader_share_pct"),
        expr(
            "10000 * double(sum(cast(unit as decimal(19)) * unit)) / pow(sum(unit), 2) AS hhi"
        ),
    )
