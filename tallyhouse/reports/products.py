"""Product reports: revenue rankings, revenue drivers and freight costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import true_fraction, sum_money
from tallyhouse.operators.facts import filter_known_category, filter_delivered
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.reports.dashboard import revenue_usd
from tallyhouse.reports.revenue import revenue_cents
from tallyhouse.scratch import materialize

# Lower bounds of the weight bands, in grams.
WEIGHT_BANDS = (0, 500, 1000, 2000, 5000, 10000)


def product_pareto(facts: DataFrame, core_pct: int = 80) -> DataFrame:
    """Rank all products by delivered revenue and flag those making up the first `core_pct` percent."""
    product_totals = (
        filter_delivered(facts)
        .filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(revenue_cents(), lit(1).alias("products"))
    )
    ranked = with_running_sums(
        product_totals, [], [desc("cents"), "product_id"], ["cents", "products"]
    )
    preceding_cents = (col("running_cents") - col("cents")).cast("decimal(30, 0)")
    total_cents = col("total_cents").cast("decimal(30, 0)")
    return ranked.select(
        "product_id",
        (col("cents") / 100).alias("revenue_usd"),
        col("running_products").alias("revenue_rank"),
        try_divide("running_cents", "total_cents").alias("cumulative_share"),
        (preceding_cents * 100 < total_cents * core_pct).alias("is_core"),
    )


def top_products_per_category(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` products by delivered revenue for each category and year.

    Spark applies the rank limit within each task before the window shuffle.
    """
    group_cols = ["order_year", "category"]
    rank_window = Window.partitionBy(group_cols).orderBy(
        desc("revenue_usd"), "product_id"
    )
    return (
        filter_known_category(filter_delivered(facts))
        .filter(isnotnull("product_id"))
        .withColumnRenamed("category_en", "category")
        .groupBy(*group_cols, "product_id")
        .agg(
            revenue_usd(),
            count("*").alias("units"),
            avg("review_score").alias("avg_review"),
        )
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top_n)
        .select(
            *group_cols,
            "product_rank",
            "product_id",
            "revenue_usd",
            "units",
            "avg_review"
        )
    )


def freight_by_weight(facts: DataFrame) -> DataFrame:
    """Compute freight cost and its share of the total charge per category and weight band."""
    weight = col("product_weight_g")
    freight = col("freight_value")
    band = greatest(
        *(when(weight >= lower_bound, lower_bound) for lower_bound in WEIGHT_BANDS)
    )
    return (
        filter_delivered(facts)
        .filter((weight > 0) & (freight >= 0))
        .groupBy(col("category_en").alias("category"), band.alias("weight_band"))
        .agg(
            count("*").alias("item_count"),
            avg(freight).alias("avg_freight_brl"),
            avg("shipping_pct").alias("avg_shipping_pct"),
            (F.sum(freight) / (F.sum(weight) / 1000)).alias("freight_per_kg"),
            true_fraction(freight == 0).alias("free_share"),
        )
    )


def revenue_change_drivers(facts: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year change in delivered revenue into five drivers.

    Products sold in both years contribute a volume effect (at the prior year's price) and a price
    effect. The others are new or lapsed. These four drivers and the freight change sum to `change_brl`.
    """
    yearly_sales = materialize(
        filter_delivered(facts)
        .filter(isnotnull("product_id"))
        .groupBy(col("category_en").alias("category"), "product_id", "order_year")
        .agg(
            count("*").alias("units"),
            sum_money("price").alias("goods"),
            sum_money("freight_value").alias("freight"),
        )
    )
    min_year, max_year = (
        yearly_sales.select(agg_fn("order_year")).scalar() for agg_fn in (F.min, F.max)
    )

    def sum_for_year(name: str, years_ago: int) -> Column:
        return F.sum(when(col("years_ago") == years_ago, col(name)).otherwise(0))

    units = sum_for_year("units", 0)
    sales = sum_for_year("goods", 0)
    prev_units = sum_for_year("units", 1)
    prev_sales = sum_for_year("goods", 1)
    sold_both_years = (units > 0) & (prev_units > 0)
    prev_price = try_divide(prev_sales, prev_units)
    freight_change = sum_for_year("freight", 0) - sum_for_year("freight", 1)
    drivers = {
        "volume_brl": when(sold_both_years, (units - prev_units) * prev_price),
        "price_brl": when(sold_both_years, sales - units * prev_price),
        "new_brl": when(prev_units == 0, sales),
        "lapsed_brl": when(units == 0, -prev_sales),
        "freight_brl": freight_change,
        "change_brl": sales - prev_sales + freight_change,
    }
    return (
        yearly_sales.withColumn("years_ago", explode(lit([0, 1])))
        .withColumn("order_year", col("order_year") + col("years_ago"))
        .filter((col("order_year") > min_year) & (col("order_year") <= max_year))
        .groupBy("category", "order_year", "product_id")
        .agg(*(amount.alias(name) for name, amount in drivers.items()))
        .groupBy("category", "order_year")
        .agg(*(_zero_if_negligible(F.sum(name)).alias(name) for name in drivers))
    )


def _zero_if_negligible(amount: Column) -> Column:
    """Replace nulls and near-zero floating-point rounding errors with zero."""
    return when(F.abs(amount) > 1e-6, amount).otherwise(0.0)
