"""Sales summaries from order lines and the product catalogue.

Order lines are deduplicated on their key (order_id, line_no), since exact
copies must count once. Lines are then reduced to one row per product before
meeting the catalogue, so the join sees at most one row per product on each
side and its size never grows with the number of lines. Popular products are
absorbed by the partial aggregation before the shuffle.

Money is summed as DECIMAL, so totals are exact and do not depend on the
order in which partial sums are combined; results are returned as DOUBLE.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions import strip_text
from faretrail.operators.labels import categories

TOP_PRODUCTS = 10
COMPANIONS = 5
CUBE = ("order_date", "channel", "category")
#: Lines that one task of the cube gets, on average; it holds up to eight rows for each.
CUBE_LINES = 100_000

# Exact money type: unit prices carry two decimals.
MONEY = "decimal(18,2)"


def order_lines_once(lines: DataFrame) -> DataFrame:
    """One row per (order_id, line_no); repeated rows with that key are copies of one line."""
    return lines.groupBy("order_id", "line_no").agg(
        F.any_value("order_time").alias("order_time"),
        F.any_value("product_id").alias("product_id"),
        F.any_value("quantity").alias("quantity"),
        F.any_value("unit_price").alias("unit_price"),
    )


def _line_revenue():
    return F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast(MONEY)


def utc_day(c: str):
    """Calendar day (UTC) of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / F.lit(86_400)).cast("int"))


def product_totals(lines: DataFrame) -> DataFrame:
    """Per product id: units and revenue over deduplicated lines, with counted-line counts.

    ``units`` sums quantity over lines with a quantity; ``revenue`` sums
    quantity x unit_price over lines with both.
    """
    line_revenue = _line_revenue()
    return (
        order_lines_once(lines)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.count("quantity").alias("unit_lines"),
            F.sum(line_revenue).alias("revenue"),
            F.count(line_revenue).alias("revenue_lines"),
        )
    )


def _catalogue(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        F.col("product_name").alias("product"),
        strip_text("category").alias("category"),
    )


def _with_catalogue(lines: DataFrame, products: DataFrame) -> DataFrame:
    return product_totals(lines).join(_catalogue(products), "product_id")


def category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per trimmed, case-kept category over lines with a known product, quantity and price."""
    return (
        _with_catalogue(lines, products)
        .where(F.col("category").isNotNull() & (F.col("revenue_lines") > 0))
        .groupBy("category")
        .agg(F.sum("revenue").cast("double").alias("category_revenue"))
    )


def category_revenue_daily(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per trimmed category per UTC order day, for trend reporting beside the totals.

    Lines are first reduced to one row per (product, day), so the catalogue
    join sees at most products x days rows whatever the number of lines; the
    per-category sum is a second, small aggregation.
    """
    line_revenue = _line_revenue()
    per_product_day = (
        order_lines_once(lines)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", utc_day("order_time").alias("order_date"))
        .agg(F.sum(line_revenue).alias("revenue"), F.count(line_revenue).alias("revenue_lines"))
    )
    return (
        per_product_day.join(_catalogue(products), "product_id")
        .where(F.col("category").isNotNull() & (F.col("revenue_lines") > 0))
        .groupBy("category", "order_date")
        .agg(F.sum("revenue").cast("double").alias("category_revenue"))
    )


def quantity_per_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per trimmed, case-kept category over lines with a known product and a quantity."""
    return (
        _with_catalogue(lines, products)
        .where(F.col("category").isNotNull() & (F.col("unit_lines") > 0))
        .groupBy("category")
        .agg(F.sum("units").cast("long").alias("total_quantity"))
    )


def product_quantities(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product name; products sharing a name are one row."""
    return (
        _with_catalogue(lines, products)
        .where(F.col("unit_lines") > 0)
        .groupBy("product")
        .agg(F.sum("units").cast("long").alias("total_quantity"))
    )


def product_revenues(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name over lines with a known product, quantity and price."""
    return (
        _with_catalogue(lines, products)
        .where(F.col("revenue_lines") > 0)
        .groupBy("product")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )


def top_products(lines: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` product names with the most units; ties to the smaller name."""
    return product_quantities(lines, products).orderBy(F.col("total_quantity").desc(), "product").limit(k)


def top_products_by_revenue(lines: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` product names with the most revenue; ties to the smaller name."""
    return product_revenues(lines, products).orderBy(F.col("revenue").desc(), "product").limit(k)


def orphan_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines whose product id is null or absent from the catalogue.

    A left anti join keeps lines without a match, null ids included. Only those
    few lines are then shuffled to drop repeats.
    """
    orphans = lines.join(products.select("product_id"), "product_id", "left_anti")
    return order_lines_once(orphans).select("order_id", "line_no", "product_id")


def group_sum(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per ``key`` (the classic grouped sum), exact as DECIMAL(38,0)."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("decimal(38,0)")).alias(name))


def category_value_totals(values: DataFrame) -> DataFrame:
    """Keyed measurements summed per trimmed category label; null labels and values skipped.

    Values reach 10^15, so the sum is exact DECIMAL(38,0) and cannot overflow.
    """
    labelled = values.select(strip_text("category").alias("category"), "value").where(
        F.col("category").isNotNull() & F.col("value").isNotNull()
    )
    return group_sum(labelled, "category", "value")


def bought_together(lines: DataFrame, products: DataFrame, k: int = COMPANIONS) -> DataFrame:
    """Per product the ``k`` products that most orders contain together with it, and the share of its orders.

    Each pair is counted once and then listed for both products, so an order
    adds half the pairs; what remains is at most one row per pair of products.
    """
    known = products.select("product_id").distinct()
    baskets = lines.where("quantity > 0").select("order_id", "product_id").distinct().join(known, "product_id")
    other = baskets.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = baskets.join(other, "order_id").where("product_id < companion_id")
    pairs = pairs.groupBy("product_id", "companion_id").agg(F.count("*").alias("orders_together"))
    both = pairs.unionByName(pairs.select(
        F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "orders_together"
    ))
    order = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "companion_id")
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    return (
        both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(orders, "product_id")
        .select("product_id", "rank", "companion_id", "orders_together",
                (F.col("orders_together") / F.col("orders")).alias("share"))
    )


def dated_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line once, with its product, its UTC date and amount, and ``reason`` where it must be rejected."""
    catalogue = products.select("product_id", "product_name", strip_text("category").alias("category"), F.lit(True).alias("known"))
    reason = (
        F.when(F.col("known").isNull(), "unknown_product")
        .when(F.col("quantity").isNull(), "missing_quantity")
        .when(F.col("unit_price").isNull(), "missing_price")
    )
    return lines.distinct().join(catalogue, "product_id", "left").select(
        "order_id", "line_no", utc_day("order_time").alias("order_date"), "order_time", "channel", "product_id",
        "product_name", "category", "quantity", "unit_price", (F.col("quantity") * F.col("unit_price")).alias("amount"),
        reason.alias("reason"),
    )


def sales_cube(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and orders of dated sales for every choice of day, channel and category kept or summed up.

    ``level`` names the dimensions that are kept, which tells a missing category from a subtotal. An order counts once
    in each row. Categories get their most used spelling.

    The lines are counted, so that they can be dealt by order in tasks of bounded size. An order's lines are then merged
    within their task at every level, and only subtotals go further.
    """
    standard = categories(products).select(F.col("label").alias("category"), "standard")
    rows = sales.join(standard, "category", "left").select(
        "order_date", "channel", F.col("standard").alias("category"), "order_id", "quantity", "amount")
    levels = [kept for n in range(len(CUBE) + 1) for kept in combinations(CUBE, n)]
    at_levels = F.inline(F.array(*(
        F.struct(F.lit("+".join(kept) or "total").alias("level"), *(F.when(F.lit(c in kept), F.col(c)).alias(c) for c in CUBE))
        for kept in levels)))
    orders = (
        rows.repartition(sales.count() // CUBE_LINES + 1, "order_id").select("order_id", "quantity", "amount", at_levels)
        .groupBy("order_id", "level", *CUBE).agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"))
    )
    return orders.groupBy("level", *CUBE).agg(
        F.sum("amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count("order_id").alias("orders"),
    )
