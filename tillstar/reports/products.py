"""Product revenue rankings and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, rank, zeroifnull

from tillstar.functions.money import TOTAL_TYPE, sum_line_amounts, total
from tillstar.operators.components import connected_components
from tillstar.operators.groups import with_group_aggregates
from tillstar.operators.joins import lookup_join
from tillstar.storage import materialize
from tillstar.warehouse.star import StarSchema


def top_products(star: StarSchema, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by revenue, breaking ties by name in ascending order."""
    return (
        star.by_product.join(star.products, "product_key")
        .groupBy("product_name")
        .agg(total("total_sales").alias("total_revenue"))
        .orderBy(desc("total_revenue"), "product_name")
        .limit(n)
    )


def top_products_by_state_year(star: StarSchema, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by revenue per state and order year, including ties.

    Spark applies the rank limit within each task before the shuffle, so only the top candidates
    are shuffled, even for a large state.
    """
    rank_window = Window.partitionBy("state", "calendar_year").orderBy(
        desc("total_revenue")
    )
    return (
        star.fact.join(star.order_dates, "order_date_key")
        .join(star.locations, "location_key")
        .groupBy("product_key", "state", "calendar_year")
        .agg(sum_line_amounts("sales").alias("sales"))
        .join(star.products, "product_key")
        .groupBy("state", "calendar_year", "product_name")
        .agg(total("sales").alias("total_revenue"))
        .withColumn("revenue_rank", rank().over(rank_window))
        .filter(col("revenue_rank") <= n)
    )


def identity_groups(star: StarSchema) -> DataFrame:
    """Group renamed and relisted products, and add each group's size and total revenue.

    Groups are the connected components of products that share an ID or a name. To avoid generating
    all pairs within an ID or name, each product contributes one edge, from the minimum key for its
    ID to the smallest such key among products with the same name.
    """
    products = star.products.select("product_key", "product_id", "product_name")
    product_nodes = materialize(
        with_group_aggregates(
            products, ["product_id"], ["product_key"], node=(F.min, "product_key")
        )
    )
    edges = with_group_aggregates(
        product_nodes, ["product_name"], ["product_key"], namesake=(F.min, "node")
    ).select("node", "namesake")
    product_groups = (
        lookup_join(
            product_nodes,
            connected_components(edges),
            ["node"],
            ["product_key"],
            how="left",
        )
        .withColumn("group_key", coalesce("root", "node"))
        .join(star.by_product, "product_key", "left")
    )
    return with_group_aggregates(
        product_groups,
        ["group_key"],
        spread_by=["product_key"],
        group_size=(F.sum, lit(1)),
        revenue=(F.sum, "total_sales"),
    ).select(
        "product_key",
        "product_id",
        "product_name",
        "group_key",
        "group_size",
        zeroifnull("revenue").cast(TOTAL_TYPE).alias("group_revenue"),
    )
