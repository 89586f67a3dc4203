"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.dedup import current_lines
from memberlens.plans.sql_common import current_lines_cte

BASKET_COLUMNS = ["receipt_id", "product_name"]


def basket_affinity(lines: DataFrame, slice_products: int = 500) -> DataFrame:
    """Pairs of products that share a receipt, with confidence both ways and lift.

    A receipt counts a product once.  Confidence is the share of one product's
    receipts that also hold the other; lift compares the shared receipts with those
    expected if the products were bought independently.

    The pairs of a receipt grow with the square of its products.  Receipts with more
    than ``slice_products`` are cut into slices, which different tasks pair with the
    whole receipt.
    """
    baskets = (current_lines(lines, BASKET_COLUMNS).where("product_name is not null")
               .groupBy("receipt_id").agg(F.sort_array(F.collect_set("product_name")).alias("products")))
    size = F.size("products")
    pieces = F.sequence(F.lit(1), size, F.lit(slice_products))
    large = (baskets.where(size > slice_products).select("receipt_id", "products", F.explode(pieces).alias("first"))
             .repartition("receipt_id", "first"))
    slices = baskets.where((size > 1) & (size <= slice_products)).select("receipt_id", "products", F.lit(1).alias("first")).union(large)
    pairs = (slices.select("products", "first", F.posexplode(F.slice("products", F.col("first"), slice_products)).alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("first") + F.col("at") + 1, size)).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("receipts")))

    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("receipts"))
    total = baskets.agg(F.count("*")).scalar()
    of_a = held.select(F.col("product").alias("product_a"), F.col("receipts").alias("with_a"))
    of_b = held.select(F.col("product").alias("product_b"), F.col("receipts").alias("with_b"))
    both = F.col("receipts")
    return (pairs.where("product_a != product_b").join(of_a, "product_a").join(of_b, "product_b")
            .select("product_a", "product_b", "receipts", (both / F.col("with_a")).alias("confidence_ab"),
                    (both / F.col("with_b")).alias("confidence_ba"),
                    (both.cast("double") * total / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift")))


BASKET_AFFINITY_SQL = f"""WITH {current_lines_cte(BASKET_COLUMNS)},
held AS (SELECT DISTINCT receipt_id, product_name FROM current_lines WHERE product_name IS NOT NULL),
n AS (SELECT product_name, count(*) AS receipts FROM held GROUP BY 1),
pairs AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS receipts
          FROM held a JOIN held b ON a.receipt_id = b.receipt_id AND a.product_name < b.product_name GROUP BY 1, 2)
SELECT product_a, product_b, p.receipts, p.receipts / a.receipts AS confidence_ab, p.receipts / b.receipts AS confidence_ba,
       CAST(p.receipts AS DOUBLE) * (SELECT count(DISTINCT receipt_id) FROM held) / (CAST(a.receipts AS DOUBLE) * b.receipts) AS lift
FROM pairs p JOIN n a ON a.product_name = product_a JOIN n b ON b.product_name = product_b"""
