"""Which pizzas are ordered together, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pizzas_bought_together(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Each pair of pizzas held by one order, with its number of orders and lift.

    Sizes of a pizza count as one.  An order is reduced to its set of pizza
    names, which the menu bounds, and equal sets are counted before any pair
    is formed, so an order or a pizza with very many lines costs little.
    """
    names = menu.select("pizza_id", "pizza_name")
    baskets = (lines.select("order_id", "pizza_id").where("order_id IS NOT NULL")
               .join(names, "pizza_id")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("pizza_name")).alias("pizzas"))
               .groupBy("pizzas").agg(F.count(F.lit(1)).alias("orders")))
    # Every basket also pairs each pizza with itself, which counts that pizza's orders.
    counts = (baskets.select("pizzas", "orders", F.explode("pizzas").alias("pizza_a"))
              .select("pizza_a", F.explode("pizzas").alias("pizza_b"), "orders")
              .where("pizza_a <= pizza_b")
              .groupBy("pizza_a", "pizza_b").agg(F.sum("orders").alias("orders_both")))
    single = counts.where("pizza_a = pizza_b")
    of_a = single.select("pizza_a", F.col("orders_both").alias("orders_a"))
    of_b = single.select("pizza_b", F.col("orders_both").alias("orders_b"))
    all_orders = baskets.agg(F.sum("orders")).scalar()
    lift = (F.col("orders_both").cast("double") * all_orders
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return (counts.where("pizza_a < pizza_b").join(of_a, "pizza_a").join(of_b, "pizza_b")
            .select("pizza_a", "pizza_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")))


PIZZAS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT order_id, m.pizza_name FROM pizza_order_lines l JOIN pizza_menu m USING (pizza_id)
  WHERE order_id IS NOT NULL),
single AS (SELECT pizza_name, count(*) AS n FROM held GROUP BY 1),
pairs AS (
  SELECT a.pizza_name AS pizza_a, b.pizza_name AS pizza_b, count(*) AS orders_both
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.pizza_name < b.pizza_name GROUP BY 1, 2)
SELECT pizza_a, pizza_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.pizza_name = pizza_a JOIN single b ON b.pizza_name = pizza_b
"""
