"""What is bought together, and what members may like next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import small, stored
from fleetlake.sources.tables import Tables


def pair_counts(baskets: DataFrame, group: str, item: str) -> DataFrame:
    """In how many groups two items (columns a and b, a <= b) lie together; with itself, an item counts its groups.

    A pair of nulls counts all groups.  The distinct items of a group are paired inside its
    row, and pairs are counted on each executor before they move.
    """
    items = baskets.groupBy(group).agg(F.sort_array(F.collect_set(item)).alias("items"))
    pairs = F.flatten(F.transform("items", lambda a, i: F.transform(
        F.slice("items", i + 1, F.size("items")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    every = F.array(F.struct(F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b")))
    return items.select(F.inline(F.concat(pairs, every))).groupBy("a", "b").agg(F.count("*").alias("together"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: pairs of menu items found in the same orders, and how much oftener than by chance (lift)."""
    counts = pair_counts(Tables(spark, data_dir).order_detail, "order_id", "menu_item_id")
    alone = lambda name: counts.where("a = b").select(F.col("a").alias(f"_{name}"), F.col("together").alias(f"orders_{name}"))
    orders = counts.where("a is null").select(F.col("together").alias("n"))
    lift = F.col("together") * F.col("n").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (counts.where("a < b").join(alone("a"), F.col("a") == F.col("_a")).join(alone("b"), F.col("b") == F.col("_b"))
            .join(F.broadcast(orders))
            .select(F.col("a").alias("menu_item_id_a"), F.col("b").alias("menu_item_id_b"),
                    F.col("together").alias("pair_orders"), "orders_a", "orders_b", lift.alias("lift")))


def recommend(bought: DataFrame, k: int = 5, neighbours: int = 20) -> DataFrame:
    """The ``k`` items that suit each member best among those not bought yet: customer_id, menu_item_id, score and rank.

    ``bought`` holds customer_id and menu_item_id, repeats allowed.  Two items are alike if the
    same members buy both, next to how many buy either (cosine).  An item speaks for its
    ``neighbours`` most similar ones, and their similarities add up.
    """
    bought = bought.where("customer_id is not null").distinct()
    counts = pair_counts(bought, "customer_id", "menu_item_id")
    buyers = lambda name: counts.where("a = b").select(F.col("a").alias(name), F.col("together").alias(f"n_{name}"))
    both = counts.where("a < b").select(F.inline(F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("other"), "together"),
        F.struct(F.col("b").alias("item"), F.col("a").alias("other"), "together"))))
    alike = F.col("together") / F.sqrt(F.col("n_item") * F.col("n_other"))
    nearest = Window.partitionBy("item").orderBy(F.desc("alike"), "other")
    similar = (both.join(buyers("item"), "item").join(buyers("other"), "other").select("item", "other", alike.alias("alike"))
               .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours))
    near = small(stored(similar.groupBy("item").agg(F.collect_list(F.struct("other", "alike")).alias("near")), "similar-items"))
    # An item of the member's own comes along as a row without a score, and so drops out.
    own = F.array(F.struct(F.col("menu_item_id").alias("other"), F.lit(None).cast("double").alias("alike")))
    # Dealt by member first: votes far outnumber the items bought, and are summed where they arise.
    votes = bought.repartition("customer_id").join(near, F.col("menu_item_id") == F.col("item"), "left").select(
        "customer_id", F.inline(F.concat(own, F.coalesce("near", F.array())))).withColumnRenamed("other", "menu_item_id")
    scores = votes.groupBy("customer_id", "menu_item_id").agg(
        F.sum("alike").alias("score"), F.bool_or(F.col("alike").isNull()).alias("known")).where("not known")
    best = Window.partitionBy("customer_id").orderBy(F.desc(F.round("score", 9)), "menu_item_id")
    return scores.select("customer_id", "menu_item_id", "score", F.row_number().over(best).alias("rank")).where(
        F.col("rank") <= k)


def most_bought(bought: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items that most members buy, for members of whom nothing is known."""
    return bought.where("customer_id is not null").groupBy("menu_item_id").agg(
        F.count_distinct("customer_id").alias("members")).orderBy(F.desc("members"), "menu_item_id").limit(k)


def member_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Job: up to ``k`` menu items that each loyalty member has not bought yet, best first.

    Members without orders get the items that most members buy, with no score.
    """
    t = Tables(spark, data_dir)
    orders = t.order_header.where("customer_id is not null").select("order_id", "customer_id").distinct()
    bought = stored(t.order_detail.select("order_id", "menu_item_id").join(orders, "order_id").select(
        "customer_id", "menu_item_id").distinct(), "bought-items")
    members = t.customer_loyalty.select("customer_id").distinct()
    by_rank = Window.orderBy(F.desc("members"), "menu_item_id")  # over the k rows of the list
    popular = most_bought(bought, k).select("menu_item_id", F.lit(None).cast("double").alias("score"),
                                            F.row_number().over(by_rank).alias("rank"))
    new = members.join(bought, "customer_id", "left_anti").join(F.broadcast(popular))
    known = recommend(bought, k).join(members, "customer_id", "left_semi")
    names = t.menu.groupBy("menu_item_id").agg(F.min("menu_item_name").alias("menu_item_name"))
    return known.select("customer_id", "menu_item_id", "score", "rank").unionByName(new).join(
        names, "menu_item_id", "left").select("customer_id", "rank", "menu_item_id", "menu_item_name", "score")


# Reference SQL (DuckDB dialect).
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, menu_item_id FROM order_detail),
c AS (SELECT menu_item_id, COUNT(*) AS n FROM i GROUP BY menu_item_id),
p AS (SELECT x.menu_item_id AS a, y.menu_item_id AS b, COUNT(*) AS n
      FROM i x JOIN i y ON x.order_id = y.order_id AND x.menu_item_id < y.menu_item_id
      GROUP BY x.menu_item_id, y.menu_item_id)
SELECT a AS menu_item_id_a, b AS menu_item_id_b, p.n AS pair_orders, ca.n AS orders_a, cb.n AS orders_b,
       CAST(p.n AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM order_detail) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.menu_item_id = a JOIN c cb ON cb.menu_item_id = b
"""
