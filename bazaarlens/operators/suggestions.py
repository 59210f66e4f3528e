"""Products to suggest to each person, from what people with the same purchases also bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.operators.communities import numbered, people_in_common
from bazaarlens.operators.ranking import top_k_per_group
from bazaarlens.plans.output import checkpoint_root

PERSON = "customer_unique_id"
LONG = 1000
"""Products in a list from which on its sums are shared by all who use it."""


def product_suggestions(purchase_lines: DataFrame, purchases: DataFrame, buyers: DataFrame, catalog: DataFrame, k: int = 10, long: int = LONG) -> DataFrame:
    """Up to ``k`` products per person that they have not bought, best first.

    A product's score is the number of people who bought it and a product of
    the person's, summed over the person's products. Equal scores are ordered
    by product_id; people without candidates have no rows.

    People who bought the same products get the same suggestions, so each
    distinct set of products is scored once. Its scores are a sum of lists:
    one per product with what is bought beside it (see ``companions``). Lists
    of more than ``long`` products are added up once per combination of them,
    not once per set, and each set takes only the best of that sum. So the
    work grows with the purchases, not with the square of a person's products
    or of a product's buyers.
    """
    checkpoint_root(purchases.sparkSession)
    products = numbered(catalog.select("product_id"), "item")
    persons = products_of_people(purchase_lines, purchases, buyers, products).checkpoint()
    sets = persons.groupBy("held").agg(F.count("*").alias("people")).withColumn("set", F.monotonically_increasing_id()).checkpoint()
    best = best_of_sets(sets, k, long).join(products.withColumnRenamed("item", "other"), "other")
    return persons.join(sets.select("held", "set"), "held").select(PERSON, "set").join(best, "set").select(PERSON, "suggestion_rank", "product_id", "score")


def products_of_people(purchase_lines: DataFrame, purchases: DataFrame, buyers: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct products (held, sorted numbers) that each person bought. ``products`` has product_id and item."""
    orders = purchases.select("order_id", "customer_id").dropDuplicates(["order_id"])
    people = buyers.select("customer_id", PERSON).dropna().dropDuplicates(["customer_id"])
    sold = purchase_lines.select("order_id", "product_id").dropna().join(products, "product_id").select("order_id", "item")
    met = sold.join(orders, "order_id").join(people, "customer_id")
    return met.groupBy(PERSON).agg(F.array_sort(F.collect_set("item")).alias("held"))


def companions(sets: DataFrame, long: int) -> tuple[DataFrame, DataFrame]:
    """What is bought beside what, as lists (list, other, people), and how often each set adds each list (set, list, times).

    A product's list has the products that people with up to ``long`` products
    bought beside it. A longer set is a list itself, added once for each
    product that another set shares with it, so it is never paired out.
    """
    members = sets.select("set", F.explode("held").alias("list"))
    one_way = people_in_common(sets.where(F.size("held") <= long), "list")
    large = sets.where(F.size("held") > long).select((-1 - F.col("set")).alias("large"), "held", "people")
    lists = one_way.unionByName(one_way.select(F.col("other").alias("list"), F.col("list").alias("other"), "people"))
    lists = lists.unionByName(large.select(F.col("large").alias("list"), F.explode("held").alias("other"), "people"))
    shared = members.join(large.select("large", F.explode("held").alias("list")), "list").groupBy("set", F.col("large").alias("list")).agg(F.count("*").alias("times"))
    return lists, members.withColumn("times", F.lit(1).cast("long")).unionByName(shared)


def best_of_sets(sets: DataFrame, k: int, long: int) -> DataFrame:
    """The ``k`` best products (other) outside each set, with suggestion_rank and score.

    A product is among them either through a short list or through long lists
    alone. Of the latter only the first k outside the set can count, which are
    among the first k + (size of the set) of the sum of the long lists. What
    the short lists give is added up first. That sum is then looked up, only
    for sets that have long lists.
    """
    lists, uses = companions(sets, long)
    lists = lists.checkpoint()
    lengths = lists.groupBy("list").count()
    uses = uses.join(lengths, "list").checkpoint()
    combined = uses.where(F.col("count") > long).groupBy("set").agg(F.array_sort(F.collect_list(F.struct("list", "times"))).alias("lists"))
    groups = combined.groupBy("lists").agg(F.min("set").alias("group"))
    weight = F.sum(F.col("times") * F.col("people"))
    sums = groups.select("group", F.inline("lists")).join(lists, "list").groupBy("group", "other").agg(weight.alias("sum"))
    sums = sums.withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("sum"), "other"))).checkpoint()
    grouped = combined.join(groups, "lists").select("set", "group").checkpoint()

    places = grouped.join(sets.select("set", F.size("held").alias("size")), "set").select("set", "group", F.explode(F.sequence(F.lit(1), F.col("size") + k)).alias("place"))
    far = places.join(sums, ["group", "place"]).select("set", "group", "other", F.lit(0).cast("long").alias("people"))

    short = uses.where(F.col("count") <= long).join(grouped, "set", "left")
    near = short.join(lists, "list").select("set", "group", "other", (F.col("times") * F.col("people")).alias("people"))
    added = outside(near.where("group IS NOT NULL").unionByName(far), sets).join(sums.drop("place"), ["group", "other"], "left")
    added = added.select("set", "other", (F.col("people") + F.coalesce("sum", F.lit(0))).alias("score"))
    alone = outside(near.where("group IS NULL"), sets).select("set", "other", F.col("people").alias("score"))
    return top_k_per_group(added.unionByName(alone), ["set"], [F.desc("score"), F.col("other")], k, "suggestion_rank")


def outside(found: DataFrame, sets: DataFrame) -> DataFrame:
    """The people of each product (other) found for a set, added up, without the set's own products."""
    sums = found.groupBy("set", "other").agg(F.sum("people").alias("people"), F.max("group").alias("group"))
    return sums.join(sets.select("set", F.explode("held").alias("other")), ["set", "other"], "left_anti")


# Reference SQL (DuckDB dialect): adds up the overlaps of every person's products.

PRODUCT_SUGGESTIONS_SQL = """
WITH bought AS (
  SELECT DISTINCT b.customer_unique_id AS person, l.product_id AS product
  FROM purchase_lines l JOIN purchases p USING (order_id) JOIN buyers b USING (customer_id)
  WHERE b.customer_unique_id IS NOT NULL AND l.product_id IN (SELECT product_id FROM catalog)
),
common AS (
  SELECT a.product, b.product AS other, count(*) AS n FROM bought a JOIN bought b ON a.person = b.person AND a.product <> b.product GROUP BY ALL
),
scores AS (
  SELECT person, other, sum(n)::BIGINT AS score FROM bought JOIN common USING (product)
  WHERE NOT EXISTS (SELECT 1 FROM bought own WHERE own.person = bought.person AND own.product = common.other) GROUP BY ALL
)
SELECT person AS customer_unique_id, row_number() OVER (PARTITION BY person ORDER BY score DESC, other)::INT AS suggestion_rank,
       other AS product_id, score
FROM scores QUALIFY suggestion_rank <= 10
"""
