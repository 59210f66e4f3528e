"""Groups of sellers that share more buyers than chance would give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.ranking import top_k_per_group
from bazaarlens.plans.output import checkpoint_root

LONG = 1000
"""Sellers in a basket from which on they are linked by kind, not one by one."""


def numbered(values: DataFrame, number: str) -> DataFrame:
    """The distinct values of a table's one column, with a number each that keeps their order."""
    return values.dropna().distinct().orderBy(*values.columns).withColumn(number, F.monotonically_increasing_id()).checkpoint()


def people_by_set(met: DataFrame, item: str) -> DataFrame:
    """How many people share each set of items: held (sorted) and people. ``met`` has distinct people and items."""
    sets = met.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set(item)).alias("held"))
    return sets.groupBy("held").agg(F.count("*").alias("people"))


def people_in_common(sets: DataFrame, item: str) -> DataFrame:
    """The people who share each two items (``item`` before other) that anyone shares, as people."""
    held = sets.where(F.size("held") > 1).select(F.posexplode("held").alias("place", item), "held", "people")
    later = held.select(item, F.explode(F.slice("held", F.col("place") + 2, F.size("held"))).alias("other"), "people")
    return later.groupBy(item, "other").agg(F.sum("people").alias("people"))


def seller_baskets(purchase_lines: DataFrame, purchases: DataFrame, buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """The sets of sellers that people bought from: basket (a number), held and people."""
    orders = purchases.select("order_id", "customer_id").dropDuplicates(["order_id"])
    people = buyers.select("customer_id", "customer_unique_id").dropna().dropDuplicates(["customer_id"])
    sold = purchase_lines.select("order_id", "seller_id").dropna().join(sellers, "seller_id").select("order_id", "seller").distinct()
    met = sold.join(orders, "order_id").join(people, "customer_id")
    return people_by_set(met, "seller").withColumn("basket", F.monotonically_increasing_id()).checkpoint()


def seller_kinds(baskets: DataFrame, long: int) -> tuple[DataFrame, DataFrame]:
    """Each seller's buyers and kind, and the people in long baskets that sellers of two kinds share.

    Sellers are of one kind if they are in the same baskets of more than
    ``long`` sellers and have equally many buyers; those in no such basket have
    none. Returns (seller, buyers, kind) and, both ways and for each kind with
    itself, (kind, other_kind, far, product, single): product multiplies their
    buyers, and single marks a kind of one seller paired with itself.
    """
    counts = baskets.select(F.explode("held").alias("seller"), "people").groupBy("seller").agg(F.sum("people").alias("buyers"))
    large = baskets.where(F.size("held") > long).select(F.explode("held").alias("seller"), F.struct("basket", "people").alias("part"))
    large = large.groupBy("seller").agg(F.array_sort(F.collect_list("part")).alias("parts")).join(counts, "seller")
    kinds = large.groupBy("parts", "buyers").agg(F.min("seller").alias("kind"), F.count("*").alias("members")).checkpoint()
    sellers = counts.join(large.join(kinds, ["parts", "buyers"]).select("seller", "kind"), "seller", "left")
    part = kinds.select("kind", "buyers", "members", F.inline("parts"))
    other = part.select("basket", F.col("kind").alias("other_kind"), F.col("buyers").alias("other_buyers"))
    pairs = part.join(other, "basket").groupBy("kind", "other_kind").agg(
        F.sum("people").alias("far"), F.first(F.col("buyers") * F.col("other_buyers")).alias("product"), F.first("members").alias("members")
    )
    single = (F.col("kind") == F.col("other_kind")) & (F.col("members") == 1)
    return sellers.checkpoint(), pairs.select("kind", "other_kind", "far", "product", single.alias("single")).checkpoint()


def seller_links(baskets: DataFrame, long: int = LONG) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sellers (seller, kind), their votes (seller, other, strength) and those between kinds (kind, other_kind, strength).

    Sellers with a and b buyers, s of them shared, have strength s * n - a * b
    among n buyers in all, and are linked if it is positive. Where all shared
    buyers have long baskets, the strength is the same for all sellers of two
    kinds and stands there once. Other pairs have a vote with what their
    strength adds to that. A linked seller's vote for itself is the strength of
    its strongest link, less what its kind gives to itself.
    """
    n = F.lit(baskets.agg(F.coalesce(F.sum("people"), F.lit(0))).first()[0])
    sellers, kinds = seller_kinds(baskets, long)
    one_way = people_in_common(baskets.where(F.size("held") <= long), "seller")
    near = one_way.unionByName(one_way.select(F.col("other").alias("seller"), F.col("seller").alias("other"), "people"))
    others = sellers.select(F.col("seller").alias("other"), F.col("buyers").alias("other_buyers"), F.col("kind").alias("other_kind"))
    near = near.join(sellers, "seller").join(others, "other").join(kinds.select("kind", "other_kind", "far"), ["kind", "other_kind"], "left")
    product, far = F.col("buyers") * F.col("other_buyers"), F.coalesce("far", F.lit(0))
    near = near.select("seller", "other", ((F.col("people") + far) * n - product).alias("strength"), F.greatest(far * n - product, F.lit(0)).alias("known"))
    near = near.where("strength > 0").checkpoint()
    kinds = kinds.withColumn("strength", F.col("far") * n - F.col("product")).where("strength > 0")

    to_kind = kinds.groupBy("kind").agg(F.max(F.when(~F.col("single"), F.col("strength"))).alias("best"), F.max(F.when(F.col("kind") == F.col("other_kind"), F.col("strength"))).alias("self"))
    own = sellers.join(near.groupBy("seller").agg(F.max("strength").alias("strongest")), "seller", "left").join(to_kind, "kind", "left")
    own = own.select("seller", F.col("seller").alias("other"), (F.greatest("strongest", "best") - F.coalesce("self", F.lit(0))).alias("strength")).dropna()
    votes = near.select("seller", "other", (F.col("strength") - F.col("known")).alias("strength")).unionByName(own)
    return sellers.select("seller", "kind"), votes.checkpoint(), kinds.select("kind", "other_kind", "strength").checkpoint()


def chosen_labels(labels: DataFrame, votes: DataFrame, kinds: DataFrame) -> DataFrame:
    """The label with the greatest total for each linked seller (seller, chosen), the smallest of equals.

    A label that no vote of the seller's own names has the total of the
    seller's kind, so of those only the kind's best can win. The seller's
    present label always has a vote, hence the best two are enough.
    """
    held = labels.where("kind IS NOT NULL").groupBy(F.col("kind").alias("other_kind"), "label").agg(F.count("*").alias("members"))
    far = held.join(kinds, "other_kind").groupBy("kind", "label").agg(F.sum(F.col("members") * F.col("strength")).alias("far"))
    named = votes.join(labels.select(F.col("seller").alias("other"), "label"), "other").groupBy("seller", "label").agg(F.sum("strength").alias("near"))
    named = named.join(labels.select("seller", "kind"), "seller").join(far, ["kind", "label"], "left")
    named = named.select("seller", "label", (F.col("near") + F.coalesce("far", F.lit(0))).alias("total"))
    best = top_k_per_group(far, ["kind"], [F.desc("far"), F.col("label")], 2, "place")
    linked = votes.where("seller = other").select("seller").join(labels.withColumnRenamed("label", "present"), "seller")
    unnamed = linked.join(best, "kind").where("label <> present").select("seller", "label", F.col("far").alias("total"))
    totals = named.unionByName(unnamed)
    return totals.groupBy("seller").agg(F.min(F.struct((-F.col("total")).alias("rank"), "label"))["label"].alias("chosen"))


def seller_communities(purchase_lines: DataFrame, purchases: DataFrame, buyers: DataFrame, rounds: int = 50, long: int = LONG) -> DataFrame:
    """Every seller with a buyer and its community, by label propagation.

    All sellers choose at once: each link adds its strength to the neighbour's
    label of the round before, and a seller's own label gets the strength of
    its strongest link. The greatest total wins, then the smallest label. Ends
    when no label changes, or after ``rounds``.

    People who bought from more than ``long`` sellers link these by kind (see
    ``seller_links``), so the work does not grow with the square of a basket.
    """
    checkpoint_root(purchases.sparkSession)
    names = numbered(purchase_lines.select("seller_id"), "seller")
    sellers, votes, kinds = seller_links(seller_baskets(purchase_lines, purchases, buyers, names), long)
    labels = sellers.withColumn("label", F.col("seller"))
    for _ in range(rounds):
        new = labels.join(chosen_labels(labels, votes, kinds), "seller", "left")
        new = new.select("seller", "kind", F.coalesce("chosen", "label").alias("label"), (F.col("chosen") != F.col("label")).alias("moved")).checkpoint()
        labels = new.drop("moved")
        if new.where("moved").isEmpty():
            break
    communities = names.select(F.col("seller").alias("label"), F.col("seller_id").alias("community_id"))
    return labels.join(names, "seller").join(communities, "label").select("seller_id", "community_id")
