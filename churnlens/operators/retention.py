"""What the retention actions need: products to recommend or bundle, who buys again and when, and how sellers do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.expressions import ratio, whole_days
from churnlens.functions.ranking import global_rank
from churnlens.operators import orders as ords


def recommend_products(stg_customers: DataFrame, stg_orders: DataFrame, stg_items: DataFrame, stg_products: DataFrame,
                       count: int = 5) -> DataFrame:
    """Per customer, the ``count`` best-selling products of its favourite category that it hasn't bought.

    Products are ranked within their category by distinct buyers, ties by id. A
    customer who bought k of them gets its first ``count`` ranks among the numbers up to ``count + k``
    that aren't taken, so customers and products never meet in pairs.
    """
    bought = stg_orders.select("order_id", "customer_id").join(
        stg_items.select("order_id", "product_id"), "order_id").select("customer_id", "product_id").distinct()
    products = stg_products.select("product_id", "category")
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).join(products, "product_id")
    ranked = global_rank(sold, [F.desc("buyers"), F.asc("product_id")], partition_cols=["category"], name="place")

    categories = ords.order_category(stg_items, stg_products)
    favourites = stg_orders.select("order_id", "customer_id").join(categories, "order_id", "left").groupBy("customer_id").agg(
        F.mode(F.coalesce("order_category", F.lit("unknown")), deterministic=True).alias("category"))
    wanted = stg_customers.select("customer_id").join(favourites, "customer_id")
    own = bought.join(ranked.select("product_id", "category", "place"), "product_id").join(
        wanted, ["customer_id", "category"]).groupBy("customer_id").agg(F.collect_list("place").alias("taken"))
    taken = F.coalesce("taken", F.array().cast("array<bigint>"))
    free = F.slice(F.array_except(F.sequence(F.lit(1).cast("bigint"), F.size(taken) + F.lit(count).cast("bigint")), taken), 1, count)
    places = wanted.join(own, "customer_id", "left").select(
        "customer_id", "category", F.posexplode(free).alias("at", "place"))
    return places.join(ranked, ["category", "place"]).select(
        "customer_id", (F.col("at") + 1).cast("int").alias("position"), F.col("category").alias("favorite_category"),
        "product_id", "buyers")


def cohort_retention(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Share of the people who first bought in a month that bought in each later month.

    All accounts of a person count together. Months without buyers are included.
    """
    day = F.to_date("purchased_at")
    people = stg_customers.select("customer_id", "customer_unique_id")
    active = stg_orders.select("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).join(
        people, "customer_id").groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    since = active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy(
        "cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row for each pair of months at most.
    last = since.agg(F.max(F.col("cohort") + F.col("months_since")).alias("last"))
    cohorts = since.where("months_since = 0").select("cohort", F.col("active").alias("cohort_size"))
    grid = cohorts.crossJoin(F.broadcast(last)).select(
        "cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))).alias("months_since"))
    buyers = F.coalesce("active", F.lit(0))
    return grid.join(since, ["cohort", "months_since"], "left").select(
        F.make_date(F.expr("cohort DIV 12").cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since", "cohort_size", buyers.alias("active"), (buyers / F.col("cohort_size")).alias("retention"))


def seller_scorecard(stg_sellers: DataFrame, stg_orders: DataFrame, stg_items: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Per seller: orders, sales, share of late and of badly reviewed orders, and mean review score.

    Repeated order rows and order lines count once; an order of several sellers counts for each. Orders, lines and
    reviews are dealt out by order once, and all steps before the sellers' totals keep that partitioning.
    """
    orders = stg_orders.select("order_id", (F.col("delivery_delay_days") > 0).alias("late")).repartition("order_id")
    lines = stg_items.select("order_id", "order_item_id", "seller_id", "price").repartition("order_id")
    sold = lines.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("sales"))
    reviews = ords.order_review_summary(stg_reviews).select("order_id", "avg_review_score", "has_bad_review")
    served = sold.join(orders.dropDuplicates(["order_id"]), "order_id").join(reviews, "order_id", "left")
    totals = served.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("revenue"), F.count_if("late").alias("late"),
        F.count_if(F.col("has_bad_review") == 1).alias("bad"),
        F.avg(F.coalesce("avg_review_score", F.lit(3.0))).alias("avg_review_score"))
    return stg_sellers.select("seller_id", "seller_state").join(totals, "seller_id", "left").select(
        "seller_id", "seller_state", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), ratio("late", "orders", None).alias("late_delivery_rate"),
        ratio("bad", "orders", None).alias("bad_review_rate"), "avg_review_score")


def repurchase_curve(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Share of purchases not yet followed by another one, by whole days since (Kaplan-Meier estimate).

    All accounts of a person count together, and its orders of one moment are one purchase. The last purchase of
    each person still waits at the latest purchase of all. A person's purchases are put in order within each day, and
    then its days, so that no task needs all purchases of a frequent buyer.
    """
    person = "customer_unique_id"
    bought = stg_orders.select("customer_id", "purchased_at").join(
        stg_customers.select("customer_id", person), "customer_id").select(
        person, F.to_date("purchased_at").alias("date"), "purchased_at").distinct()
    following = F.lead("first").over(Window.partitionBy(person).orderBy("date"))
    dates = bought.groupBy(person, "date").agg(F.min("purchased_at").alias("first")).select(
        person, "date", following.alias("next_date"))
    same_date = F.lead("purchased_at").over(Window.partitionBy(person, "date").orderBy("purchased_at"))
    waits = bought.join(dates, [person, "date"]).select("purchased_at", F.coalesce(same_date, "next_date").alias("next"))
    last = bought.agg(F.max("purchased_at").alias("last"))
    length = whole_days("purchased_at", F.coalesce("next", "last")).cast("int")
    lengths = waits.crossJoin(F.broadcast(last)).groupBy(length.alias("day")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("next").alias("bought_again"))
    # From here on there is one row for each day between the first and the last purchase at most.
    days = lengths.agg(F.explode(F.sequence(F.lit(0), F.max("day"))).alias("day")).join(lengths, "day", "left")
    longer = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", F.sum("waits").over(longer).alias("at_risk"),
                       F.coalesce("bought_again", F.lit(0)).alias("bought_again")).withColumn(
        "not_yet", F.product(1 - F.col("bought_again") / F.col("at_risk")).over(until))


def bundle_offers(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Every pair of products of one order, with how often both were bought and the lift over chance.

    Products meet only within their orders. Repeated orders, and lines of one product in an order, count once.
    """
    baskets = stg_items.select("order_id", "product_id").distinct().join(stg_orders.select("order_id"), "order_id", "left_semi")
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("order_id").alias("total"))

    def side(name: str) -> tuple[DataFrame, DataFrame]:
        product = F.col("product_id").alias(f"product_{name}")
        return baskets.select("order_id", product), sold.select(product, F.col("orders").alias(f"orders_{name}"))

    (basket_a, sold_a), (basket_b, sold_b) = side("a"), side("b")
    pairs = basket_a.join(basket_b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(sold_a, "product_a").join(sold_b, "product_b").crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("total") / by_chance).alias("lift"))
