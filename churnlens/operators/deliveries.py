"""Distance, cost and punctuality of deliveries between states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.ranking import global_rank

EARTH_RADIUS_KM = 6371.0
#: Zip prefixes have five digits, so there are at most this many places.
ZIP_PREFIXES = 100_000


def zip_number(prefix: str) -> Column:
    """A zip prefix as a number, which makes up for lost leading zeros; NULL if it isn't one."""
    return F.col(prefix).try_cast("int")


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Distance of two points given in degrees (haversine formula)."""
    north, east = F.radians(F.col(lat_b) - F.col(lat_a)), F.radians(F.col(lng_b) - F.col(lng_a))
    h = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def median_places(geolocation: DataFrame) -> DataFrame:
    """Median latitude and longitude of each zip prefix with coordinates: ``zip, lat, lng``.

    Medians are taken by rank over ranges of the sorted coordinates, so one crowded prefix is split between tasks.
    """
    axes = F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(f"geolocation_{axis}").alias("value")) for axis in ("lat", "lng")])
    points = geolocation.select(zip_number("geolocation_zip_code_prefix").alias("zip"), F.inline(axes)).where(
        "zip IS NOT NULL AND value IS NOT NULL")
    ranked = global_rank(points, [F.asc("value")], partition_cols=["zip", "axis"])
    sizes = ranked.groupBy("zip", "axis").agg(F.count(F.lit(1)).alias("size"))  # two rows for each prefix at most
    middle = ranked.join(F.broadcast(sizes), ["zip", "axis"]).where(F.abs(2 * F.col("position") - F.col("size") - 1) <= 1)
    return middle.groupBy("zip").agg(
        *[F.avg(F.when(F.col("axis") == axis, F.col("value"))).alias(axis) for axis in ("lat", "lng")])


def nearest_places(places: DataFrame) -> DataFrame:
    """A place for every possible prefix: its own, or that of the numerically nearest one (the smaller of two)."""
    every = places.sparkSession.range(ZIP_PREFIXES).select(F.col("id").cast("int").alias("zip"))
    known = F.when(F.col("lat").isNotNull(), F.struct("zip", "lat", "lng"))

    def last_known(order: Column) -> Column:  # one task, as there are few prefixes
        return F.last(known, ignorenulls=True).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))

    sides = every.join(places, "zip", "left").select(
        "zip", last_known(F.asc("zip")).alias("below"), last_known(F.desc("zip")).alias("above"))
    below_is_nearer = F.col("zip") - F.col("below.zip") <= F.col("above.zip") - F.col("zip")
    place = F.when(F.col("above").isNull() | below_is_nearer, F.col("below")).otherwise(F.col("above"))
    return sides.select("zip", place.alias("place")).select("zip", "place.lat", "place.lng")


def delivery_routes(stg_customers: DataFrame, stg_sellers: DataFrame, stg_orders: DataFrame, stg_items: DataFrame,
                    geolocation: DataFrame) -> DataFrame:
    """Per seller's and customer's state: order lines, mean distance and freight, and share of late deliveries.

    Repeated order rows and order lines count once. Lines without a known seller or customer are left out.
    """
    places = nearest_places(median_places(geolocation))

    def located(people: DataFrame, kind: str) -> DataFrame:
        spots = places.select("zip", F.col("lat").alias(f"{kind}_lat"), F.col("lng").alias(f"{kind}_lng"))
        return people.select(f"{kind}_id", f"{kind}_state", zip_number(f"{kind}_zip_code_prefix").alias("zip")).join(
            F.broadcast(spots), "zip", "left").drop("zip")

    late = F.coalesce(F.col("delivery_delay_days") > 0, F.lit(False)).cast("int")
    orders = stg_orders.select("order_id", "customer_id", late.alias("late")).join(
        located(stg_customers, "customer"), "customer_id").dropDuplicates(["order_id"])
    lines = stg_items.select("order_id", "order_item_id", "seller_id", "freight_value").dropDuplicates(
        ["order_id", "order_item_id"])
    return lines.join(orders, "order_id").join(located(stg_sellers, "seller"), "seller_id").groupBy(
        "seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")).alias("avg_distance_km"),
        F.avg("freight_value").alias("avg_freight"), F.avg("late").alias("late_rate"))
