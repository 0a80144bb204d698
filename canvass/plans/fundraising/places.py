"""Revenue by location. All functions expect one row per donor, from `compute_donor_totals`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor, trim, upper

from canvass.functions.numbers import sum_money
from canvass.functions.text import normalize_text, null_if_empty
from canvass.operators.grouping import top_n_per_key

# Exclude (0, 0), which geocoders return for addresses they cannot resolve.
_VALID_COORDINATES_PREDICATE = """
    longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
    AND NOT (longitude = 0 AND latitude = 0)
"""


def rollup_by_location(donors: DataFrame, users: DataFrame) -> DataFrame:
    """Roll up payment counts, donor counts and revenue by city, by state and overall."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END"
    )
    return (
        _with_location(donors, users)
        .rollup("state", "city")
        .agg(
            level.alias("level"),
            F.sum("payments").alias("payments"),
            count("*").alias("donors"),
            sum_money("revenue").alias("revenue"),
        )
        .select("level", "state", "city", "payments", "donors", "revenue")
    )


def get_top_donors_by_state(donors: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """Return the top `n` donors by revenue in each state, breaking ties by lowest `user_id`."""
    order_by = [desc("revenue"), "user_id"]
    ranked = top_n_per_key(_with_location(donors, users), ["state"], order_by, n)
    return ranked.select("state", "place", "user_id", "revenue", "payments")


def aggregate_by_grid_cell(
    donors: DataFrame, users: DataFrame, cells_per_degree: int
) -> DataFrame:
    """Aggregate supporter counts, donor counts and revenue by longitude/latitude grid cell."""
    return (
        users.filter(_VALID_COORDINATES_PREDICATE)
        .join(donors.withColumnRenamed("user_id", "id"), "id", "left")
        .groupBy(
            floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
            floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        )
        .agg(
            count("*").alias("supporters"),
            count("revenue").alias("donors"),
            sum_money("revenue").alias("revenue"),
        )
    )


def _with_location(donors: DataFrame, users: DataFrame) -> DataFrame:
    locations = users.select(
        col("id").alias("user_id"),
        null_if_empty(upper(trim("state"))).alias("state"),
        normalize_text("city").alias("city"),
    )
    return donors.join(locations, "user_id")
