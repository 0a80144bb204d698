"""As-of (point-in-time) join: match each row to the most recent event for its key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from canvass.operators.grouping import union_by_name
from canvass.operators.ordering import Ordering
from canvass.session import materialize


def as_of_join(
    df: DataFrame, events: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` from the key's latest event at or before each row's time, or null if none.

    Timestamp ties resolve to the greatest value. Both sides are unioned into one timeline per key
    instead of joined pairwise, so the cost stays linear even for a key that is hot on both sides.
    """
    timeline = materialize(
        union_by_name(
            df.select(key, time_col, lit(True).alias("_wanted")),
            events.select(key, time_col, value_col),
        )
        .dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(F.max(value_col).alias(value_col), F.max("_wanted").alias("_wanted"))
    )
    latest_values = (
        Ordering.fit(timeline, [key], [time_col])
        .with_previous(timeline, value_col, "_earlier")
        .filter("_wanted")
        .select(key, time_col, coalesce(value_col, "_earlier").alias(value_col))
    )
    return df.join(latest_values, [key, time_col], "left")
