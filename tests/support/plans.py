"""Helpers for capturing Spark physical plans as text."""

import io
from contextlib import redirect_stdout


def get_query_plan(df):
    """Return a DataFrame's current physical plan without executing it."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_executed_plan(df):
    """Execute a DataFrame and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_query_plan(df)
