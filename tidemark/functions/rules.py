"""A caller's own rule for single values, usable in DataFrames and, by name, in SQL."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf


def register_rule(spark: SparkSession, name: str, rule: Callable[[str], str | None]):
    """Register a function from text to text, and return it for use on columns.

    It runs on Arrow batches and once per distinct value of a batch. It never sees NULL. NULL
    comes out for NULL, for values on which the rule fails, and where it says None.
    """
    def known(value: str) -> str | None:
        try:
            return rule(value)
        except Exception:  # any failure of the caller's rule concerns that value alone
            return None

    def apply(values: pd.Series) -> pd.Series:
        found = {value: known(value) for value in values.dropna().unique()}
        return pd.Series([found.get(value) for value in values], index=values.index, dtype=object)

    return spark.udf.register(name, pandas_udf(apply, "string"))
