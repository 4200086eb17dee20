"""Tag and combine similar tables or columns so they can be processed in one pass."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct, when


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union ``dfs`` by column name, adding each DataFrame's key as the leading column ``tag_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()),
    )


def explode_tagged(cols: Mapping[str, Column], tag_col: str, value_col: str) -> Column:
    """Return a generator expression that unpivots ``cols`` into (``tag_col``, ``value_col``) rows."""
    return inline(
        array(
            *(
                struct(lit(key).alias(tag_col), col.alias(value_col))
                for key, col in cols.items()
            )
        )
    )


def explode_failure_reasons(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and matching failure condition, named in ``reason``. Valid rows are dropped."""
    reasons = array(
        *(when(condition, reason) for reason, condition in failure_conditions.items())
    )
    invalid_df = df.filter(
        reduce(lambda acc, condition: acc | condition, failure_conditions.values())
    )
    return invalid_df.withColumn("reason", explode(reasons)).filter(
        "reason IS NOT NULL"
    )
