"""Aggregation and join helpers that tolerate data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.choices import sort_key

_LOOKUP_SALT_BUCKETS = 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_where(condition: Column, weight_col: str) -> Column:
    """Sum `weight_col` over the rows matching `condition`, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, F.col(weight_col))), F.lit(0))


def aggregate_cases(df: DataFrame, cases: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Return one row per set of named aggregates, all computed in a single pass over `df`."""
    agg_structs = [
        F.struct(*(expr.alias(name) for name, expr in case.items())) for case in cases
    ]
    return df.agg(F.array(*agg_structs).alias("results")).select(F.inline("results"))


def min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """The smallest row of each key, comparing the other columns in their order, nulls last."""
    value_cols = [name for name in df.columns if name != key]
    min_rows = df.groupBy(key).agg(F.min(sort_key(value_cols)).alias("chosen"))
    return min_rows.select(key, "chosen.*").select(*df.columns)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join `df` to a lookup table with one row per key, salting the key by `spread_by`.

    Adaptive query execution (AQE) cannot split a skewed join if one side was just aggregated by the
    join key. Each lookup row is replicated to exactly the salt buckets its key uses: one or two for
    a typical key, all of them for a hot key. Exact duplicates share a bucket, so the salt is
    remapped before the final join. This reshuffles both sides and lets AQE split the join further.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(_LOOKUP_SALT_BUCKETS))
    )
    replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    left, right = (
        side.withColumn("salt", F.bitwise_not("salt"))
        for side in (salted_df, replicated_df)
    )
    return left.join(right, [key, "salt"], "left").drop("salt")


def splittable_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join `df` to a lookup table that was just aggregated by an integer `key`.

    Joining on the key's bitwise complement forces a shuffle on both sides, which AQE requires to
    split a hot key. Use it in loops, where `salted_left_join` would be expensive.
    """
    complement = F.bitwise_not(key)
    rekeyed_df = lookup_df.withColumn("complement", complement).drop(key)
    return df.join(rekeyed_df, complement == F.col("complement")).drop("complement")
