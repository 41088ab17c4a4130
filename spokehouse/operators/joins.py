"""Lookup joins that broadcast small tables and fall back to a shuffle join for large ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType, StructField

from spokehouse.functions.measures import total
from spokehouse.runtime import materialize_to_parquet

BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8

# Column names common to both sides, or a mapping from lookup key column to left-side expression.
JoinKeys = Sequence[str] | Mapping[str, Column]


class LookupTable:
    """A lookup table that is materialized and sized once, then reused across joins.

    It is broadcast if its estimated in-memory size is at most `BROADCAST_BYTES`, unless the session
    disables broadcast joins. Otherwise both sides are shuffled. The result is the same either way.
    """

    def __init__(self, df: DataFrame):
        row_bytes = sum(map(_value_bytes, df.schema), F.lit(_BYTES_PER_ROW))
        observation = Observation()
        self.table = materialize_to_parquet(
            df.observe(observation, total(row_bytes).alias("bytes"))
        )
        broadcast_enabled = (
            df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
        )
        self.is_small = (
            broadcast_enabled and observation.get["bytes"] <= BROADCAST_BYTES
        )

    def join(
        self,
        df: DataFrame,
        on: JoinKeys,
        how: str = "inner",
        spread_by: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Join `df` (left) to the lookup table, whose non-key columns replace any of the same name.

        For skewed keys, pass columns that vary within a key as `spread_by`. A shuffle join then
        salts the key and replicates lookup rows only for the salt values in use, so rare keys are
        not replicated needlessly. Finding those values takes a second scan of the keys.
        """
        key_exprs = _key_expressions(on)
        key_aliases = {
            name: unique_column_name(f"key_{name}", df, self.table)
            for name in key_exprs
        }
        lookup_df, join_keys = self.table.withColumnsRenamed(key_aliases), list(
            key_aliases.values()
        )
        left_df = df.withColumns(
            {key_aliases[name]: expr for name, expr in key_exprs.items()}
        )
        if self.is_small:
            lookup_df = F.broadcast(lookup_df)
        elif spread_by:
            salt_column = unique_column_name("lane", df, self.table)
            num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            left_df = left_df.withColumn(
                salt_column, F.pmod(F.xxhash64(*spread_by), F.lit(num_salts))
            )
            lookup_df = (
                left_df.select(*join_keys, salt_column)
                .distinct()
                .join(lookup_df, join_keys)
            )
            join_keys.append(salt_column)
        if how not in ("semi", "anti"):
            left_df = left_df.drop(
                *(name for name in lookup_df.columns if name not in join_keys)
            )
        return left_df.join(lookup_df, join_keys, how).drop(*join_keys)

    def narrow(self, df: DataFrame, on: JoinKeys) -> DataFrame:
        """Pre-filter `df` with a semi join to shrink a later join, if the table can be broadcast."""
        return self.join(df, on, "semi") if self.is_small else df


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def _key_expressions(keys: JoinKeys) -> Mapping[str, Column]:
    return keys if isinstance(keys, Mapping) else {name: F.col(name) for name in keys}


def _value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return F.lit(_BYTES_PER_VALUE)
    value = F.col(field.name)
    content = (
        value
        if isinstance(field.dataType, StringType | BinaryType)
        else value.cast("string")
    )
    return F.coalesce(F.octet_length(content), F.lit(0)).cast("long") + _BYTES_PER_VALUE
