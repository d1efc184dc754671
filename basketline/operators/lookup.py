"""Skew-resistant joins to a lookup table with one row per key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, StructField

from basketline.functions.numeric import sum_or_zero
from basketline.schemas import empty_table, unique_column_name
from basketline.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
# Target rows per salt bucket. Keys with more rows than this are hot.
HOT_ROWS = 100_000
# Maximum number of hot keys. Each is broadcast as a hash and a bucket count, under 2 MB in total.
HOT_KEYS = 100_000


class LookupTable:
    """A materialized lookup table with one row per key and a skew-resistant join.

    The join strategy depends on the table's estimated size. A small table is broadcast to avoid a
    shuffle. Otherwise a single salted join spreads each hot key's rows over several tasks and
    replicates its lookup row to each. Both strategies give the same result.

    `row_count` names a column of the table that holds the expected number of rows per key. It
    identifies hot keys without scanning the rows and is excluded from the join output. Set
    `may_broadcast` to False to keep the table on the executors regardless of its size.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        row_count: str | None = None,
        may_broadcast: bool = True,
    ) -> None:
        stored = materialize(table)
        self.keys = list(keys)
        self.table = stored.drop(row_count) if row_count else stored
        self._counts = (
            stored.select(*keys, col(row_count).alias("count")) if row_count else None
        )
        may_be_hot = count_if(col(row_count) > HOT_ROWS) if row_count else lit(True)
        self._may_be_hot, *sizes = stored.agg(
            may_be_hot, *map(_estimate_column_bytes, self.table.schema)
        ).first()
        self._bytes = dict(zip(self.table.columns, sizes))
        self._may_broadcast = may_broadcast

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the table with an `inner`, `left`, `left_semi` or `left_anti` join.

        The join scans `rows` once. A large table without `row_count` needs an extra scan to count
        the rows per key.
        """
        table = (
            self.table.select(*self.keys)
            if how in ("left_semi", "left_anti")
            else self.table
        )
        if (
            self._may_broadcast
            and sum(map(self._bytes.get, table.columns)) <= BROADCAST_BYTES
        ):
            return rows.join(broadcast(table), self.keys, how)

        # Hashes depend on the data type, so cast the keys to the common type a union widens them to.
        key_schema = rows.select(*self.keys).union(table.select(*self.keys)).schema
        key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in key_schema))
        hash_col, buckets_col, salt_col = (
            unique_column_name(rows, f"lookup_{n}") for n in ("hash", "ways", "salt")
        )
        hot_keys = broadcast(self._hot_keys(rows, key_hash).toDF(hash_col, buckets_col))
        num_buckets = coalesce(buckets_col, lit(1))
        row_hash = xxhash64(spark_partition_id(), *_hashable_columns(rows))
        # Null keys never match, so their rows can go to any partition.
        has_null_key = reduce(or_, (col(name).isNull() for name in self.keys))
        row_salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, num_buckets))
        all_salts = explode(sequence(lit(0).cast("long"), num_buckets - 1))
        salted, replicated = (
            df.join(hot_keys, key_hash == col(hash_col), "left")
            .withColumn(salt_col, salt)
            .drop(hash_col, buckets_col)
            for df, salt in ((rows, row_salt), (table, all_salts))
        )
        return salted.join(replicated, [*self.keys, salt_col], how).drop(salt_col)

    def _hot_keys(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the hash and salt bucket count of the most frequent hot keys, up to `HOT_KEYS`.

        Any key excluded by that limit holds at most 1 / `HOT_KEYS` of the rows.
        """
        if not self._may_be_hot:
            return empty_table(
                rows.sparkSession, {"hash": "bigint", "portions": "bigint"}
            )
        counts = (
            rows.groupBy(*self.keys).count() if self._counts is None else self._counts
        )
        by_hash = counts.filter(col("count") > HOT_ROWS).groupBy(key_hash.alias("hash"))
        bucket_counts = by_hash.agg(ceil(F.max("count") / HOT_ROWS).alias("portions"))
        return materialize(
            bucket_counts.orderBy(desc("portions"), "hash").limit(HOT_KEYS)
        )


def _hashable_columns(rows: DataFrame) -> list[Column]:
    return [
        col(f"`{name.replace('`', '``')}`")
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def _estimate_column_bytes(field: StructField) -> Column:
    """Return an aggregate expression that estimates a column's broadcast size in bytes."""
    if isinstance(field.dataType, (NumericType, DateType)):
        return count("*") * 8
    return count("*") * 16 + sum_or_zero(octet_length(col(field.name).cast("string")))
