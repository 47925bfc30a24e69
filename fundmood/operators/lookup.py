"""Skew-resistant joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fundmood.session import get_shuffle_partitions
from fundmood.sources.scratch import checkpoint, checkpoint_and_sum

BROADCAST_SETTING = "spark.fundmood.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# A key is hot above this fraction of the rows, so there are at most 1,000 hot keys. Detecting
# them from a sample is safe because it affects only partitioning, never the join result.
_HOT_KEY_FRACTION = 0.001
_SAMPLE_FRACTION = 0.01

_FIELD_BYTES = 16

# Each key sets four bits in one 64-bit block of a Bloom filter. The false positive rate ranges
# from about 1 in 200 at the minimum keys per block to about 1 in 3 at the maximum.
_BLOOM_NUM_HASHES = 4
_MIN_KEYS_PER_BLOCK = 4
_MAX_KEYS_PER_BLOCK = 24
_BLOOM_BLOCK_BYTES = 2 * _FIELD_BYTES


class Lookup:
    """A lookup table with few rows per key, checkpointed and sized once.

    The table is broadcast if it fits within ``spark.fundmood.broadcastBytes``. Otherwise hot keys
    are salted across all shuffle partitions, and only their lookup entries are replicated.
    ``may_broadcast`` has no benefit when the table is about as large as the other join side.
    """

    def __init__(self, table: DataFrame, *keys: str, may_broadcast: bool = True):
        self.keys = list(keys)
        self.table, size_bytes = checkpoint_and_sum(table, _estimate_row_bytes(table))
        spark = table.sparkSession
        self._limit = limit = int(
            spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.is_small = may_broadcast and size_bytes <= limit
        # A shuffle hash join avoids sorting, provided each table partition fits in memory.
        self._strategy = (
            "shuffle_hash"
            if size_bytes <= limit * get_shuffle_partitions(spark)
            else "merge"
        )

    def join_onto(
        self, df: DataFrame, spread_by: Column | str | None, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` (the left side) with the lookup table.

        Hot keys are salted with a hash of ``spread_by`` and the input partition ID, which spreads
        even exact duplicates. Pass ``None`` to skip salting when there is no skew. Unlike a random
        salt, this is deterministic, so a retried task sends each row to the same partition.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        if spread_by is None:
            return df.join(self.table.hint(self._strategy), self.keys, how)

        key_hash = self._key_hash(df)
        sampled_keys = df.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
        hot_hashes = sampled_keys.freqItems(["key"], _HOT_KEY_FRACTION).first()[0]
        is_hot = F.expr(f"key_hash IN ({', '.join(map(str, hot_hashes)) or 'NULL'})")
        num_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            return (
                side_df.withColumn("key_hash", key_hash)
                .withColumn("salt", salt)
                .drop("key_hash")
            )

        salt_hash = F.xxhash64(spread_by, F.spark_partition_id())
        salted_df = add_salt(df, F.pmod(salt_hash, num_salts).cast("int"))
        replicated_table = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(
            replicated_table.hint(self._strategy), [*self.keys, "salt"], how
        ).drop("salt")

    def _key_hash(self, df: DataFrame) -> Column:
        """Hash the join keys, cast to common types so equal keys hash the same on both sides."""
        common_schema = (
            df.select(*self.keys).union(self.table.select(*self.keys)).schema
        )
        return F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in common_schema)
        )


class SparseLookup(Lookup):
    """A lookup for large, wide inputs in which few rows have a match.

    When the table is too large to broadcast, a Bloom filter of its keys may still fit within the
    broadcast limit. Only rows that pass the filter are shuffled. The filter affects only data
    movement, never the join result.
    """

    def join_onto(
        self, df: DataFrame, spread_by: Column | str | None, how: str = "inner"
    ) -> DataFrame:
        """Perform an ``inner``, ``left_semi``, ``left`` or ``left_anti`` join, as in ``Lookup``.

        With a Bloom filter, the last two scan ``df`` again to recover the rows it rejects.
        """
        keep_unmatched = {
            "inner": False,
            "left_semi": False,
            "left": True,
            "left_anti": True,
        }[how]
        num_blocks = 0 if self.is_small else self._filter_cells()
        if not num_blocks:
            return super().join_onto(df, spread_by, how)

        block, mask = _bloom_block_and_mask(self._key_hash(df), num_blocks)
        bloom_blocks = (
            self.table.groupBy(block)
            .agg(F.bit_or(mask))
            .toDF("filter_cell", "filter_bits")
        )
        bloom_filter = F.broadcast(checkpoint(bloom_blocks))
        might_match = (bloom_filter["filter_cell"] == block) & (
            bloom_filter["filter_bits"].bitwiseAND(mask) == mask
        )
        joined = super().join_onto(
            df.join(bloom_filter, might_match, "left_semi"), spread_by, how
        )
        if not keep_unmatched:
            return joined
        return joined.unionByName(
            df.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
        )

    def _filter_cells(self) -> int:
        """Return a Bloom filter block count within the size limit, or 0 if it would saturate."""
        num_entries = self.table.count()
        num_blocks = min(
            self._limit // _BLOOM_BLOCK_BYTES, num_entries // _MIN_KEYS_PER_BLOCK + 1
        )
        return num_blocks if num_entries <= num_blocks * _MAX_KEYS_PER_BLOCK else 0


def _bloom_block_and_mask(key_hash: Column, num_blocks: int) -> tuple[Column, Column]:
    """Return a key's block index and bit mask. Each bit position uses six bits of the hash."""
    positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63)
        for i in range(_BLOOM_NUM_HASHES)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    return F.shiftrightunsigned(key_hash, 6 * _BLOOM_NUM_HASHES) % num_blocks, mask


def _estimate_row_bytes(table: DataFrame) -> Column:
    non_numeric_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    byte_lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in non_numeric_cols
    )
    return sum(byte_lengths, F.lit(_FIELD_BYTES * len(table.columns)))
