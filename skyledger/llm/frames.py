"""Joins, filters and sampling helpers that are robust to key skew."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.scratch import materialize, materialize_with_metrics

# Maximum number of rows that ``join_per_key`` broadcasts.
BROADCAST_KEYS = 20_000
_LEAST_PIECE_ROWS = 64

# Number of 64-bit words in a ``BloomFilter``, and therefore the maximum number of rows that it broadcasts.
SIEVE_WORDS = 1 << 19


def join_per_key(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count_col: str,
    salt_col: str,
    *,
    selective: bool = False,
) -> DataFrame:
    """Inner-join ``rows`` with a ``table`` of one row per ``key``, whose ``count_col`` is the key's count in ``rows``.

    A table of up to ``BROADCAST_KEYS`` rows is broadcast. Otherwise each key is salted by the hash of ``salt_col`` into
    buckets that hold at most ``1 / BROADCAST_KEYS`` of the rows. Fewer than ``BROADCAST_KEYS`` keys can need salting,
    and only those are broadcast. With ``selective``, a ``BloomFilter`` drops most unmatched rows before the shuffle.
    """
    table, metrics = materialize_with_metrics(
        table, key, keys=F.count("*"), rows=F.sum(count_col)
    )
    if metrics["keys"] <= BROADCAST_KEYS:
        return rows.join(F.broadcast(table), key)
    if selective:
        rows = BloomFilter(table.select(key)).maybe_listed(rows, key)
    num_salts = F.ceil(
        F.col(count_col) / max(metrics["rows"] / BROADCAST_KEYS, _LEAST_PIECE_ROWS)
    )
    skewed_keys_df = table.select(key, num_salts.alias("pieces")).filter("pieces > 1")
    salt = F.coalesce(F.pmod(F.xxhash64(salt_col), "pieces"), F.lit(0))
    salted_df = (
        rows.join(F.broadcast(skewed_keys_df), key, "left")
        .withColumn("piece", salt)
        .drop("pieces")
    )
    replicated_df = table.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "piece"]).drop("piece")


class BloomFilter:
    """A fixed-size Bloom filter over the single column of ``keys``, used to split a table without shuffling it.

    It has no false negatives, even for null keys. False positives increase as it fills, so an exact check must follow.
    """

    def __init__(self, keys: DataFrame):
        word_index, mask = self._address(keys[0])
        words_df = keys.groupBy(word_index.alias("word")).agg(
            F.bit_or(mask).alias("bits")
        )
        self._words = materialize(words_df, "sieve")

    @staticmethod
    def _address(key: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return F.pmod(key_hash, F.lit(SIEVE_WORDS)), functools.reduce(
            lambda a, b: a.bitwiseOR(b), masks
        )

    def _join(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        word_index, mask = self._address(F.col(f"sifted.{key}"))
        might_contain = (F.col("sieve.word") == word_index) & (
            F.col("sieve.bits").bitwiseAND(mask) == mask
        )
        return rows.alias("sifted").join(
            F.broadcast(self._words.alias("sieve")), might_contain, how
        )

    def maybe_listed(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the ``rows`` whose ``key`` might be in the filter, including false positives."""
        return self._join(rows, key, "left_semi")

    def unlisted(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the ``rows`` whose ``key`` is definitely not in the filter: the complement of ``maybe_listed``."""
        return self._join(rows, key, "left_anti")


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, key: str, size: int, total_rows: int) -> DataFrame:
    """Sample the ``size`` rows whose unique ``key`` hashes lowest. Only about twice that many rows are sorted."""
    random_value = uniform(key, F.lit("sample"))
    return (
        rows.filter(random_value * total_rows < 2 * size + 32)
        .orderBy(random_value, key)
        .limit(size)
    )


def fold(doc_id: str, num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``. A null id counts as empty."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % num_folds


def row_number() -> Column:
    """Return a unique ``row`` id, which is stable once its table has been materialized."""
    return F.monotonically_increasing_id().alias("row")


def carried(rows: DataFrame) -> Column:
    """Pack all columns except ``text`` into a struct, so their names cannot collide with an operator's own columns."""
    escaped_names = (name.replace("`", "``") for name in rows.columns if name != "text")
    return F.struct(*(f"`{name}`" for name in escaped_names)).alias("carried")


def with_passthrough_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Select the columns packed by ``carried``, followed by ``results``, which replace columns of the same name."""
    passthrough_cols = (
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in results
    )
    return rows.select(
        *(F.col("carried")[name].alias(name) for name in passthrough_cols),
        *(value.alias(name) for name, value in results.items()),
    )
