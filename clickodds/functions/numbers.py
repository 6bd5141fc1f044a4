"""Column expressions for rounding, unsigned integer overflow and key hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_HASH_BUCKETS = 2**26


def fast_round(value: Column, decimals: int) -> Column:
    """Round a double without the per-value decimal conversion of ``round``. Never returns -0."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def wrap_unsigned(value: Column, bits: int) -> Column:
    """Wrap the value to the range of an unsigned integer of the given bit width."""
    return F.pmod(value, F.lit(2**bits)).cast("int" if bits < 32 else "bigint")


def overflows_unsigned(value: Column, bits: int) -> Column:
    return ~value.between(0, 2**bits - 1)


def concat_key(*columns: str) -> Column:
    """Build a composite key from the columns' decimal strings, separated by underscores."""
    return F.concat_ws("_", *columns)


def hash_bucket(key: Column, num_buckets: int = DEFAULT_HASH_BUCKETS) -> Column:
    """Hash the key to a bucket from 0 to ``num_buckets - 1``, deterministically across runs."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))
