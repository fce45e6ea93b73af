"""Hash functions for MinHash LSH, random projection LSH and key salting."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML MinHashLSH's modulus and default JVM seed, and our default number of hash tables.
MINHASH_PRIME = 2038074743
MINHASH_SEED = 328749633
N_TABLES = 5


def minhash_coefficients(n_tables: int = N_TABLES) -> list[tuple[int, int]]:
    """Return (a, b) for each hash table, matching Spark ML's MinHashLSH with its default seed."""
    random_ints = _java_random_ints(MINHASH_SEED, MINHASH_PRIME - 1)
    return [(1 + next(random_ints), next(random_ints)) for _ in range(n_tables)]


def item_hashes(item_col: str, n_tables: int = N_TABLES) -> list[Column]:
    """Compute ``((1 + item) * a + b) mod prime`` per table, without overflow for any 64-bit id."""
    prime = F.lit(MINHASH_PRIME)
    reduced_id = F.pmod(F.col(item_col).cast("long"), prime) + 1
    return [(reduced_id * a + b) % prime for a, b in minhash_coefficients(n_tables)]


def projection_bucket(projection: Column, bucket_length: float) -> Column:
    """Return the bucket index of a projection, or null if it overflows a 64-bit integer."""
    scaled = projection / bucket_length
    return F.when((scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled))


def hash_salt(n_salts: Column | int, *columns: Column | str) -> Column:
    """Return a salt in ``[0, n_salts)``. Hashing keeps it deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_salts)).cast("int")


def explode_salts(n_salts: Column | int) -> Column:
    """Generate one row for each salt in ``[0, n_salts)``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_salts).cast("int") - 1))


def _java_random_ints(seed: int, bound: int) -> Iterator[int]:
    """Yield the sequence specified by ``java.util.Random.nextInt`` for a bound above 2 ** 30."""
    multiplier = 0x5DEECE66D
    state = seed ^ multiplier
    while True:
        state = (state * multiplier + 11) % 2**48
        if state >> 17 < bound:
            yield state >> 17
