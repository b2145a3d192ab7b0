"""Portable, partition-independent pseudo-randomness.

Sampling, splitting and resampling must give the same rows whatever the
partitioning, on every run and in every engine.  ``rand(seed)`` depends on the
partition layout, so each random draw is instead derived from a text key:

    H(key) = the first 13 hexadecimal digits of MD5(key as UTF-8), as an integer

H fits in 52 bits, so ``H / 2**52`` is an exact double in [0, 1).  Keys join a
seed, a purpose and ids with colons, e.g. ``42:hide:<user_id>:<movie_id>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_DIGITS = 13
HASH_SCALE = float(2 ** 52)


def key_hash(*parts) -> Column:
    """H of the colon-joined parts; strings are literals, Columns are rendered in decimal."""
    pieces = [p.cast("string") if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    text = F.concat_ws(":", *pieces)
    return F.conv(F.substring(F.md5(text), 1, HASH_DIGITS), 16, 10).cast("bigint")


def unit_uniform(*parts) -> Column:
    """A uniform draw in [0, 1) from the key's hash."""
    return key_hash(*parts).cast("double") / F.lit(HASH_SCALE)


def python_key_hash(*parts) -> int:
    """The same hash computed in Python, for checks on small inputs."""
    import hashlib

    text = ":".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:HASH_DIGITS], 16)
