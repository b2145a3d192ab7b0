"""Column expressions shared by the operators; all are built-in Spark functions."""

from ratingscope.functions.hashing import key_hash, unit_uniform, HASH_SCALE
from ratingscope.functions.validation import HALF_STARS, is_half_star, is_valid_rating_row
from ratingscope.functions.genres import genre_labels, distinct_genre_labels

__all__ = [
    "key_hash", "unit_uniform", "HASH_SCALE",
    "HALF_STARS", "is_half_star", "is_valid_rating_row",
    "genre_labels", "distinct_genre_labels",
]
