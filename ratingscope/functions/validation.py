"""Validation rules for ratings rows and change messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The half-star scale: the only valid rating values.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_half_star(rating: Column) -> Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0 (false for null)."""
    return F.coalesce(rating.isin(HALF_STARS), F.lit(False))


def is_valid_rating_row(movie_id: Column, rating: Column) -> Column:
    """A ratings row is usable when it names a movie and carries a half-star rating."""
    return movie_id.isNotNull() & is_half_star(rating)


def is_valid_change(rating: Column) -> Column:
    """A change message is usable when it withdraws (null) or sets a half-star rating."""
    return rating.isNull() | is_half_star(rating)


def rating_rejection_reason(movie_id: Column, rating: Column) -> Column:
    """The first reason a ratings row fails validation, or null when it is valid."""
    return (
        F.when(movie_id.isNull(), F.lit("null_movie"))
        .when(rating.isNull(), F.lit("null_rating"))
        .when(~is_half_star(rating), F.lit("bad_rating"))
    )
