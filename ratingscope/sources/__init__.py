"""Readers and writers for the ratings service tables."""

from ratingscope.sources.tables import (
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    RATING_UPDATES_SCHEMA,
    read_movies,
    read_ratings,
    read_rating_updates,
)
from ratingscope.sources.sinks import write_table

__all__ = [
    "MOVIES_SCHEMA", "RATINGS_SCHEMA", "RATING_UPDATES_SCHEMA",
    "read_movies", "read_ratings", "read_rating_updates", "write_table",
]
