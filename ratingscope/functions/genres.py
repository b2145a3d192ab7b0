"""Genre label expressions.

A movie's labels are its ``genres`` text split at every ``|``, exactly as
stored: case, spaces and empty pieces matter.  A missing ``genres`` value is
treated as the empty text, which yields the single label ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern that splits at a literal pipe (split() takes a regular expression).
PIPE = r"\|"


def genre_labels(genres: Column) -> Column:
    """Array of labels, one per occurrence; null genres give ``['']``."""
    return F.split(F.coalesce(genres, F.lit("")), PIPE, -1)


def distinct_genre_labels(genres: Column) -> Column:
    """Array of the distinct labels of a movie."""
    return F.array_distinct(genre_labels(genres))


def genre_text(genres: Column) -> Column:
    """Space-separated text form used for text features; null genres give ''."""
    return F.translate(F.coalesce(genres, F.lit("")), "|", " ")
