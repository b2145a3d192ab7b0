"""Ratings analytics and content-based movie recommendation on Apache Spark.

The library turns a ratings log, a rating change feed and a genre-tagged movie
catalog into cleaned rating tables, descriptive statistics, TF-IDF genre
features, similarity-weighted rating predictions, favourite-genre
recommendations and their evaluation (MAE, bootstrap intervals, a random-guess
test and hold-out hit rate).  Every operator is a DataFrame -> DataFrame
function that processes all users at once, so Catalyst plans the work and the
cluster shares it.
"""

from ratingscope.session import build_session, output_root

__all__ = ["build_session", "output_root"]
