"""Merging the rating change feed into the current ratings.

A change message corrects a rating, adds one or withdraws one (null rating).
Messages may arrive out of order, be delivered twice, be stale (stamped
before the rating they would replace) or compete with a rival stamped in the
same second.  The merge is a deterministic function of the set of distinct
valid messages, so arrival order does not matter and re-applying a feed
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.validation import is_half_star, is_valid_change
from ratingscope.operators.cleaning import CURRENT_RATINGS_SQL

_KEY = ["user_id", "movie_id"]


def valid_changes(updates: DataFrame) -> DataFrame:
    """Distinct change messages with a null (withdrawal) or half-star rating.

    Redelivered copies share their change_id and are identical, so one row
    per change_id remains.
    """
    return (
        updates.filter(is_valid_change(F.col("rating")))
        .dropDuplicates(["change_id"])
        .select("change_id", "user_id", "movie_id", "rating", "changed_at")
    )


def merge_changes(base: DataFrame, changes: DataFrame, base_time: str = "rated_at") -> DataFrame:
    """Apply distinct valid ``changes`` to ``base`` (one row per pair) and keep the winners.

    Per (user, movie) the candidates are the base row and its changes; the
    latest time wins (a missing base time is earliest), on equal time a change
    beats the base row and a higher change_id beats a lower one.  A winning
    withdrawal removes the pair.  One shuffle on (user_id, movie_id) and an
    aggregate of a packed struct; every group is one pair.
    """
    candidates = base.select(*_KEY, "rating", F.col(base_time).alias("updated_at"), F.lit(None).cast("bigint").alias("change_id"))
    changes = changes.select(*_KEY, "rating", F.col("changed_at").alias("updated_at"), "change_id")
    return latest_version(candidates.unionByName(changes)).filter(F.col("rating").isNotNull()).drop("change_id")


def latest_version(versions: DataFrame, *dealt_by: str) -> DataFrame:
    """The winning version of each (user, movie), a withdrawal included (rating, updated_at, change_id).

    ``change_id`` is null for a rating that came from the log.  The result does
    not depend on order, so versions may be merged in any pieces.  Versions
    ``dealt_by`` columns that are the same for all of a pair stay where they are, and come
    out in the order of these columns, so that writing them by bucket needs no other sort.
    """
    key = [*dealt_by, *_KEY]
    order = F.struct(
        F.col("updated_at").isNotNull().alias("has_t"), F.col("updated_at").alias("t"),
        F.col("change_id").isNotNull().alias("is_change"), F.coalesce("change_id", F.lit(-1)).alias("cid"), "rating", "change_id")
    return versions.groupBy(*key).agg(F.max(order).alias("_w")).select(
        *_KEY, F.col("_w.rating").alias("rating"), F.col("_w.t").alias("updated_at"), F.col("_w.change_id").alias("change_id"),
        *dealt_by)


def apply_rating_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The current ratings after the change feed: user_id, movie_id, rating, updated_at."""
    return merge_changes(current, valid_changes(updates))


def change_feed_quality(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Counts of messages, redeliveries, invalid values, withdrawals, stale changes and new pairs."""
    # One row per change_id with its number of copies; copies are identical.
    distinct = updates.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("user_id").alias("user_id"), F.first("movie_id").alias("movie_id"),
        F.first("rating").alias("rating"), F.first("changed_at").alias("changed_at"))
    base = current.select(*_KEY, F.col("rated_at").alias("_base_t"), F.lit(True).alias("_known"))
    valid = is_valid_change(F.col("rating"))
    flagged = distinct.join(base, _KEY, "left")
    return flagged.agg(
        F.sum("_copies").alias("_messages"),
        F.count(F.lit(1)).alias("_changes"),
        F.count_if(F.col("rating").isNotNull() & ~is_half_star(F.col("rating"))).alias("n_invalid"),
        F.count_if(F.col("rating").isNull()).alias("n_withdrawals"),
        F.count_if(valid & F.col("_base_t").isNotNull() & (F.col("_base_t") > F.col("changed_at"))).alias("n_stale"),
        F.count_if(valid & F.col("_known").isNull()).alias("n_new_pairs"),
    ).select(
        F.coalesce(F.col("_messages"), F.lit(0)).cast("bigint").alias("n_messages"),
        (F.coalesce(F.col("_messages"), F.lit(0)) - F.col("_changes")).cast("bigint").alias("n_redelivered"),
        "n_invalid", "n_withdrawals", "n_stale", "n_new_pairs")


def rating_history(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every (user, movie) rating from the log and the feed, with validity intervals.

    Events are ordered by time (missing first), log rows before feed rows at
    equal time, log rows by rating, feed rows by change_id.  Each event with a
    rating opens a version that the next event closes; a withdrawal opens
    none.  The window groups are single pairs.
    """
    log = (
        ratings.filter(F.col("movie_id").isNotNull() & is_half_star(F.col("rating")))
        .select(*_KEY, "rating", "rated_at").distinct()
        .select(*_KEY, "rating", F.col("rated_at").alias("_t"), F.lit("ratings").alias("source"),
                F.lit(None).cast("bigint").alias("change_id"), F.lit(0).alias("_src"))
    )
    feed = valid_changes(updates).select(
        *_KEY, "rating", F.col("changed_at").alias("_t"), F.lit("update").alias("source"),
        "change_id", F.lit(1).alias("_src"))
    events = log.unionByName(feed)
    order = Window.partitionBy(*_KEY).orderBy(
        F.col("_t").asc_nulls_first(), "_src",
        F.when(F.col("_src") == 0, F.col("rating")).asc_nulls_first(), F.col("change_id").asc_nulls_first())
    versions = events.withColumn("valid_to", F.lead("_t").over(order))
    return versions.filter(F.col("rating").isNotNull()).select(
        *_KEY, "rating", F.col("_t").alias("valid_from"), "valid_to", "source", "change_id")


# DuckDB statements stating the same results; used to test the plans above.
_VALID_CHANGES = """
SELECT DISTINCT change_id, user_id, movie_id, rating, changed_at FROM rating_updates
WHERE rating IS NULL OR rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

APPLY_RATING_UPDATES_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}), c AS ({_VALID_CHANGES}),
cand AS (SELECT user_id, movie_id, rating, rated_at AS t, 0 AS is_change, -1 AS cid FROM r
         UNION ALL
         SELECT user_id, movie_id, rating, changed_at, 1, change_id FROM c),
w AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY t DESC NULLS LAST, is_change DESC, cid DESC) AS rn FROM cand)
SELECT user_id, movie_id, rating, t AS updated_at FROM w WHERE rn = 1 AND rating IS NOT NULL
"""

CHANGE_FEED_QUALITY_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}),
d AS (SELECT DISTINCT change_id, user_id, movie_id, rating, changed_at FROM rating_updates),
v AS (SELECT d.*, r.rated_at, r.user_id IS NOT NULL AS known,
             d.rating IS NULL OR d.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AS valid
      FROM d LEFT JOIN r USING (user_id, movie_id))
SELECT (SELECT count(*) FROM rating_updates) AS n_messages,
       (SELECT count(*) FROM rating_updates) - (SELECT count(DISTINCT change_id) FROM rating_updates) AS n_redelivered,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT valid) AS n_invalid,
       count(*) FILTER (WHERE rating IS NULL) AS n_withdrawals,
       count(*) FILTER (WHERE valid AND rated_at IS NOT NULL AND rated_at > changed_at) AS n_stale,
       count(*) FILTER (WHERE valid AND NOT known) AS n_new_pairs
FROM v
"""

RATING_HISTORY_SQL = f"""
WITH c AS ({_VALID_CHANGES}),
l AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
      WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
e AS (SELECT user_id, movie_id, rating, rated_at AS t, 'ratings' AS source, NULL::BIGINT AS change_id, 0 AS src FROM l
      UNION ALL
      SELECT user_id, movie_id, rating, changed_at, 'update', change_id, 1 FROM c),
o AS (SELECT *, lead(t) OVER (PARTITION BY user_id, movie_id
                              ORDER BY t NULLS FIRST, src, CASE WHEN src = 0 THEN rating END NULLS FIRST,
                                       change_id NULLS FIRST) AS valid_to FROM e)
SELECT user_id, movie_id, rating, t AS valid_from, valid_to, source, change_id FROM o WHERE rating IS NOT NULL
"""

MOVIE_STATS_AFTER_UPDATES_SQL = f"""
WITH u AS ({APPLY_RATING_UPDATES_SQL})
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings,
       movie_id IN (SELECT movie_id FROM movies) AS in_catalog
FROM u GROUP BY movie_id
"""
