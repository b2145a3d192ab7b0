"""Favourite-genre recommendations.

For a user the candidates are eligible movies (mean rating and vote count
over active users both at or above thresholds) that carry one of the user's
favourite genres and that the user has not rated.  They are ordered by the
movie's mean rating, then id, and the first ``top_k`` are kept.  Genre
preference filters; it does not reorder.

The naive plan joins every user with every eligible movie of each favourite
genre, which approaches users x catalog on a few hot labels.  Instead every
eligible movie gets its place in the one order that every user uses.  A user
needs at most the first ``top_k + s`` places of a favourite genre, where ``s``
bounds how many of that genre's movies the user has already rated; the user's
own genre count is such a bound.  So a genre's list is as short as its keenest
user needs, it goes to the users as an array of places, and the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.genres import distinct_genre_labels
from ratingscope.functions.indexing import by_user, with_row_index
from ratingscope.operators.describe import movie_stats
from ratingscope.operators.cleaning import ACTIVE_USER_RATINGS_SQL, CURRENT_RATINGS_SQL
from ratingscope.operators.genres import MIN_COUNT, TOP_N_GENRES, genre_profile, genre_ratings, top_genres
from ratingscope.operators.sampling import HOLDOUT_SPLIT_SQL
from ratingscope.session import checkpoint_dir, fresh_subdir
from ratingscope.sources.sinks import write_table

MIN_RATING = 3.5
MIN_VOTES = 20
TOP_K = 10
HOLDOUT_TOP_K = 500
# Places per row of a genre's list: short enough to read little beyond what a user needs.
LIST_PART = 128
# Places that are numbered by one task when movies are counted within a genre.
PLACES_PER_BLOCK = 2 ** 16
# Low bits of a place in ``PlaceLists``, which name the movie's title; as many rows may be placed.
TITLE_BITS = 31


def eligible_movies(stats: DataFrame, movies: DataFrame, min_rating: float = MIN_RATING,
                    min_votes: int = MIN_VOTES) -> DataFrame:
    """Catalog movies whose mean and vote count reach both thresholds (inclusive)."""
    good = stats.filter((F.col("avg_rating") >= F.lit(min_rating)) & (F.col("num_ratings") >= F.lit(min_votes)))
    return movies.join(good, "movie_id").select("movie_id", "title", "genres", "avg_rating", "num_ratings")


def best_first(eligible: DataFrame) -> DataFrame:
    """Eligible movies with their ``place`` in one common order, best first, from 0; they are written once."""
    ordered = eligible.withColumn("_order", F.struct(-F.col("avg_rating"), "movie_id"))
    return with_row_index(ordered, "_order", "place").drop("_order")


def genre_positions(ordered: DataFrame) -> DataFrame:
    """Each movie's position within each of its distinct labels, in the order of ``best_first``.

    One row per (genre, movie).  Movies are numbered within blocks of places
    and shifted by the genre's movies in the blocks before, so that no task
    holds all movies of a genre.
    """
    labelled = ordered.select(
        "movie_id", "avg_rating", "place", F.floor(F.col("place") / PLACES_PER_BLOCK).alias("_block"),
        F.explode(distinct_genre_labels(F.col("genres"))).alias("genre"))
    before = Window.partitionBy("genre").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = labelled.groupBy("genre", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "genre", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_block = F.row_number().over(Window.partitionBy("genre", "_block").orderBy("place"))
    return labelled.withColumn("_in_block", in_block).join(offsets, ["genre", "_block"]).select(
        "genre", "movie_id", "avg_rating", (F.col("_offset") + F.col("_in_block")).cast("int").alias("pos"))


def rank_per_user(candidates: DataFrame, top_k: int) -> DataFrame:
    """Keep each user's first ``top_k`` candidates by (avg_rating desc, movie_id asc), ranked from 1."""
    order = Window.partitionBy("user_id").orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc())
    return candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.lit(top_k))


def recommend_from_favourites(active: DataFrame, movies: DataFrame, top_n_genres: int = TOP_N_GENRES,
                              min_rating: float = MIN_RATING, min_votes: int = MIN_VOTES,
                              top_k: int = TOP_K, min_count: int = MIN_COUNT) -> DataFrame:
    """Every active user's ``top_k`` unseen eligible movies from their favourite genres."""
    eligible = eligible_movies(movie_stats(active), movies, min_rating, min_votes)
    favourites = top_genres(genre_profile(genre_ratings(active), min_count), top_n_genres)
    return best_unseen(favourites, active, eligible, top_k)


def best_unseen(favourites: DataFrame, rated: DataFrame, eligible: DataFrame, top_k: int = TOP_K,
                partitions: int | None = None) -> DataFrame:
    """Each user's ``top_k`` best eligible movies of their ``favourites`` that are not among their ``rated`` ones.

    Titles and genres join the final lists only.
    """
    lists = favourites.select("user_id", "genre", (F.lit(top_k) + F.col("num_ratings")).alias("depth"))
    lists = write_table(lists, fresh_subdir(checkpoint_dir(rated.sparkSession), "favourites"), "genres")
    return place_lists(lists, rated, eligible, None, top_k, partitions).rows("genres").select(
        "user_id", "rank", "movie_id", "title", "genres", "avg_rating", "num_ratings")


def recommend_to_everyone(current: DataFrame, movies: DataFrame, eligible: DataFrame, top_n_genres: int = TOP_N_GENRES,
                          top_k: int = TOP_K, min_count: int = MIN_COUNT) -> DataFrame:
    """``top_k`` unseen eligible movies for every user, from their favourite genres or else the best-rated ones.

    The eligible movies are numbered once per label and once over all.  The
    numbers of the movies that a user has seen are few, and the first numbers
    missing among them are the recommendations, so no user is joined with more
    movies than they have rated or get recommended.
    """
    rated = current.join(movies.select("movie_id", "title", "genres"), "movie_id").select(
        "user_id", "movie_id", "rating", "title", "genres")
    liked = top_genres(genre_profile(genre_ratings(rated), min_count), top_n_genres).select("user_id", "genre")
    ordered = best_first(eligible)
    found = first_unseen(liked, current, genre_positions(ordered), top_k).withColumn("source", F.lit("favourites"))
    others = current.select("user_id").distinct().join(found.select("user_id"), "user_id", "left_anti")
    rest = first_unseen(others.withColumn("genre", F.lit("")), current, overall_positions(ordered), top_k)
    ranked = rank_per_user(found.unionByName(rest.withColumn("source", F.lit("overall"))), top_k)
    return ranked.drop("avg_rating").join(ordered, "movie_id").select(
        "user_id", "rank", "movie_id", "title", "avg_rating", "num_ratings", "source")


def overall_positions(ordered: DataFrame) -> DataFrame:
    """Each movie's position among all of them, in the order of ``best_first``, as one list named ''."""
    return ordered.select(F.lit("").alias("genre"), "movie_id", "avg_rating", (F.col("place") + 1).cast("int").alias("pos"))


def first_unseen(lists: DataFrame, rated: DataFrame, positions: DataFrame, top_k: int) -> DataFrame:
    """The first ``top_k`` movies of each user's ``lists`` (user_id, genre) that the user has not rated, each once."""
    seen = rated.select("user_id", "movie_id").join(positions.select("movie_id", "genre", "pos"), "movie_id")
    seen = lists.join(seen, ["user_id", "genre"], "left").groupBy("user_id", "genre").agg(F.collect_list("pos").alias("_seen"))
    open_places = F.array_except(F.sequence(F.lit(1), F.size("_seen") + top_k), "_seen")
    found = seen.select("user_id", "genre", F.explode(F.slice(open_places, 1, top_k)).alias("pos")).join(positions, ["genre", "pos"])
    return found.select("user_id", "genre", "movie_id", "avg_rating").dropDuplicates(["user_id", "movie_id"])


def held_out_candidates(split: DataFrame, stats: DataFrame, movies: DataFrame, min_rating: float = MIN_RATING,
                        min_votes: int = MIN_VOTES) -> DataFrame:
    """Each user's own test movies that are eligible by ``stats`` (_sum, _n per movie) without the user's rating."""
    tests = split.filter(F.col("is_test")).select("user_id", "movie_id", F.col("rating").alias("_r"))
    return (
        tests.join(stats, "movie_id")
        .select("user_id", "movie_id",
                F.try_divide(F.col("_sum") - F.col("_r"), (F.col("_n") - 1).cast("double")).alias("avg_rating"),
                (F.col("_n") - 1).alias("num_ratings"))
        .filter((F.col("avg_rating") >= F.lit(min_rating)) & (F.col("num_ratings") >= F.lit(min_votes)))
        .join(movies.select("movie_id", "title", "genres"), "movie_id")
    )


@dataclass(frozen=True)
class PlaceLists:
    """Recommendations as one array of places per user, best first.

    A place stands for a row of ``placed``: a movie with its statistics, or a
    movie with those that hold for one user (user_id).  Places ascend in the
    order of recommendation, and their low bits name the title, so lists can
    be searched for a movie or a title without looking anything up.
    """

    per_user: DataFrame
    placed: DataFrame

    def rows(self, *more: str) -> DataFrame:
        """One row per user and recommended movie, with ``more`` columns of the placed movies."""
        ranks = self.per_user.select("user_id", F.posexplode("places").alias("rank", "place"))
        return ranks.join(self.placed.drop("user_id"), "place").select(
            "user_id", (F.col("rank") + 1).alias("rank"), "movie_id", "title", "avg_rating", "num_ratings", *more)


def title_name(place: F.Column) -> F.Column:
    """The number that all places of one title share; 0 without a title."""
    return place.bitwiseAND(F.lit(2 ** TITLE_BITS - 1))


def holdout_recommendations(split: DataFrame, active: DataFrame, movies: DataFrame, **settings) -> DataFrame:
    """The lists of ``holdout_lists`` with one row per user and movie."""
    return holdout_lists(split, active, movies, **settings).rows()


def holdout_lists(split: DataFrame, active: DataFrame, movies: DataFrame,
                  top_n_genres: int = TOP_N_GENRES, min_rating: float = MIN_RATING,
                  min_votes: int = MIN_VOTES, top_k: int = HOLDOUT_TOP_K,
                  min_count: int = MIN_COUNT, partitions: int | None = None) -> PlaceLists:
    """For each split user, the recommendations computed as if only that user's test rows were unknown.

    With S and N an item's rating sum and count over all active ratings, user
    u sees S / N for items it never rated and (S - r) / (N - 1) for its own
    test items; items in its training rows are seen.  So one pass over global
    statistics plus a per-user adjustment of the test items replaces
    recomputing the statistics once per user.  Favourite genres come from u's
    training rows.
    """
    stats = active.groupBy("movie_id").agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    global_stats = stats.select("movie_id", (F.col("_sum") / F.col("_n")).alias("avg_rating"),
                                F.col("_n").alias("num_ratings"))
    eligible = eligible_movies(global_stats, movies, min_rating, min_votes)

    train = split.filter(~F.col("is_test")).join(movies.select("movie_id", "title", "genres"), "movie_id")
    favourites = top_genres(genre_profile(genre_ratings(by_user(train, partitions)), min_count), top_n_genres)
    n_test = split.filter(F.col("is_test")).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n_test"))
    favourites = write_table(favourites.join(n_test, "user_id", "left"),
                             fresh_subdir(checkpoint_dir(split.sparkSession), "favourites"), "genres")

    adjusted = held_out_candidates(split, stats, movies, min_rating, min_votes)
    in_favourite = (
        adjusted.select("user_id", "movie_id", F.explode(distinct_genre_labels(F.col("genres"))).alias("genre"))
        .join(favourites.select("user_id", "genre"), ["user_id", "genre"], "left_semi")
        .select("user_id", "movie_id").distinct()
    )
    held = adjusted.join(in_favourite, ["user_id", "movie_id"], "left_semi")

    # Items the user never rated stand at their global statistics, and a depth of top_k and all rated ones reaches them.
    depth = F.lit(top_k) + F.col("num_ratings") + F.coalesce(F.col("_n_test"), F.lit(0))
    return place_lists(favourites.select("user_id", "genre", depth.alias("depth")), split, eligible, held, top_k, partitions)


def best_places(lists: DataFrame, rated: DataFrame, eligible: DataFrame, held: DataFrame, top_k: int) -> DataFrame:
    """The lists of ``place_lists`` with one row per user and movie."""
    return place_lists(lists, rated, eligible, held, top_k).rows()


def place_lists(lists: DataFrame, rated: DataFrame, eligible: DataFrame, held: DataFrame | None, top_k: int,
                partitions: int | None = None) -> PlaceLists:
    """Each user's ``top_k`` best movies among ``held`` and the unrated ones of their ``lists`` (user_id, genre, depth).

    ``held`` has movies of single users (user_id) with statistics of their own, if any.
    All movies get their place in one common order, so that a list is an array
    of numbers: a genre's places are cut into parts, a user meets the parts
    that reach down to ``depth``, and titles are looked up for final lists only.
    """
    everyone = eligible.withColumn("user_id", F.lit(None).cast("bigint"))
    ordered = (everyone if held is None else everyone.unionByName(held)).withColumn("_order", F.struct(-F.col("avg_rating"), "movie_id", "user_id"))
    ordered = with_row_index(ordered, "_order", "place").drop("_order")
    # A title is named by its first place.
    names = ordered.filter(F.col("title").isNotNull()).groupBy("title").agg((F.min("place") + 1).alias("_name"))
    ordered = ordered.join(names, "title", "left").withColumn(
        "place", F.shiftleft("place", TITLE_BITS) + F.coalesce("_name", F.lit(0))).drop("_name")
    ordered = write_table(ordered, fresh_subdir(checkpoint_dir(rated.sparkSession), "places"), "movies")
    shared = ordered.filter(F.col("user_id").isNull()).select("movie_id", "genres", "place")

    part = lambda position: F.floor((position - 1) / LIST_PART)
    in_genre = Window.partitionBy("genre").orderBy("place")
    parts = (
        shared.select("place", F.explode(distinct_genre_labels(F.col("genres"))).alias("genre"))
        .withColumn("part", part(F.row_number().over(in_genre)))
        .groupBy("genre", "part").agg(F.collect_list("place").alias("_places"))
    )
    reached = by_user(lists, partitions).select(
        "user_id", "genre", F.explode(F.sequence(F.lit(0).cast("bigint"), part(F.col("depth")))).alias("part"))
    # As few places as the deepest list of each genre has, so they go to the users and no list is shuffled.
    deepest = lists.groupBy("genre").agg(part(F.max("depth")).alias("_deepest"))
    parts = F.broadcast(parts.join(deepest, "genre").filter(F.col("part") <= F.col("_deepest")).drop("_deepest"))
    reached = reached.join(parts, ["genre", "part"], "left").groupBy("user_id").agg(
        F.flatten(F.collect_list("_places")).alias("_places"))
    seen = rated.select("user_id", "movie_id").join(shared.select("movie_id", F.col("place").alias("_seen")), "movie_id")
    own = ordered.filter(F.col("user_id").isNotNull()).select("user_id", F.col("place").alias("_own"))
    known = by_user(seen.select("user_id", "_seen").unionByName(own, allowMissingColumns=True), partitions).groupBy(
        "user_id").agg(F.collect_list("_seen").alias("_seen"), F.collect_list("_own").alias("_own"))

    or_none = lambda places: F.coalesce(F.col(places), F.array().cast("array<bigint>"))
    best = F.sort_array(F.concat(F.array_except("_places", or_none("_seen")), or_none("_own")))
    found = reached.join(known, "user_id", "left").select("user_id", F.slice(best, 1, top_k).alias("places"))
    return PlaceLists(found, ordered)


def genre_top_movies(eligible: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Per label, the best ``top_k`` eligible movies by (avg_rating desc, movie_id asc)."""
    labelled = eligible.select("*", F.explode(distinct_genre_labels(F.col("genres"))).alias("genre"))
    order = Window.partitionBy("genre").orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc())
    return labelled.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.lit(top_k)).select(
        "genre", "rank", "movie_id", "title", "avg_rating", "num_ratings")


def recommendation_coverage(active: DataFrame, recommendations: DataFrame, eligible: DataFrame) -> DataFrame:
    """Active users, users served, distinct movies recommended, eligible movies and coverage."""
    null = F.lit(None).cast("bigint")
    rows = (
        active.select(F.col("user_id").alias("_active"), null.alias("_served"), null.alias("_rec"), null.alias("_elig"))
        .unionByName(recommendations.select(null.alias("_active"), F.col("user_id").alias("_served"),
                                            F.col("movie_id").alias("_rec"), null.alias("_elig")))
        .unionByName(eligible.select(null.alias("_active"), null.alias("_served"), null.alias("_rec"),
                                     F.col("movie_id").alias("_elig")))
    )
    counts = rows.agg(
        F.count_distinct("_active").alias("n_active"),
        F.count_distinct("_served").alias("n_served"),
        F.count_distinct("_rec").alias("n_recommended"),
        F.count_distinct("_elig").alias("n_eligible"),
    )
    return counts.select(
        "n_active", "n_served", "n_recommended", "n_eligible",
        F.try_divide(F.col("n_recommended").cast("double"), F.col("n_eligible").cast("double")).alias("coverage"),
    )


# DuckDB statements stating the same results in the plain form (every
# candidate of every favourite genre, statistics recomputed per user); used to
# test the bounded plans above.
_ELIGIBLE_CTES = f"""
a AS ({ACTIVE_USER_RATINGS_SQL}),
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings FROM a GROUP BY movie_id),
elig AS (SELECT m.movie_id, m.title, m.genres, s.avg_rating, s.num_ratings
         FROM movies m JOIN stats s USING (movie_id) WHERE s.avg_rating >= 3.5 AND s.num_ratings >= 20)
"""

ELIGIBLE_MOVIES_SQL = f"WITH {_ELIGIBLE_CTES} SELECT * FROM elig"

_FAVOURITE_CTES = """
g AS (SELECT user_id, movie_id, rating, unnest(string_split(coalesce(genres, ''), '|')) AS genre
      FROM a WHERE title IS NOT NULL),
p AS (SELECT user_id, genre, count(*) AS num_ratings, avg(rating) AS avg_rating
      FROM g GROUP BY user_id, genre HAVING count(*) >= 10),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, genre) AS rank
                     FROM p) WHERE rank <= 3)
"""

FAVORITE_GENRE_RECOMMENDATIONS_SQL = f"""
WITH {_ELIGIBLE_CTES}, {_FAVOURITE_CTES},
lab AS (SELECT DISTINCT movie_id, genre FROM
        (SELECT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS genre FROM elig)),
cand AS (SELECT DISTINCT t.user_id, lab.movie_id FROM t JOIN lab USING (genre)
         WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.user_id = t.user_id AND a.movie_id = lab.movie_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, genres, avg_rating, num_ratings FROM (
  SELECT c.user_id, e.*, row_number() OVER (PARTITION BY c.user_id ORDER BY e.avg_rating DESC, e.movie_id) AS rank
  FROM cand c JOIN elig e USING (movie_id)
) WHERE rank <= 10
"""

RECOMMENDATIONS_FOR_ALL_USERS_SQL = f"""
WITH {_ELIGIBLE_CTES}, r AS ({CURRENT_RATINGS_SQL}),
g AS (SELECT user_id, rating, unnest(string_split(coalesce(genres, ''), '|')) AS genre FROM r JOIN movies USING (movie_id)),
p AS (SELECT user_id, genre, avg(rating) AS avg_rating FROM g GROUP BY user_id, genre HAVING count(*) >= 10),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, genre) AS rank
                     FROM p) WHERE rank <= 3),
lab AS (SELECT DISTINCT movie_id, genre FROM
        (SELECT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS genre FROM elig)),
cand AS (SELECT u.user_id, e.*, EXISTS (SELECT 1 FROM t JOIN lab USING (genre)
                                        WHERE t.user_id = u.user_id AND lab.movie_id = e.movie_id) AS liked
         FROM (SELECT DISTINCT user_id FROM r) u CROSS JOIN elig e
         WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.user_id AND r.movie_id = e.movie_id)),
best AS (SELECT *, bool_or(liked) OVER (PARTITION BY user_id) AS has_liked FROM cand)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, num_ratings, source FROM (
  SELECT *, CASE WHEN has_liked THEN 'favourites' ELSE 'overall' END AS source,
         row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, movie_id) AS rank
  FROM best WHERE liked OR NOT has_liked
) WHERE rank <= 10
"""

GENRE_TOP_MOVIES_SQL = f"""
WITH {_ELIGIBLE_CTES},
lab AS (SELECT DISTINCT movie_id, genre FROM
        (SELECT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS genre FROM elig))
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, num_ratings FROM (
  SELECT lab.genre, e.*, row_number() OVER (PARTITION BY lab.genre ORDER BY e.avg_rating DESC, e.movie_id) AS rank
  FROM lab JOIN elig e USING (movie_id)
) WHERE rank <= 10
"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH {_ELIGIBLE_CTES}, r AS ({FAVORITE_GENRE_RECOMMENDATIONS_SQL})
SELECT (SELECT count(DISTINCT user_id) FROM a) AS n_active,
       (SELECT count(DISTINCT user_id) FROM r) AS n_served,
       (SELECT count(DISTINCT movie_id) FROM r) AS n_recommended,
       (SELECT count(*) FROM elig) AS n_eligible,
       CASE WHEN (SELECT count(*) FROM elig) = 0 THEN NULL
            ELSE (SELECT count(DISTINCT movie_id) FROM r)::DOUBLE / (SELECT count(*) FROM elig) END AS coverage
"""

HOLDOUT_RECOMMENDATIONS_SQL = f"""
WITH {_ELIGIBLE_CTES},
s AS ({HOLDOUT_SPLIT_SQL}),
tot AS (SELECT movie_id, sum(rating) AS s, count(*) AS n FROM a GROUP BY movie_id),
train AS (SELECT s.user_id, s.movie_id, s.rating, a.title, a.genres FROM s JOIN a USING (user_id, movie_id)
          WHERE NOT s.is_test),
g AS (SELECT user_id, movie_id, rating, unnest(string_split(coalesce(genres, ''), '|')) AS genre
      FROM train WHERE title IS NOT NULL),
p AS (SELECT user_id, genre, count(*) AS num_ratings, avg(rating) AS avg_rating
      FROM g GROUP BY user_id, genre HAVING count(*) >= 10),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, genre) AS rank
                     FROM p) WHERE rank <= 3),
lab AS (SELECT DISTINCT movie_id, genre FROM
        (SELECT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS genre FROM movies)),
cand AS (SELECT DISTINCT t.user_id, lab.movie_id FROM t JOIN lab USING (genre)
         WHERE NOT EXISTS (SELECT 1 FROM train WHERE train.user_id = t.user_id AND train.movie_id = lab.movie_id)),
seen_stats AS (
  SELECT c.user_id, c.movie_id, m.title,
         (tot.s - coalesce(x.rating, 0)) / (tot.n - CASE WHEN x.rating IS NULL THEN 0 ELSE 1 END) AS avg_rating,
         tot.n - CASE WHEN x.rating IS NULL THEN 0 ELSE 1 END AS num_ratings
  FROM cand c JOIN tot USING (movie_id) JOIN movies m USING (movie_id)
  LEFT JOIN (SELECT user_id, movie_id, rating FROM s WHERE is_test) x
         ON x.user_id = c.user_id AND x.movie_id = c.movie_id
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, num_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, movie_id) AS rank
  FROM seen_stats WHERE num_ratings >= 20 AND avg_rating >= 3.5
) WHERE rank <= 500
"""
