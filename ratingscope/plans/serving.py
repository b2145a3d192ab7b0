"""The tables that other jobs read, kept current as the change feed is taken in.

``ratings``, ``movie_stats`` and ``recommendations`` change together, release by
release (``ratingscope.sources.releases``).  A batch of changes costs what it
touches:

* ratings are stored in buckets by user, and only buckets with a changed user
  are rewritten.  A withdrawn rating leaves its change behind, so that an older
  change that arrives later still loses;
* movie statistics take in the difference between the old and new ratings of
  the changed users;
* recommendations are computed again for changed users, and for those whose
  list a changed movie can reach.  Per user and favourite genre the last
  recommendation is kept; a movie that stood or now stands behind it in the
  order of the genre cannot alter the list.

Which change wins is decided by the changes themselves, never by their order of
arrival, so taking in a piece twice, or pieces cut anywhere, ends in the same
tables.  Titles and genres are those of the catalog; start a new set of tables
when genres of rated movies change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.operators import cleaning, recommend
from ratingscope.operators.describe import movie_stats
from ratingscope.functions.genres import distinct_genre_labels
from ratingscope.functions.indexing import by_user
from ratingscope.operators.genres import genre_profile, genre_ratings, top_genres
from ratingscope.operators.updates import latest_version, valid_changes
from ratingscope.session import checkpoint_dir, fresh_subdir
from ratingscope.sources.releases import Release, TableSet, table_changes
from ratingscope.sources.sinks import write_table

# Only buckets with a changed user are rewritten, so more of them mean less work for few changes, and more files.
BUCKETS = 64
PAIR = ["user_id", "movie_id"]
KEYS = {"ratings": PAIR, "movie_stats": ["movie_id"], "recommendations": PAIR}


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias("bucket")


def _half_stars(total: Column) -> Column:
    """A sum of ratings in half stars, which is a whole number, so that differences leave no residue."""
    return F.round(total * 2).cast("long")


def _differences(before: DataFrame, after: DataFrame, min_ratings: int, partitions: int | None = None) -> DataFrame:
    """By how much counts and sums per movie change when the ratings ``before`` become ``after``, over all and active users.

    A user's ratings are counted in each state on its own, so that no task sorts both together.  Then both states of a user
    meet in the same task, which sends on only what differs; they are dealt by user already, so this moves no rows.
    """
    active = F.count(F.lit(1)).over(Window.partitionBy("user_id")) >= min_ratings
    was, now = (by_user(rows, partitions).select("user_id", "movie_id", "rating", F.lit(sign).alias("sign"), active.alias("active"))
                for rows, sign in ((before, -1), (after, 1)))
    rows = by_user(was.union(now), partitions)
    half_stars = _half_stars(F.col("rating")) * F.col("sign")
    return rows.groupBy("movie_id").agg(
        F.sum("sign").alias("n"), F.sum(half_stars).alias("half_stars"),
        F.coalesce(F.sum(F.when(F.col("active"), F.col("sign"))), F.lit(0)).alias("active_n"),
        F.coalesce(F.sum(F.when(F.col("active"), half_stars)), F.lit(0)).alias("active_half_stars"))


def _adjusted(stats: DataFrame, differences: DataFrame, prefix: str = "") -> DataFrame:
    """Movie statistics with the ``differences`` of all users' ratings, or of those whose columns have a prefix."""
    totals = stats.select("movie_id", F.col("num_ratings").alias("n"),
                          _half_stars(F.col("avg_rating") * F.col("num_ratings")).alias("half_stars"))
    rows = totals.union(differences.select("movie_id", f"{prefix}n", f"{prefix}half_stars"))
    rows = rows.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("half_stars").alias("half_stars")).filter("n > 0")
    return rows.select("movie_id", (F.col("half_stars") / 2 / F.col("n")).alias("avg_rating"), F.col("n").alias("num_ratings"))


class ServingTables:
    """The published tables of one service, below one folder."""

    def __init__(self, spark: SparkSession, root: str, movies: DataFrame, min_ratings: int = cleaning.MIN_RATINGS,
                 buckets: int = BUCKETS, with_recommendations: bool = True, partitions: int | None = None):
        """``partitions`` is the number of tasks that a large ratings table needs, where the session's is too low for it."""
        self.partitions = partitions
        self.spark, self.tables, self.movies = spark, TableSet(spark, root), movies
        self.min_ratings, self.buckets, self.with_recommendations = min_ratings, buckets, with_recommendations

    def table(self, name: str, release: int | None = None) -> DataFrame:
        """``ratings``, ``movie_stats`` or ``recommendations`` as of a release, by default the current one."""
        rows = self.tables.read(name, release)
        return self._present(rows) if name == "ratings" else rows

    def new_messages(self, feed: DataFrame) -> DataFrame:
        """The messages behind the saved position.  Ids ascend in the feed, and copies sent again bring nothing new."""
        position = self.tables.release().position
        return feed if position is None else feed.filter(F.col("change_id") > position)

    def start(self, current: DataFrame) -> None:
        """Publish the first release from current ratings, unless there is one already."""
        if self.tables.numbers():
            return
        release = Release()
        rows = current.select(*PAIR, "rating", F.col("rated_at").alias("updated_at"), F.lit(None).cast("long").alias("change_id"))
        self.tables.write(release, "ratings", self._by_bucket(rows).drop("task"), "bucket")
        if self.with_recommendations:
            ratings = self._present(self.tables.read("ratings", release))
            self._write_stats(release, movie_stats(ratings))
            active = cleaning.ratings_of_active_users(by_user(ratings, self.partitions), self.min_ratings)
            self.tables.write(release, "active_movie_stats", movie_stats(active))
            self._write_recommendations(release, ratings, None)
        self.tables.publish(release, None)

    def take_in(self, feed: DataFrame) -> None:
        """Merge messages of the change feed and publish the tables after them."""
        last = feed.agg(F.max("change_id")).first()[0]
        if last is None:
            return
        changes = write_table(valid_changes(feed).select("*", _bucket(self.buckets)),
                              fresh_subdir(checkpoint_dir(self.spark), "changes"), "changes")
        old = self.tables.release()
        new = Release(old.number, None, dict(old.schemas), {name: dict(parts) for name, parts in old.parts.items()})
        touched = [str(r["bucket"]) for r in changes.select("bucket").distinct().collect()]
        before = self.tables.read("ratings", old, touched)
        changed = changes.select(*PAIR, "rating", F.col("changed_at").alias("updated_at"), "change_id")
        if touched:
            merged = latest_version(self._by_bucket(before.unionByName(changed)), "bucket", "task")
            self.tables.write(new, "ratings", merged.drop("task"), "bucket")
        if self.with_recommendations:
            users = by_user(changes.select("user_id"), self.partitions).distinct()
            was, now = (self._present(rows).select(*PAIR, "rating").join(users, "user_id", "left_semi")
                        for rows in (before, self.tables.read("ratings", new, touched)))
            moved = write_table(_differences(was, now, self.min_ratings, self.partitions),
                                fresh_subdir(checkpoint_dir(self.spark), "differences"), "movies")
            self._write_stats(new, _adjusted(self.tables.read("movie_stats", old), moved))
            self.tables.write(new, "active_movie_stats", _adjusted(self.tables.read("active_movie_stats", old), moved, "active_"))
            affected = write_table(users.union(self._reached(old, new)).distinct(),
                                   fresh_subdir(checkpoint_dir(self.spark), "affected"), "users")
            self._write_recommendations(new, self._present(self.tables.read("ratings", new)), affected, old)
        self.tables.publish(new, max(last, old.position or last))

    def differences(self, name: str, older: int, newer: int) -> DataFrame:
        """What differs between two releases of a table: its key, ``change``, and the rows ``before`` and ``after``."""
        states = [self.table(name, release) for release in (older, newer)]
        if name == "ratings" and self.partitions:
            states = [rows.repartition(self.partitions, *PAIR) for rows in states]
        return table_changes(*states, KEYS[name])

    def summary(self, older: int, newer: int) -> DataFrame:
        """Per table the rows of two releases, and how many keys were added, removed or changed."""
        found = None
        for name in KEYS:
            counts = self.differences(name, older, newer).agg(*[
                F.count_if(F.col("change") == change).alias(f"n_{change}") for change in ("added", "removed", "changed")])
            sizes = [self.table(name, release).agg(F.count("*").alias(column))
                     for release, column in ((older, "n_before"), (newer, "n_after"))]
            row = sizes[0].join(sizes[1]).join(counts).select(F.lit(name).alias("table_name"), "*")
            found = row if found is None else found.unionByName(row)
        return found

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``bucket``, dealt so that no ``task`` gets more than one.

        Where a table needs more tasks than there are buckets, several tasks share a bucket, each with users of its own.
        """
        tasks = self.buckets * -(-(self.partitions or 1) // self.buckets)
        return rows.select("*", _bucket(self.buckets), _bucket(tasks).alias("task")).repartitionById(tasks, "task")

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.filter("rating is not null").select(*PAIR, "rating", "updated_at")

    def _write_stats(self, release: Release, stats: DataFrame) -> None:
        catalog = self.movies.select("movie_id", F.lit(True).alias("in_catalog"))
        self.tables.write(release, "movie_stats", stats.join(catalog, "movie_id", "left").select(
            "movie_id", "avg_rating", "num_ratings", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))

    def _eligible(self, release: Release) -> DataFrame:
        return recommend.eligible_movies(self.tables.read("active_movie_stats", release), self.movies)

    def _reached(self, old: Release, new: Release) -> DataFrame:
        """Users whose recommendations a movie with new statistics can alter."""
        values = F.struct("avg_rating", "num_ratings")
        was = self._eligible(old).select("movie_id", "genres", values.alias("was"))
        now = self._eligible(new).select("movie_id", F.col("genres").alias("genres_now"), values.alias("now"))
        moved = was.join(now, "movie_id", "full").filter(~F.col("was").eqNullSafe(F.col("now")))
        moved = moved.select(F.struct(F.greatest("was.avg_rating", "now.avg_rating").alias("avg_rating"),
                                      (-F.col("movie_id")).alias("place")).alias("best"),
                             F.explode(distinct_genre_labels(F.coalesce("genres", "genres_now"))).alias("genre"))
        best = moved.groupBy("genre").agg(F.max("best").alias("best"))
        limits = self.tables.read("recommendation_limits", old).join(best, "genre")
        return limits.filter("last is null or best >= last").select("user_id")

    def _write_recommendations(self, release: Release, ratings: DataFrame, users: DataFrame | None,
                               old: Release | None = None) -> None:
        """Recommend anew to ``users`` (None: all), and keep the lists of the others.

        Where so many users are chosen that ratings have to be dealt to find theirs, they go to as many tasks as the users.
        """
        rows = by_user(ratings, self.partitions) if users is None else ratings.join(
            by_user(users, self.partitions), "user_id", "left_semi")
        active = cleaning.active_user_ratings(rows, self.movies, self.min_ratings)
        active = write_table(active, fresh_subdir(checkpoint_dir(self.spark), "active"), "ratings")
        favourites = top_genres(genre_profile(genre_ratings(active)))
        found = recommend.best_unseen(favourites, active, self._eligible(release), partitions=self.partitions)
        found = write_table(found, fresh_subdir(checkpoint_dir(self.spark), "lists"), "recommendations")
        last = found.filter(F.col("rank") == recommend.TOP_K).select(
            "user_id", F.struct("avg_rating", (-F.col("movie_id")).alias("place")).alias("last"))
        limits = favourites.select("user_id", "genre").join(last, "user_id", "left")
        for name, rows in (("recommendations", found), ("recommendation_limits", limits)):
            if users is not None:
                rows = self.tables.read(name, old).join(users, "user_id", "left_anti").unionByName(rows)
            self.tables.write(release, name, rows)
