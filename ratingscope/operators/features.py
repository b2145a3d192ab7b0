"""TF-IDF genre vectors of catalog movies and genre similarity between movies.

Tokens are lower-cased maximal runs of two or more word characters of the
genre text, so 'Sci-Fi' gives 'sci' and 'fi'.  Weights are
``tf * (ln((1 + N) / (1 + df)) + 1)`` scaled to unit length per movie, and the
cosine of two movies is the sum of products of their weights over shared
tokens.  Vectors are stored sparse, one row per (movie, token).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.genres import genre_text
from ratingscope.operators.recommend import ELIGIBLE_MOVIES_SQL
from ratingscope.session import checkpoint_dir

# Lower-cased runs of two or more letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
SIMILAR_TOP_K = 20
# Similarities equal to this many significant digits are treated as ties.
TIE_DIGITS = 12


def _token_array(genres):
    return F.regexp_extract_all(F.lower(genre_text(genres)), F.lit(TOKEN_PATTERN), 0)


def genre_tokens(movies: DataFrame) -> DataFrame:
    """(movie_id, token, tf) for every token of a movie's genre text.

    Term counts are computed inside each movie's row with array functions, so
    tokenizing needs no shuffle.
    """
    toks = movies.select("movie_id", _token_array(F.col("genres")).alias("_t"))
    counted = toks.select(
        "movie_id",
        F.explode(F.transform(
            F.array_distinct("_t"),
            lambda t: F.struct(t.alias("token"), F.size(F.filter("_t", lambda x: x == t)).cast("bigint").alias("tf")),
        )).alias("_e"))
    return counted.select("movie_id", "_e.token", "_e.tf")


def genre_idf(movies: DataFrame, tokens: DataFrame) -> DataFrame:
    """Vocabulary with document frequency and smoothed idf over the whole catalog.

    N counts every catalog row, including movies without tokens.
    """
    n_movies = movies.count()
    doc_freq = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq"))
    return doc_freq.select(
        "token", "doc_freq",
        (F.log(F.lit(1.0 + n_movies) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)).alias("idf"),
    )


def genre_tfidf(tokens: DataFrame, idf: DataFrame) -> DataFrame:
    """Unit-length tf-idf weights, one row per (movie_id, token)."""
    x = tokens.join(idf.select("token", "idf"), "token").select(
        "movie_id", "token", (F.col("tf") * F.col("idf")).alias("_x"))
    norm = F.sqrt(F.sum(F.col("_x") * F.col("_x")).over(Window.partitionBy("movie_id")))
    return x.select("movie_id", "token", (F.col("_x") / norm).alias("weight"))


def tie_key(similarity):
    """The similarity rounded to ``TIE_DIGITS`` significant digits, for tie-aware ordering."""
    exponent = F.floor(F.log10(similarity))
    scale = F.pow(F.lit(10.0), F.lit(TIE_DIGITS - 1) - exponent)
    return F.round(similarity * scale) / scale


def vector_texts(tokens: DataFrame) -> DataFrame:
    """Each movie's token counts as one text, equal for movies with equal vectors."""
    text = F.array_join(F.array_sort(F.collect_list(F.concat_ws(":", "token", F.col("tf").cast("string")))), ",")
    return tokens.groupBy("movie_id").agg(text.alias("_text"))


def similar_movies(movies: DataFrame, top_k: int = SIMILAR_TOP_K, others: DataFrame | None = None) -> DataFrame:
    """For every movie with tokens, its ``top_k`` most similar other movies (cosine > 0).

    With ``others`` (movie_id, avg_rating) only those movies are listed, the
    better rated first among equally similar ones.

    All movie pairs would be quadratic in the catalog: with a small genre
    vocabulary nearly every pair shares a token.  But a movie's vector is fixed
    by its token counts, and the number of distinct vectors is bounded by the
    genre combinations in use, not by the catalog.  So similarities are
    computed between distinct vectors only; each vector then needs only the
    ``top_k + 1`` first movies of each other vector, taken in similarity order
    until ``top_k + 1`` candidates (plus ties) are in hand.
    """
    keep = top_k + 1
    tokens = genre_tokens(movies)
    idf = genre_idf(movies, tokens)

    # Each distinct vector is named by the smallest movie id carrying it, so
    # the pair aggregation below groups by two longs rather than two strings.
    by_movie = vector_texts(tokens)
    groups = by_movie.groupBy("_text").agg(F.min("movie_id").alias("sig"), F.count(F.lit(1)).alias("_size"))
    # Both tables are catalog-sized and each feeds several branches below;
    # checkpointing them computes them once and cuts the lineage for recovery.
    checkpoint_dir(movies.sparkSession)
    groups = groups.select("sig", "_size", "_text").checkpoint()
    members = by_movie.join(groups, "_text").select("movie_id", "sig").checkpoint()
    representatives = groups.select(F.col("sig").alias("movie_id"))
    vectors = genre_tfidf(tokens.join(representatives, "movie_id", "left_semi"), idf).withColumnRenamed("movie_id", "sig")
    vectors = vectors.checkpoint()

    if others is None:
        listed, sizes = members.withColumn("_merit", F.lit(0.0)), groups.select("sig", "_size")
    else:
        listed = members.join(others.select("movie_id", F.col("avg_rating").alias("_merit")), "movie_id").checkpoint()
        sizes = listed.groupBy("sig").agg(F.count(F.lit(1)).alias("_size"))
    a = vectors.select(F.col("sig").alias("a"), "token", F.col("weight").alias("wa"))
    b = (vectors if others is None else vectors.join(sizes, "sig", "left_semi")).select(F.col("sig").alias("b"), "token", F.col("weight").alias("wb"))
    pairs = a.join(b, "token").groupBy("a", "b").agg(
        F.least(F.sum(F.col("wa") * F.col("wb")), F.lit(1.0)).alias("similarity"))  # rounding may exceed 1
    pairs = pairs.withColumn("_tie", tie_key(F.col("similarity")))

    pairs = pairs.join(sizes.select(F.col("sig").alias("b"), F.least(F.col("_size"), F.lit(keep)).alias("_cap")), "b")
    by_a = Window.partitionBy("a").orderBy(F.col("_tie").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    level = Window.partitionBy("a", "_tie")
    pairs = pairs.withColumn("_ahead", F.sum("_cap").over(by_a) - F.sum("_cap").over(level))
    needed = pairs.filter(F.col("_ahead") < F.lit(keep)).select("a", "b", "similarity", "_tie")

    first = (
        listed.withColumn("_r", F.row_number().over(Window.partitionBy("sig").orderBy(F.desc("_merit"), "movie_id")))
        .filter(F.col("_r") <= F.lit(keep)).select(F.col("sig").alias("b"), F.col("movie_id").alias("other_id"), "_merit")
    )
    # A movie can lose only itself from its vector's list, so ``top_k + 1``
    # candidates per vector suffice; cutting here keeps the fan-out to member
    # movies at ``top_k + 1`` rows each however many vectors tie.
    candidates = needed.join(first, "b").select("a", "other_id", "similarity", "_tie", "_merit")
    by_vector = Window.partitionBy("a").orderBy(F.desc("_tie"), F.desc("_merit"), "other_id")
    candidates = candidates.withColumn("_c", F.row_number().over(by_vector)).filter(F.col("_c") <= F.lit(keep))
    per_movie = members.select("movie_id", F.col("sig").alias("a")).join(candidates, "a").filter(
        F.col("movie_id") != F.col("other_id"))
    order = Window.partitionBy("movie_id").orderBy(F.desc("_tie"), F.desc("_merit"), "other_id")
    return (
        per_movie.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.lit(top_k))
        .select("movie_id", F.col("rank").cast("int").alias("rank"), "other_id", "similarity")
    )


# DuckDB statements stating the same results; used to test the plans above.
GENRE_TOKENS_SQL = """
WITH t AS (SELECT movie_id,
                  unnest(regexp_extract_all(lower(replace(coalesce(genres, ''), '|', ' ')), '[\\p{L}\\p{N}_]{2,}')) AS token
           FROM movies)
SELECT movie_id, token, count(*) AS tf FROM t GROUP BY movie_id, token
"""

GENRE_IDF_SQL = f"""
WITH t AS ({GENRE_TOKENS_SQL})
SELECT token, count(*) AS doc_freq,
       ln((1 + (SELECT count(*) FROM movies)) / (1 + count(*))) + 1 AS idf
FROM t GROUP BY token
"""

GENRE_TFIDF_SQL = f"""
WITH t AS ({GENRE_TOKENS_SQL}), i AS ({GENRE_IDF_SQL}),
     x AS (SELECT t.movie_id, t.token, t.tf * i.idf AS x FROM t JOIN i USING (token))
SELECT movie_id, token, x / sqrt(sum(x * x) OVER (PARTITION BY movie_id)) AS weight FROM x
"""

SIMILAR_MOVIES_BY_RATING_SQL = f"""
WITH w AS ({GENRE_TFIDF_SQL}), e AS ({ELIGIBLE_MOVIES_SQL}),
sim AS (SELECT a.movie_id, b.movie_id AS other_id, least(sum(a.weight * b.weight), 1) AS similarity
        FROM w a JOIN w b ON a.token = b.token AND a.movie_id <> b.movie_id
        WHERE b.movie_id IN (SELECT movie_id FROM e) GROUP BY a.movie_id, b.movie_id)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_id, title, similarity, avg_rating FROM (
  SELECT sim.*, e.title, e.avg_rating, row_number() OVER (
           PARTITION BY sim.movie_id ORDER BY round(similarity, 12) DESC, avg_rating DESC, other_id) AS rank
  FROM sim JOIN e ON e.movie_id = sim.other_id
) WHERE rank <= 20
"""
