"""Word statistics of review texts: tokens, counts per year and top-k words.

All analyses count each review record once (the table may hold copies),
skip records without time or text, and take the calendar year of the review
in UTC unless a zone is named.  Counting is a two-phase aggregation on
``(review_year, word)``: words are exploded and partially counted inside the
scan's task, so only one row per distinct word and task crosses the network,
and the busiest year is spread over many reducers because the key includes
the word.  The per-year top-k keeps k rows per year on the map side
(``WindowGroupLimit``) before the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.functions.text import split_whitespace, strip_punctuation, tokenize
from reviewkit.functions.time import epoch_to_year
from reviewkit.operators.dedup import distinct_reviews
from reviewkit.operators.ranking import nest_ranked, rank_whole_groups, top_k_per_group
from reviewkit.sources.tables import read_reviews

TOP_WORDS = 10

# Words as the expected-result SQL writes them (DuckDB, RE2 syntax).
_SQL_WORDS = r"regexp_extract_all(text, '[^,;\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+')"
_SQL_STRIPPED = r"string_split_regex(regexp_replace(text, '[.!?\-]', '', 'g'), '[ \t\n\x0b\f\r]')"
_SQL_YEAR = "CAST(year(make_timestamp(epoch_s * 1000000)) AS INT)"


def word_list(text, stripped: bool = False):
    """The words of ``text`` under the plain or the stripped definition."""
    return split_whitespace(strip_punctuation(text)) if stripped else tokenize(text)


def review_year_words(
    reviews: DataFrame,
    tz: str = "UTC",
    stripped: bool = False,
    extra: tuple[str, ...] = (),
    distinct: bool = True,
) -> DataFrame:
    """One row per word occurrence: ``review_year``, ``word`` (plus ``extra`` columns).

    With ``distinct`` records are taken once per ``review_id``, otherwise every
    row counts.  NULL time or text is skipped.
    """
    records = reviews.filter(F.col("epoch_s").isNotNull() & F.col("text").isNotNull())
    if distinct:
        records = distinct_reviews(records, "epoch_s", "text", *extra)
    return records.select(
        epoch_to_year("epoch_s", tz).alias("review_year"),
        *extra,
        F.explode(word_list(F.col("text"), stripped)).alias("word"),
    )


def count_words(words: DataFrame, keys=("review_year",)) -> DataFrame:
    """Occurrences ``n`` per ``keys`` and word."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def rank_words(counts: DataFrame, k: int | None, keys=("review_year",)) -> DataFrame:
    """Rank words within ``keys`` by count descending, then word; keep ``k`` (all if None)."""
    order = [F.col("n").desc(), F.col("word").asc()]
    if k is None:
        return rank_whole_groups(counts, list(keys), order)
    return top_k_per_group(counts, list(keys), order, k)


def top_words_from_reviews(
    reviews: DataFrame,
    k: int = TOP_WORDS,
    tz: str = "UTC",
    stripped: bool = False,
    distinct: bool = True,
) -> DataFrame:
    """Top ``k`` words per year of a review DataFrame."""
    words = review_year_words(reviews, tz, stripped, distinct=distinct)
    ranked = rank_words(count_words(words), k)
    return ranked.select("review_year", "word", "n", "rnk")


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence of every review text, with its 1-based position."""
    records = distinct_reviews(read_reviews(spark, tables_dir).filter(F.col("text").isNotNull()), "text")
    return records.select(
        "review_id", F.posexplode(tokenize(F.col("text"))).alias("pos", "word")
    ).select("review_id", (F.col("pos") + 1).cast("int").alias("pos"), "word")


def stripped_review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every review text after deleting ``. ! ? -`` and cutting at each whitespace character."""
    records = distinct_reviews(read_reviews(spark, tables_dir).filter(F.col("text").isNotNull()), "text")
    return records.select(
        "review_id", F.posexplode(word_list(F.col("text"), stripped=True)).alias("pos", "word")
    ).select("review_id", (F.col("pos") + 1).cast("int").alias("pos"), "word")


def yearly_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of every year with its count and rank in the year."""
    counts = count_words(review_year_words(read_reviews(spark, tables_dir)))
    return rank_words(counts, None).select("review_year", "word", "n", "rnk")


def top_words_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used words of each calendar year (UTC)."""
    return top_words_from_reviews(read_reviews(spark, tables_dir))


def top_words_per_year_stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's ten most used words after deleting ``. ! ? -``, empty words counted."""
    return top_words_from_reviews(read_reviews(spark, tables_dir), stripped=True)


def top_words_per_year_local_zone(
    spark: SparkSession, tables_dir: str, tz: str = "America/Los_Angeles"
) -> DataFrame:
    """Each year's ten most used words, years counted in the zone ``tz``."""
    return top_words_from_reviews(read_reviews(spark, tables_dir), tz=tz)


def yearly_top_words_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per year with its ten most used words and counts as an ordered list."""
    ranked = top_words_from_reviews(read_reviews(spark, tables_dir))
    return nest_ranked(ranked, ["review_year"], ["word", "n"])


def sentiment_top_words_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's ten most used words in liked (4-5) and in disliked (1-2) reviews."""
    reviews = read_reviews(spark, tables_dir).filter(F.col("score").isin(1, 2, 4, 5))
    words = review_year_words(reviews, extra=("score",)).select(
        "review_year",
        F.when(F.col("score") >= 4, F.lit("liked")).otherwise(F.lit("disliked")).alias("mood"),
        "word",
    )
    ranked = rank_words(count_words(words, ("review_year", "mood")), TOP_WORDS, ("review_year", "mood"))
    return ranked.select("review_year", "mood", "word", "n", "rnk")


def rising_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` words per year whose share grew most clearly over the year before.

    ``counts`` has ``review_year, word, n``.  Strength is the log-likelihood
    ratio of a word's two counts against equal shares in both years.  Years
    that follow a year without words are skipped.
    """
    this_year = F.struct("review_year", "word", "n", F.lit(0).cast("bigint").alias("n_before"))
    next_year = F.struct(
        (F.col("review_year") + 1).alias("review_year"), "word", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("n_before")
    )
    both = counts.select(F.inline(F.array(this_year, next_year))).groupBy("review_year", "word").agg(
        F.sum("n").alias("n"), F.sum("n_before").alias("n_before")
    )
    totals = both.groupBy("review_year").agg(F.sum("n").alias("_all"), F.sum("n_before").alias("_all_before"))
    share = (F.col("n") + F.col("n_before")) / (F.col("_all") + F.col("_all_before"))
    before = F.when(F.col("n_before") > 0, F.col("n_before") * F.log(F.col("n_before") / (F.col("_all_before") * share)))
    strength = 2 * (F.col("n") * F.log(F.col("n") / (F.col("_all") * share)) + F.coalesce(before, F.lit(0.0)))
    rising = (
        both.filter(F.col("n") > 0)
        .join(totals.filter(F.col("_all_before") > 0), "review_year")
        .filter(F.col("n") / F.col("_all") > F.col("n_before") / F.col("_all_before"))
        .withColumn("strength", strength)
    )
    ranked = top_k_per_group(rising, ["review_year"], [F.col("strength").desc(), F.col("word").asc()], k)
    return ranked.select("review_year", "word", "n", "n_before", "strength", "rnk")


def rising_words_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of each year whose use rose most clearly over the year before."""
    return rising_words(count_words(review_year_words(read_reviews(spark, tables_dir))))


def product_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used words in the reviews of each product."""
    reviews = read_reviews(spark, tables_dir).filter(
        F.col("product_id").isNotNull() & F.col("text").isNotNull()
    )
    records = distinct_reviews(reviews, "product_id", "text")
    words = records.select("product_id", F.explode(tokenize(F.col("text"))).alias("word"))
    ranked = rank_words(count_words(words, ("product_id",)), TOP_WORDS, ("product_id",))
    return ranked.select("product_id", "word", "n", "rnk")


# Expected-result SQL (DuckDB) over a ``product_reviews`` view.

TOP_WORDS_PER_YEAR_SQL = f"""
SELECT review_year, word, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY review_year ORDER BY count(*) DESC, word) AS INT) AS rnk
FROM (SELECT {_SQL_YEAR} AS review_year, unnest({_SQL_WORDS}) AS word
      FROM (SELECT DISTINCT * FROM product_reviews)
      WHERE epoch_s IS NOT NULL AND text IS NOT NULL)
GROUP BY review_year, word
QUALIFY rnk <= 10
"""

TOP_WORDS_PER_YEAR_STRIPPED_SQL = f"""
SELECT review_year, word, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY review_year ORDER BY count(*) DESC, word) AS INT) AS rnk
FROM (SELECT {_SQL_YEAR} AS review_year, unnest({_SQL_STRIPPED}) AS word
      FROM (SELECT DISTINCT * FROM product_reviews)
      WHERE epoch_s IS NOT NULL AND text IS NOT NULL)
GROUP BY review_year, word
QUALIFY rnk <= 10
"""

TOP_WORDS_PER_YEAR_LOCAL_ZONE_SQL = f"""
SELECT review_year, word, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY review_year ORDER BY count(*) DESC, word) AS INT) AS rnk
FROM (SELECT CAST(year(timezone('America/Los_Angeles', to_timestamp(epoch_s))) AS INT) AS review_year,
             unnest({_SQL_WORDS}) AS word
      FROM (SELECT DISTINCT * FROM product_reviews)
      WHERE epoch_s IS NOT NULL AND text IS NOT NULL)
GROUP BY review_year, word
QUALIFY rnk <= 10
"""

YEARLY_WORD_COUNTS_SQL = f"""
SELECT review_year, word, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY review_year ORDER BY count(*) DESC, word) AS INT) AS rnk
FROM (SELECT {_SQL_YEAR} AS review_year, unnest({_SQL_WORDS}) AS word
      FROM (SELECT DISTINCT * FROM product_reviews)
      WHERE epoch_s IS NOT NULL AND text IS NOT NULL)
GROUP BY review_year, word
"""

REVIEW_TOKENS_SQL = f"""
SELECT review_id, CAST(pos AS INT) AS pos, words[pos] AS word
FROM (SELECT review_id, {_SQL_WORDS} AS words
      FROM (SELECT DISTINCT * FROM product_reviews) WHERE text IS NOT NULL),
     LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
"""

STRIPPED_REVIEW_TOKENS_SQL = f"""
SELECT review_id, CAST(pos AS INT) AS pos, words[pos] AS word
FROM (SELECT review_id, {_SQL_STRIPPED} AS words
      FROM (SELECT DISTINCT * FROM product_reviews) WHERE text IS NOT NULL),
     LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
"""

SENTIMENT_TOP_WORDS_PER_YEAR_SQL = f"""
SELECT review_year, mood, word, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY review_year, mood ORDER BY count(*) DESC, word) AS INT) AS rnk
FROM (SELECT {_SQL_YEAR} AS review_year,
             CASE WHEN score >= 4 THEN 'liked' ELSE 'disliked' END AS mood,
             unnest({_SQL_WORDS}) AS word
      FROM (SELECT DISTINCT * FROM product_reviews)
      WHERE epoch_s IS NOT NULL AND text IS NOT NULL AND score IN (1, 2, 4, 5))
GROUP BY review_year, mood, word
QUALIFY rnk <= 10
"""

PRODUCT_TOP_WORDS_SQL = f"""
SELECT product_id, word, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, word) AS INT) AS rnk
FROM (SELECT product_id, unnest({_SQL_WORDS}) AS word
      FROM (SELECT DISTINCT * FROM product_reviews)
      WHERE product_id IS NOT NULL AND text IS NOT NULL)
GROUP BY product_id, word
QUALIFY rnk <= 10
"""

RISING_WORDS_PER_YEAR_SQL = f"""
WITH counts AS ({YEARLY_WORD_COUNTS_SQL}),
     totals AS (SELECT review_year, sum(n) AS total FROM counts GROUP BY review_year),
     shares AS (
       SELECT c.review_year, c.word, c.n, coalesce(b.n, 0) AS n_before, t.total AS here, p.total AS there,
              (c.n + coalesce(b.n, 0)) / (t.total + p.total) AS share
       FROM counts c JOIN totals t ON t.review_year = c.review_year JOIN totals p ON p.review_year = c.review_year - 1
            LEFT JOIN counts b ON b.review_year = c.review_year - 1 AND b.word = c.word)
SELECT review_year, word, n, n_before,
       2 * (n * ln(n / (here * share)) + CASE WHEN n_before > 0 THEN n_before * ln(n_before / (there * share)) ELSE 0 END) AS strength,
       CAST(row_number() OVER (PARTITION BY review_year ORDER BY strength DESC, word) AS INT) AS rnk
FROM shares WHERE n / here > n_before / there
QUALIFY rnk <= 10
"""
