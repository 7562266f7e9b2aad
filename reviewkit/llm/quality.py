"""Quality rules: documents whose shape is far from what is usual where they come from.

Each text is described by a few transformed statistics.  For every language
and source the minimum-covariance-determinant (MCD) method finds the mean and
covariance of the most compact three quarters of the documents, which junk
cannot shift, and a document is rejected when its Mahalanobis distance from
that mean is too large.  Two fixed rules come first: texts under fifty words
and texts made mostly of repeated word windows are always rejected.

All documents take part in the estimates.  A language and source is dealt at
random into blocks of about ``BLOCK_ROWS`` rows, each block gets an MCD
estimate of its own, and the block estimates are averaged, so no task holds a
large group.  Every language is estimated over all its sources in the same way,
and counts like ``LANGUAGE_ROWS`` further documents of each: a small source leans
towards its language, a large one stands for itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from reviewkit.llm.quality_stats import text_counts
from reviewkit.llm.rows import row_of
from reviewkit.llm.text_arrays import Texts, pieces
from reviewkit.sources.tables import read_table
from reviewkit.workspace import stored

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
BLOCK_ROWS = 1024
LANGUAGE_ROWS = 50
#: Mahalanobis distance, in robust standard deviations, over which a document is rejected.
MAX_DISTANCE = 4.5

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_marks", "n_digits", "n_distinct_words",
)
#: The vector's entries, each with the smallest standard deviation it is given: differences
#: below that say nothing about quality, however alike the documents of a source are.
FEATURES = {"symbols": 0.06, "marks": 0.10, "upper": 0.06, "repeats": 0.10, "word_length": 0.10}
#: Words of usual text that are added to each document, so that a few odd words in a short text weigh little.
PRIOR_WORDS = 20


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_shape(text: pa.Array) -> pa.Array:
    """Counts that describe each text; see ``quality_stats.text_counts``."""
    batch = pa.RecordBatch.from_arrays([text.cast(pa.large_string()).fill_null("")], ["text"])
    parts = [text_counts(Texts(piece.column("text"))) for piece in pieces(batch, "text")]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[c] for p in parts] or [[]]).astype(np.int64)) for c in COUNTS], list(COUNTS)
    )


def feature_columns(shape: str) -> dict[str, Column]:
    """The statistic vector of a document from its counts in the struct column ``shape``."""
    count = lambda name: F.col(f"{shape}.{name}").cast("double")
    words = count("n_words") + PRIOR_WORDS
    return {
        "symbols": F.log1p(count("n_symbols") / words),
        "marks": F.log1p(count("n_marks") / words),
        "upper": count("n_upper") / (count("word_chars") + 5 * PRIOR_WORDS),
        "repeats": count("n_repeat_words") / words,
        "word_length": F.log((count("word_chars") + 5 * PRIOR_WORDS) / words),
    }


def breaks_fixed_rule(shape: str) -> Column:
    """True for texts that are too short or mostly repeated word windows."""
    words = F.col(f"{shape}.n_words")
    return (words < MIN_WORDS) | (F.col(f"{shape}.n_repeat_words") > MAX_REPEAT_SHARE * words)


def mcd(x: np.ndarray, share: float = 0.75, starts: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the most compact ``share`` of the rows of ``x``.

    Random starts are improved by concentration steps: estimate, keep the
    nearest rows, repeat.  The covariance is scaled so that the median squared
    distance is that of a normal distribution.
    """
    n, p = x.shape
    h = max(p + 1, int(np.ceil(share * n)))
    ridge = np.diag(np.fromiter(FEATURES.values(), float, p) ** 2 * 1e-2)
    rng = np.random.default_rng(n)
    best = None
    for start in range(starts):
        rows = np.arange(n) if start == 0 else rng.choice(n, min(n, 4 * p), replace=False)
        last = np.inf
        for _ in range(30):
            center, cov = x[rows].mean(0), np.cov(x[rows], rowvar=False) + ridge
            size = np.linalg.slogdet(cov)[1]
            if len(rows) == h and size >= last - 1e-9:
                break
            last = size if len(rows) == h else last
            away = _squared_distances(x, center, cov)
            rows = np.argpartition(away, h - 1)[:h]
        if best is None or size < best[0]:
            best = size, center, cov
    _, center, cov = best
    usual = p * (1 - 2 / (9 * p)) ** 3
    return center, cov * max(1.0, float(np.median(_squared_distances(x, center, cov))) / usual)


def _squared_distances(x: np.ndarray, center: np.ndarray, cov: np.ndarray) -> np.ndarray:
    gap = x - center
    return np.einsum("ij,ij->i", gap @ np.linalg.inv(cov), gap)


_P = len(FEATURES)
_CENTER = [f"center_{i}" for i in range(_P)]
_COV = [f"cov_{i}_{j}" for i in range(_P) for j in range(_P)]
_GROUP = ["group_lang", "group_source"]


def _block_estimate(rows: pd.DataFrame) -> pd.DataFrame:
    x = rows[list(FEATURES)].to_numpy(float)
    if len(x) <= 2 * _P:
        return pd.DataFrame(columns=[*_GROUP, "n_rows", *_CENTER, *_COV])
    center, cov = mcd(x)
    return pd.DataFrame(
        [[*rows[_GROUP].iloc[0], len(x), *center, *cov.ravel()]], columns=[*_GROUP, "n_rows", *_CENTER, *_COV]
    )


def _group_estimates(vectors: DataFrame) -> DataFrame:
    """``(group_lang, group_source, n_rows)`` and the averaged block estimates of each group."""
    blocks = vectors.groupBy(*_GROUP).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    dealt = _with_group(vectors, blocks).withColumn("block", F.pmod("at", "blocks")).select(*_GROUP, "block", *FEATURES)
    fields = "group_lang string, group_source string, n_rows bigint, " + ", ".join(f"{c} double" for c in [*_CENTER, *_COV])
    estimated = dealt.repartition(*_GROUP, "block").groupBy(*_GROUP, "block").applyInPandas(_block_estimate, fields)
    weighted = [(F.sum(F.col(c) * F.col("n_rows")) / F.sum("n_rows")).alias(c) for c in [*_CENTER, *_COV]]
    return estimated.groupBy(*_GROUP).agg(F.sum("n_rows").alias("n_rows"), *weighted)


@F.pandas_udf(ArrayType(DoubleType()))
def _inverse(cov: pd.Series) -> pd.Series:
    floor = np.diag(np.fromiter(FEATURES.values(), float, _P) ** 2)
    return cov.map(lambda c: np.linalg.inv(np.reshape(c, (_P, _P)) + floor).ravel())


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    known = groups.select(
        F.col("group_lang").alias("known_lang"), F.col("group_source").alias("known_source"),
        *[c for c in groups.columns if c not in ("group_lang", "group_source")],
    )
    same = F.col("group_lang").eqNullSafe(F.col("known_lang")) & F.col("group_source").eqNullSafe(F.col("known_source"))
    return rows.join(known, same, "left").drop("known_lang", "known_source")


def estimates_by_group(shapes: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``(group_lang, group_source, center, precision)`` for every language and source in ``shapes``.

    ``shapes`` has the columns ``lang``, ``source`` and the struct ``shape``.
    NULL languages and sources are groups like others.
    """
    vectors = shapes.select(
        F.col(lang).cast("string").alias("group_lang"), F.col(source).cast("string").alias("group_source"),
        F.xxhash64("shape", *[c for c in shapes.columns if c != "shape"]).alias("at"),
        *[c.alias(name) for name, c in feature_columns("shape").items()],
    )
    own = _group_estimates(vectors)
    whole = _group_estimates(vectors.withColumn("group_source", F.lit(None).cast("string"))).drop("group_source", "n_rows")
    whole = whole.withColumnsRenamed({c: f"whole_{c}" for c in whole.columns})
    groups = _with_group(vectors.select(*_GROUP).distinct(), own)
    groups = groups.join(whole, F.col("group_lang").eqNullSafe(F.col("whole_group_lang")), "left")
    weight = F.coalesce(F.col("n_rows") / (F.col("n_rows") + LANGUAGE_ROWS), F.lit(0.0))
    mixed = lambda c: weight * F.coalesce(c, F.lit(0.0)) + (1 - weight) * F.col(f"whole_{c}")
    arrays = F.array(*map(mixed, _CENTER)).alias("center"), _inverse(F.array(*map(mixed, _COV))).alias("precision")
    return stored(groups.filter(f"whole_{_CENTER[0]} IS NOT NULL").select(*_GROUP, *arrays), "quality")


def distance(shape: str, center: Column, precision: Column) -> Column:
    """Mahalanobis distance of a document's vector, NULL where there is no estimate."""
    vector = F.array(*feature_columns(shape).values())
    gap = F.zip_with(vector, center, lambda a, b: a - b)
    total = F.lit(0.0)
    for i in range(_P):
        for j in range(_P):
            total = total + gap[i] * gap[j] * precision[i * _P + j]
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def judged(shapes: DataFrame, estimates: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``shapes`` with ``base_failed``, ``distance`` and ``kept``.

    A document is kept unless it breaks a fixed rule or lies further than
    ``MAX_DISTANCE`` from what is usual.  Where there are too few documents
    for an estimate, only the fixed rules decide.
    """
    rows = shapes.withColumns({"group_lang": F.col(lang), "group_source": F.col(source)})
    far = _with_group(rows, estimates).withColumn("distance", distance("shape", F.col("center"), F.col("precision")))
    failed = breaks_fixed_rule("shape")
    return far.drop("group_lang", "group_source", "center", "precision").withColumns(
        {"base_failed": failed, "kept": ~failed & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)}
    )


def document_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, its distance from the usual and whether it is kept.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``.  NULL and
    empty texts have no words and so fail; repeated rows are judged each.
    """
    shapes = stored(docs.select("doc_id", "lang", "source", text_shape("text").alias("shape")), "quality")
    verdicts = judged(shapes, estimates_by_group(shapes))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *[F.col(f"shape.{c}").alias(c) for c in counts], "base_failed", "kept", "distance")


def keep_usual_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    The estimates come from a first pass over all texts; a second pass judges
    each document where it is read, which moves no text between executors.
    """
    shapes = stored(docs.select("doc_id", "lang", "source", text_shape("text").alias("shape")), "quality")
    estimates = estimates_by_group(shapes)
    whole = docs.select(row_of(docs.columns), "lang", "source", text_shape("text").alias("shape"))
    return judged(whole, estimates).filter("kept").select("row.*")


def document_quality_verdicts(spark, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every stored document."""
    return document_quality(read_table(spark, tables_dir, "documents"))
