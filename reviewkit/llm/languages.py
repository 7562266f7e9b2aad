"""Language identification with hyperdimensional profiles.

Every letter of any script has a fixed random vector of +1 and -1, drawn from
its code point.  The vector of a letter trigram binds its letters: their
vectors, shifted by their place, are multiplied.  A text's vector is the sum
over its trigrams, a language's prototype the sum over its documents, each with
equal weight, and a text gets the language whose prototype has the largest
cosine with it.

Letters are lower-cased; a run of anything else is one gap.  Vectors are kept
as bits, so that multiplying them is an exclusive or, and are made for the
trigrams at hand: no table grows with the number of letters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reviewkit.llm.text_arrays import mix
from reviewkit.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
#: Places of a document's vector are kept as integers of this many parts, so that reruns give equal prototypes.
PARTS = 1 << 20
#: Bits of a code point, trigrams being three of them in a row, and trigrams whose vectors are made at once.
POINT_BITS, TRIGRAMS = 21, 4096


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """Whether each code point is a lower-case letter, or one of a script without cases."""
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def letter_bits(points: np.ndarray) -> np.ndarray:
    """The random vector of each code point, one row of packed bits each; 0 stands for a gap."""
    seeds = mix(points.astype(np.uint64) + np.uint64(1))[:, None]
    return mix(seeds + np.arange(DIMENSIONS // 64, dtype=np.uint64)).view(np.uint8)


def trigram_bits(trigrams: np.ndarray) -> np.ndarray:
    """The bound vector of each trigram: its letters' bits, shifted by eight places for each place before the last."""
    last = (1 << POINT_BITS) - 1
    points = np.concatenate((trigrams >> 2 * POINT_BITS, trigrams >> POINT_BITS & last, trigrams & last))
    letters, at = np.unique(points, return_inverse=True)
    bits = letter_bits(letters)
    first, second, third = at.reshape(3, -1)
    return np.roll(bits, 2, axis=1)[first] ^ np.roll(bits, 1, axis=1)[second] ^ bits[third]


def text_vector(text: str | None) -> np.ndarray | None:
    """The mean vector of a text's trigrams; None if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points = np.concatenate(([0], np.where(_is_letter()[points], points, 0), [0]))
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    if len(points) < 3:
        return None
    trigrams = points[:-2] << 2 * POINT_BITS | points[1:-1] << POINT_BITS | points[2:]
    found, counts = np.unique(trigrams, return_counts=True)
    shares = (counts / len(trigrams)).astype(np.float32)
    ones = np.zeros(DIMENSIONS, np.float32)
    for start in range(0, len(found), TRIGRAMS):
        part = slice(start, start + TRIGRAMS)
        ones += shares[part] @ np.unpackbits(trigram_bits(found[part]), axis=1).astype(np.float32)
    return 2 * ones - 1


def language_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language in ``labelled``, learned from all its rows.

    Rows without a language or a letter teach nothing.  Only the prototypes
    reach the Spark driver: ``DIMENSIONS`` numbers for each language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, one in zip(batch.column(0), batch.column(1)):
                vector = text_vector(one.as_py())
                if vector is not None:
                    total = sums.setdefault(name.as_py(), np.zeros(DIMENSIONS, np.int64))
                    total += np.rint(vector * PARTS).astype(np.int64)
        for name, total in sums.items():
            columns = [pa.array([name] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["name", "place", "value"])

    rows = labelled.filter(F.col(lang).isNotNull()).select(F.col(lang).cast("string"), F.col(text))
    bundled = rows.mapInArrow(bundle, "name string, place int, value bigint")
    sums = bundled.groupBy("name", "place").agg(F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for name, place, value in sums.collect():
        prototypes.setdefault(name, np.zeros(DIMENSIONS))[place] = value
    return {name: v / np.linalg.norm(v) for name, v in sorted(prototypes.items()) if v.any()}


def language_of(text: str | Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of the nearest language ``lang_pred`` and its cosine ``score``, at least 0.

    A NULL text or one without letters is ``und`` with score 0, and so is
    every text if there are no prototypes.  Ties go to the first name.
    """
    names = list(prototypes)
    table = np.array([prototypes[n] for n in names]).reshape(-1, DIMENSIONS).astype(np.float32)

    def nearest(one: str | None) -> tuple[str, float]:
        vector = text_vector(one)
        if vector is None or not names:
            return UNKNOWN, 0.0
        cosines = table @ vector / max(float(np.linalg.norm(vector)), 1e-30)
        best = int(np.argmax(cosines))
        return names[best], float(np.clip(cosines[best], 0, 1))

    @F.arrow_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    def predicted(texts: pa.Array) -> pa.Array:
        rows = [nearest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64())],
            ["lang_pred", "score"],
        )

    return predicted(text)


def held_out(doc_id: str | Column) -> Column:
    """True for the quarter of the documents that is kept for measuring accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Language of every stored document, learned from the labels of those not held out."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(held_out("doc_id"), F.lit(False)))
    prototypes = language_prototypes(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_of("text", prototypes).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )
