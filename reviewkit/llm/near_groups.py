"""Groups of near-duplicate items from banded MinHash signatures.

Items are distinct contents with a 16-byte digest.  Items that share a band
are candidates; a pair is a link only if the exact Jaccard similarity of their
features reaches the threshold, and groups are the connected components of the
links.

No candidate is left out, unless other links connect its two items already.
Every item is first compared with one leader of each of its bands, and as every
band draws its own leader, the copies of one content meet many different ones.
Where a band is then still split between components, all its pairs are
compared.  A few items are paired row by row; many are dealt into blocks, and
every two blocks go to a task that counts the shared features of all their
pairs at once, so that the rows stay far fewer than the pairs.  A sketch of one
bit per signature place rules out single pairs far below the threshold before
any features are fetched, and filters of a fixed size keep bands and items that
cannot matter from being shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StringType, StructField, StructType

from reviewkit.llm.hash_filter import HashFilter, digest_hash
from reviewkit.llm.text_arrays import Texts, mix, pieces
from reviewkit.operators.graph import connected_components
from reviewkit.workspace import stored

PLACES = 128
#: Sketches of a pair at the threshold of 0.8 differ in 13 of 128 bits on average, with a
#: standard deviation of 3.4; pairs that differ in more bits than this are not compared.
MOST_SKETCH_BITS = 30
#: In a band of at most so many items, pairs are rows; larger bands are compared in blocks.
FEW_ITEMS = 12
#: Items and characters that a block holds on average, so that a task holds tens of MB at a time.
BLOCK_ITEMS, BLOCK_CHARS = 500, 1 << 20
#: Features that are counted in one matrix product.
PRODUCT_FEATURES = 4096

SIGNATURE = StructType(
    [StructField("item", BinaryType()), StructField("bands", ArrayType(LongType()))]
    + [StructField(c, LongType()) for c in ("sketch_0", "sketch_1")]
)
BODIES = StructType([StructField("item", BinaryType()), StructField("body", StringType())])
#: Finds the features of several texts: for each the number of its text and a hash. Equal ones count
#: once, so what shall count several times has to appear as different features.
Features = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def signature_arrays(places: np.ndarray, n_bands: int, rows: int) -> list[pa.Array]:
    """Bands and sketch of each row of a signature matrix (``PLACES`` 64-bit integers a row).

    A pair with similarity s shares a band with probability 1 - (1 - s ** rows) ** n_bands.
    """
    bands = np.zeros((len(places), n_bands), np.uint64)
    for k in range(rows):
        bands = mix(bands + places[:, k : n_bands * rows : rows] + np.uint64(k))
    bands = mix(bands + np.arange(n_bands, dtype=np.uint64))
    offsets = np.arange(0, bands.size + 1, n_bands, dtype=np.int32)
    bits = np.packbits((mix(places) & np.uint64(1)).astype(np.uint8), axis=1)
    sketch = np.ascontiguousarray(bits).view(np.int64).reshape(-1, 2)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.view(np.int64).ravel()))
    return [lists, pa.array(np.ascontiguousarray(sketch[:, 0])), pa.array(np.ascontiguousarray(sketch[:, 1]))]


def near_groups(
    signatures: DataFrame,
    bodies_of: Callable[[HashFilter], DataFrame],
    features: Features,
    similarity: float = 0.8,
) -> DataFrame:
    """``(item, group)`` for every item with a near duplicate; ``group`` is its smallest item.

    ``signatures`` has the columns of ``SIGNATURE``, one row per item.
    ``bodies_of`` returns the texts of the items whose digests the filter
    holds, as ``(item, body)``; rows may repeat.
    """
    bands = signatures.select(F.explode("bands").alias("band")).groupBy("band").count()
    shared = stored(bands.filter("count > 1").select("band"), "near_groups")
    candidates = signatures.withColumn("bands", HashFilter(shared, "band").kept("bands"))
    places = stored(
        candidates.select("item", "sketch_0", "sketch_1", F.explode("bands").alias("band")).join(shared, "band"),
        "near_groups",
    )
    leaders = places.groupBy("band").agg(_drawn("item", "sketch_0", "sketch_1").alias("other"))
    alike = _alike("sketch_0", "sketch_1", "other.sketch_0", "other.sketch_1")
    first = places.join(leaders, "band").filter((F.col("item") != F.col("other.item")) & alike)
    pairs = _distinct_pairs(first)
    links = _verified(pairs, _bodies(_ends(pairs), bodies_of), features, similarity)
    groups = stored(connected_components(links, "item", "other").select("node", "component"), "near_groups")
    more = _links_across_groups(places, groups, bodies_of, features, similarity)
    if not more.isEmpty():
        joined = more.unionByName(groups.toDF("item", "other"))
        groups = connected_components(joined, "item", "other").select("node", "component")
    return groups.select(F.col("node").alias("item"), F.col("component").alias("group"))


def _alike(a0: str, a1: str, b0: str, b1: str):
    differing = F.bit_count(F.col(a0).bitwiseXOR(F.col(b0))) + F.bit_count(F.col(a1).bitwiseXOR(F.col(b1)))
    return differing <= MOST_SKETCH_BITS


def _drawn(*columns: str) -> Column:
    """The row of a band that comes first in an order of the band's own."""
    return F.min_by(F.struct(*columns), F.xxhash64("band", "item"))


def _links_across_groups(
    places: DataFrame,
    groups: DataFrame,
    bodies_of: Callable[[HashFilter], DataFrame],
    features: Features,
    similarity: float,
) -> DataFrame:
    """Links that connect different groups, from all pairs that share a band but not a group."""
    own = F.coalesce("component", "item")
    members = places.join(groups, F.col("item") == F.col("node"), "left").select(*places.columns, own.alias("group"))
    sizes = members.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n"))
    split = sizes.groupBy("band").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    # Of two items, one was the leader of the other.
    split = split.filter("n > most and n > 2").select("band", "n")
    members = stored(members.join(split, "band"), "near_groups")
    few = members.filter(F.col("n") <= FEW_ITEMS)
    others = few.select("band", F.struct("item", "sketch_0", "sketch_1", "group").alias("other"))
    different = (F.col("group") != F.col("other.group")) & (F.col("item") < F.col("other.item"))
    alike = _alike("sketch_0", "sketch_1", "other.sketch_0", "other.sketch_1")
    pairs = _distinct_pairs(few.join(others, "band").filter(different & alike))
    many = members.filter(F.col("n") > FEW_ITEMS).select("band", "item", "group")
    bodies = _bodies(_ends(pairs).unionByName(many.select("item")), bodies_of)
    linked = _linked_groups(many.join(bodies, "item"), features, similarity)
    return stored(_verified(pairs, bodies, features, similarity).unionByName(linked), "near_groups")


def _linked_groups(members: DataFrame, features: Features, similarity: float) -> DataFrame:
    """Pairs of groups that a link connects, found by comparing all ``members`` of each band.

    Every two blocks of a band meet in one cell; a band of one block is a cell itself.
    """
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ITEMS, F.sum(F.length("body")) / BLOCK_CHARS))
    sizes = members.groupBy("band").agg(blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("item"), "blocks")
    every = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    met = F.filter(every, lambda block: (block != F.col("own")) | (F.col("blocks") == 1))
    cells = F.transform(met, lambda block: F.struct(F.least("own", block), F.greatest("own", block)))
    dealt = members.join(sizes, "band").withColumn("own", own).select("band", F.explode(cells).alias("cell"), "group", "body")

    def compared(cell: pa.Table) -> pa.Table:
        ids = cell.column("group").combine_chunks().dictionary_encode()
        group = ids.indices.to_numpy().astype(np.int64)
        keys = _text_keys(cell.column("body").combine_chunks(), features)
        total = np.bincount(_owner(keys), minlength=len(group))
        shared = shared_features(keys, len(group))
        close = shared >= (similarity - 1e-12) * np.maximum(total[:, None] + total - shared, 1)
        one, other = np.nonzero(close & (group[:, None] < group))
        links = np.unique(group[one] * len(group) + group[other])
        ends = [ids.dictionary.take(pa.array(x)) for x in (links // len(group), links % len(group))]
        return pa.Table.from_arrays(ends, ["item", "other"])

    schema = StructType([StructField("item", BinaryType()), StructField("other", BinaryType())])
    return dealt.groupBy("band", "cell").applyInArrow(compared, schema)


def shared_features(keys: np.ndarray, n: int) -> np.ndarray:
    """How many features each two of ``n`` texts share."""
    owner = _owner(keys)
    _, feature, holders = np.unique(keys << np.uint64(20), return_inverse=True, return_counts=True)
    common = holders[feature] > 1
    number = (np.cumsum(holders > 1) - 1)[feature[common]]
    order = np.argsort(number)
    owner, number = owner[common][order], number[order]
    shared = np.zeros((n, n))
    for start in range(0, int((holders > 1).sum()), PRODUCT_FEATURES):
        first, after = np.searchsorted(number, (start, start + PRODUCT_FEATURES))
        held = np.zeros((n, PRODUCT_FEATURES), np.float32)
        held[owner[first:after], number[first:after] - start] = 1
        shared += held @ held.T
    return shared


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs of ``item`` and ``other.item``, each once."""
    ends = [end("item", "other.item") for end in (F.least, F.greatest)]
    return stored(pairs.select(ends[0].alias("item"), ends[1].alias("other")).distinct(), "near_groups")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("item", "other")).alias("item"))


def _bodies(items: DataFrame, bodies_of: Callable[[HashFilter], DataFrame]) -> DataFrame:
    """``(item, body)`` of at least the given items, each once."""
    wanted = HashFilter(items.select(digest_hash("item").alias("hash")), "hash")
    if wanted.empty:
        return items.sparkSession.createDataFrame([], BODIES)
    return stored(bodies_of(wanted).dropDuplicates(["item"]), "near_groups")


def _verified(pairs: DataFrame, bodies: DataFrame, features: Features, similarity: float) -> DataFrame:
    """The pairs whose features have at least the given Jaccard similarity."""
    others = bodies.select(F.col("item").alias("other"), F.col("body").alias("other_body"))
    both = pairs.join(bodies, "item").join(others, "other")
    alike = jaccard("body", "other_body", features) >= similarity - 1e-12
    return stored(both.filter(alike).select("item", "other"), "near_groups")


def jaccard(one: str, two: str, features: Features) -> Column:
    """Jaccard similarity of the features of two text columns."""

    @F.arrow_udf(DoubleType())
    def compared(ones: pa.Array, twos: pa.Array) -> pa.Array:
        results = [np.zeros(0)]
        for piece in pieces(pa.RecordBatch.from_arrays([ones, twos], ["one", "two"]), "one"):
            n = piece.num_rows
            keys = [_keys(*features(Texts(piece.column(c)))) for c in ("one", "two")]
            total = sum(np.bincount(_owner(k), minlength=n) for k in keys)
            both = np.sort(np.concatenate(keys))
            shared = np.bincount(_owner(both[1:][both[1:] == both[:-1]]), minlength=n)
            results.append(shared / np.maximum(total - shared, 1))
        return pa.array(np.concatenate(results))

    return compared(one, two)


def _text_keys(texts: pa.Array, features: Features) -> np.ndarray:
    """Distinct features of each text in order, found in one piece of the texts after the other."""
    keys, first = [np.zeros(0, np.uint64)], 0
    for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        keys.append(_keys(*features(Texts(piece.column("text")))) + (np.uint64(first) << np.uint64(44)))
        first += piece.num_rows
    return np.concatenate(keys)


def _keys(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Distinct features in order, the owner in the upper 20 bits and 44 bits of the hash below."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _owner(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(44)).astype(np.int64)


def new_items(digests: list[bytes], wanted: HashFilter, seen: set[bytes]) -> list[int]:
    """Positions of the digests that the filter holds and this task has not met before."""
    hashes = np.frombuffer(b"".join(digests), ">i8")[::2].astype(np.int64)
    found = []
    for i in np.flatnonzero(wanted.holds(hashes)).tolist():
        if digests[i] not in seen:
            seen.add(digests[i])
            found.append(i)
    return found
