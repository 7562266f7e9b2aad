"""Count the tokens of a byte-level BPE vocabulary without producing them.

A word starts as one symbol per byte.  The adjacent pair with the lowest merge
rank is merged again and again, and every merge takes one symbol away, so the
number of tokens is the number of bytes minus the number of merges.  A heap
gives the next pair and a linked list the neighbours, which makes a long
unbroken string cost n log n.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reviewkit.llm.chunks import ChunkMemory
from reviewkit.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

#: How byte-level vocabularies split a text before merging: contractions, letters, digits, other
#: signs (each with a space before it) and white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_signs() -> list[str]:
    """The visible sign that stands for each byte: itself if printable, else the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(0x100 + hidden.index(b)) for b in range(256)]


class PairMerger:
    """Token counts by the merge ranks of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.signs = byte_signs()
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.chunks = ChunkMemory(self._count_chunk)
        self.words: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Number of tokens of ``text``; a special token's string counts as one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(self.chunks.of(part)) for part in parts)

    def _count_chunk(self, chunk: str) -> int:
        return sum(map(self._count_word, SPLIT.findall(chunk)))

    def _count_word(self, word: str) -> int:
        found = self.words.get(word)
        if found is None:
            found = self.merged_length([self.signs[b] for b in word.encode("utf-8", "replace")])
            if len(word) <= ChunkMemory.LONGEST:
                if len(self.words) >= ChunkMemory.MOST:
                    self.words.clear()
                self.words[word] = found
        return found

    def merged_length(self, symbols: list[str]) -> int:
        """Number of symbols left when no adjacent pair can be merged any more."""
        ranks, n = self.ranks, len(symbols)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [(ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or symbols[i] is None or ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i] += symbols[j]
            symbols[j] = None
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (right, i))
            if (h := before[i]) >= 0 and (left := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (left, h))
        return n - merges


@lru_cache(maxsize=1)
def merger(path: str) -> PairMerger:
    """The worker's merger for a vocabulary file, with the words it has already counted."""
    return PairMerger(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of each text under the vocabulary file at ``vocabulary``, which every worker can read."""

    @F.arrow_udf(LongType())
    def counted(texts: pa.Array) -> pa.Array:
        count = merger(vocabulary).count
        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return counted(text)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``; a NULL text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        token_count(text, vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every stored document, and whether it is over the token limit."""
    return token_counts(read_table(spark, tables_dir, "documents"), vocabulary_path())
