"""Packing without padding: every sequence full, every token once. All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewkit.llm.byte_pairs import vocabulary_path
from reviewkit.llm.pattern_packing import Patterns, pack_without_padding


@pytest.mark.parametrize("seed", range(30))
def test_patterns_fill_every_sequence(seed):
    draw = random.Random(seed)
    capacity = draw.choice([8, 16, 64])
    counts = Counter(draw.randint(1, capacity) if seed % 3 else draw.choice([1, capacity // 2 + 1]) for _ in range(draw.randint(1, 400)))
    patterns, filled = Patterns(counts, capacity), defaultdict(list)
    for length, n in counts.items():
        for sequence, offset, line in zip(*patterns.find(np.full(n, length), np.arange(n))):
            parts = [(0, length, sequence, offset)] if line < 0 else list(patterns.cut(int(line), length))
            assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
            assert sum(p[1] for p in parts) == length
            for _, part, where, at in parts:
                filled[where].append((at, part))
    sizes = []
    for parts in filled.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(p for _, p in parts[:i]) for i in range(len(parts))]
        sizes.append(sum(part for _, part in parts))
    total = sum(length * n for length, n in counts.items())
    assert sizes.count(capacity) == total // capacity
    assert sorted(s for s in sizes if s < capacity) == [1 << b for b in range(10) if total % capacity >> b & 1]


def check(docs, tokenizer):
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack_without_padding(docs, vocabulary_path()).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        end = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (end, len(ids))
            end += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : end].tobytes())
        assert end == len(ids)
    lengths = []
    for parts in places.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        lengths.append(sum(n for _, n in parts))
    assert all(n <= 1024 and n & (n - 1) == 0 for n in lengths)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_documents_come_back_whole(spark, tokenizer, table):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "documents.parquet")), tokenizer)


def test_odd_texts(spark, tokenizer):
    texts = [None, "", " ", "word " * 30_000, "x" * 5000, "é 中文 \U0001f600", "<|endoftext|> inside", *["same text"] * 300]
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    check(spark.createDataFrame(rows, "doc_id long, text string, length string, `rank.x` int"), tokenizer)
    assert pack_without_padding(spark.createDataFrame([], "doc_id long, text string"), vocabulary_path()).count() == 0
