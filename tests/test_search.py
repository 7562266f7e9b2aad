"""Phrase search against a full scan, and keys that come back from text files. Small rows are made up for the tests."""

import re
from collections import defaultdict

import pytest
from reviewkit.sinks.text import read_key_value, write_key_value

WORD = re.compile(r"[^,;\s\x1c-\x1f\x85]+")


def words(text):
    return WORD.findall(re.sub(r"[.!?\-]", "", text or "").lower())


def scanned(rows):
    texts = {i: words(text) for i, _, text in rows}
    texts = {i: t for i, t in texts.items() if t}
    mean = sum(map(len, texts.values())) / len(texts)
    starts = defaultdict(lambda: defaultdict(int))
    searches = {tuple(words(summary)) for _, summary, _ in rows} - {()}
    sizes = {len(s) for s in searches}
    for i, text in texts.items():
        for size in sizes:
            for at in range(len(text) - size + 1):
                if (phrase := tuple(text[at : at + size])) in searches:
                    starts[phrase][i] += 1
    found = []
    for phrase, reviews in starts.items():
        scores = sorted((-2.2 * n / (n + 0.3 + 0.9 * len(texts[i]) / mean), i, n) for i, n in reviews.items())
        found += [(" ".join(phrase), r, i, n, round(-s, 9), len(reviews)) for r, (s, i, n) in enumerate(scores[:10], 1)]
    return sorted(found)


def test_keys_come_back_as_they_were(spark, tmp_path):
    keys = ["plain", "a\\b", "tab\there", "line\nbreak\r", "\\t is no tab", "\\\\", ""]
    write_key_value(spark.createDataFrame([(k, [1]) for k in keys], "k string, v array<int>"), str(tmp_path / "kv"), "k", "v")
    found = read_key_value(spark, str(tmp_path / "kv"), "k", "v").collect()
    assert sorted(r.k for r in found) == sorted(keys) and {r.v for r in found} == {"[1]"}
