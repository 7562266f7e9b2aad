"""Near copies against all pairs compared one by one, and the whole pipeline on small odd tables.

All texts are made up for the tests.
"""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

import corpus_pipeline
from reviewkit.llm import languages, near_documents

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ra", "ste", "vo", "li") for c in ("n", "x", "de", "ping")]


def changed(words: list[str], share: float, draw: random.Random) -> list[str]:
    return [draw.choice(WORDS) if draw.random() < share else w for w in words]


def components(bags: dict, threshold: float = 0.8) -> dict:
    """The smallest key that links of at least the threshold connect each key with."""
    first = {key: key for key in bags}

    def top(key):
        while first[key] != key:
            key = first[key]
        return key

    for one, other in combinations(sorted(bags), 2):
        both, either = (bags[one] & bags[other]).total(), (bags[one] | bags[other]).total()
        if both and both >= threshold * either:
            low, high = sorted((top(one), top(other)))
            first[high] = low
    return {key: top(key) for key in bags}


def test_near_documents_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    texts = []
    for _ in range(25):
        words = draw.choices(WORDS, k=draw.randrange(6, 160)) * draw.randrange(1, 3)
        texts += [" ".join(changed(words, draw.choice((0, 0.01, 0.02, 0.03, 0.05)), draw)) for _ in range(draw.randrange(1, 25))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shingled = {}
    for i, text in enumerate(texts):
        words = text.split()
        shingled[i] = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    found = {r.doc_id: r.class_id for r in near_documents.near_document_classes(docs).collect()}
    assert found == components(shingled)


def test_languages_of_one_script(spark):
    draw = random.Random(13)
    syllables = {"first": ["ба", "ко", "ли", "ну", "ше"], "second": ["жи", "ду", "ре", "мо", "ця"], "third": ["の", "語", "山", "川", "人"]}
    rows = [
        (lang, " ".join("".join(draw.choices(own, k=3)) for _ in range(30))) for lang, own in syllables.items() for _ in range(20)
    ]
    learned = languages.language_prototypes(spark.createDataFrame(rows[::2], "lang string, text string"))
    others = spark.createDataFrame(rows[1::2], "lang string, text string").select("lang", languages.language_of("text", learned).alias("p"))
    assert all(r.lang == r.p.lang_pred and r.p.score > 0.5 for r in others.collect())


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, `a.b` string, row string"


@pytest.mark.parametrize("empty", [True, False])
def test_pipeline_of_odd_tables(spark, tmp_path, empty):
    draw = random.Random(14)
    rows = []
    for i in range(0 if empty else 40):
        text = "\n".join(" ".join(draw.choices(WORDS, k=20)) for _ in range(8))
        rows.append((i, text, "en", f"s{i % 2}", len(text), "x", None))
    if rows:
        rows += [(100, rows[0][1], "en", None, 0, None, None), rows[1], (101, None, None, None, None, None, None), (102, "", "", "", 0, "", "")]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in packed}
    assert kept <= set(range(40)) and len(kept) >= (0 if empty else 25)
    filled = {}
    for p in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 for n in filled.values())
