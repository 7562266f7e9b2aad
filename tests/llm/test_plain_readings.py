"""Whole tables against plain Python readings of the same rules, and tables without rows."""

import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewkit.llm import byte_pairs, embeddings, licenses, quality, secrets

KEYED = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRETS = [("assign", KEYED, 1, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
PHRASES = ("mit license", "apache license", "general public license")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_secrets(spark, folder, texts):
    rows = secrets.document_secrets(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        spans = [
            (m.start(), place, kind, m.end())
            for place, (kind, pattern, group, least) in enumerate(SECRETS)
            for m in pattern.finditer(texts[r.doc_id]) if len(m[group]) >= least
        ]
        counts = Counter(s[2] for s in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_quality_counts(spark, folder, texts):
    rows = quality.document_quality_verdicts(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed,
        )
        assert not (failed and r.kept)


def test_license_phrases(spark, folder, texts):
    rows = licenses.document_licenses(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [i for p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(found), min(found, default=None), max(found, default=None)
        )


def test_token_counts(spark, folder, texts):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(byte_pairs.vocabulary_path())
    for r in byte_pairs.document_token_counts(spark, folder).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert r.n_bytes == len(texts[r.doc_id].encode())


def test_tables_without_rows(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.secrets_by_document(none, secrets.SecretLedger(spark, str(tmp_path))).count() == 0
    assert none.select(licenses.licenses(F.col("text"))).count() == 0
    assert byte_pairs.token_counts(none, byte_pairs.vocabulary_path()).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.embedding_links(vectors).count() == 0
