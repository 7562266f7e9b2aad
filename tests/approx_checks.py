"""Exact answers and error checks for the approximate analyses, computed with DuckDB."""

from __future__ import annotations

import math

from tests.oracle import duckdb_rows

_WORDS = r"regexp_extract_all(text, '[^,;\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+')"
_YEAR = "CAST(year(make_timestamp(epoch_s * 1000000)) AS INT)"


def check_distinct_reviewers(rows, tables_dir):
    exact = dict(duckdb_rows(tables_dir, """
        SELECT product_id, count(DISTINCT user_id) FROM product_reviews
        WHERE product_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""))
    got = {r[0]: r[1] for r in rows}
    assert set(got) == set(exact)
    for p, n in exact.items():
        if n <= 100:
            assert got[p] == n, (p, got[p], n)
        else:
            assert abs(got[p] - n) <= 0.05 * n, (p, got[p], n)


def check_vocabulary(rows, tables_dir):
    exact = dict(duckdb_rows(tables_dir, f"""
        SELECT review_year, count(DISTINCT word) FROM (
          SELECT {_YEAR} AS review_year, unnest({_WORDS}) AS word
          FROM (SELECT DISTINCT * FROM product_reviews) WHERE epoch_s IS NOT NULL AND text IS NOT NULL)
        GROUP BY 1"""))
    got = {r[0]: r[1] for r in rows}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n, (y, got[y], n)


def check_quantiles(rows, tables_dir):
    per_user = duckdb_rows(tables_dir, f"""
        SELECT {_YEAR} AS y, count(*) FROM (SELECT DISTINCT * FROM product_reviews)
        WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL GROUP BY y, user_id""")
    by_year = {}
    for y, c in per_user:
        by_year.setdefault(y, []).append(c)

    def exact(values, p):
        values = sorted(values)
        need = math.ceil(p * len(values) - 1e-9)
        return values[max(need, 1) - 1]

    got = {(r[0], round(r[1], 4)): r[2] for r in rows}
    assert len(got) == 3 * len(by_year)
    for y, values in by_year.items():
        for q in (0.5, 0.9, 0.99):
            lo, hi = exact(values, max(q - 0.01, 0)), exact(values, min(q + 0.01, 1))
            assert lo <= got[(y, q)] <= hi, (y, q, got[(y, q)], lo, hi)


def check_top_words(rows, tables_dir, eps=0.001, k=10):
    counts = duckdb_rows(tables_dir, f"""
        SELECT review_year, word, count(*) FROM (
          SELECT {_YEAR} AS review_year, unnest({_WORDS}) AS word
          FROM (SELECT DISTINCT * FROM product_reviews) WHERE epoch_s IS NOT NULL AND text IS NOT NULL)
        GROUP BY 1, 2""")
    true, totals = {}, {}
    for y, w, n in counts:
        true.setdefault(y, {})[w] = n
        totals[y] = totals.get(y, 0) + n
    listed = {}
    for y, w, n_est, rnk in rows:
        listed.setdefault(y, {})[w] = n_est
    assert set(listed) == set(true)
    for y, words in true.items():
        ranked = sorted(words.items(), key=lambda kv: (-kv[1], kv[0]))
        t = ranked[min(k, len(ranked)) - 1][1]
        slack = eps * totals[y]
        assert len(listed[y]) == min(k, len(words))
        for w, n_est in listed[y].items():
            assert abs(n_est - words[w]) <= slack, (y, w)
            assert words[w] >= t - 2 * slack, (y, w)
        for w, n in words.items():
            if n > t + 2 * slack:
                assert w in listed[y], (y, w)


def check_jaccard(rows, tables_dir):
    exact = duckdb_rows(tables_dir, """
        WITH liked AS (SELECT DISTINCT user_id, product_id FROM product_reviews
                       WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL),
             sizes AS (SELECT user_id, count(*) AS n FROM liked GROUP BY 1 HAVING count(*) >= 3),
             l AS (SELECT * FROM liked WHERE user_id IN (SELECT user_id FROM sizes)),
             pairs AS (SELECT a.user_id AS ua, b.user_id AS ub, count(*) AS s
                       FROM l a JOIN l b ON a.product_id = b.product_id AND a.user_id < b.user_id GROUP BY 1, 2)
        SELECT ua, ub, CAST(s AS DOUBLE) / (sa.n + sb.n - s)
        FROM pairs JOIN sizes sa ON sa.user_id = ua JOIN sizes sb ON sb.user_id = ub""")
    j = {(a, b): v for a, b, v in exact}
    targets = {p for p, v in j.items() if v >= 0.5}
    got = {(r[0], r[1]): r[2] for r in rows}
    assert len(got) == len(rows)
    assert len(targets & set(got)) >= 0.95 * len(targets)
    for p, est in got.items():
        assert j.get(p, 0.0) >= 0.4, p
        assert abs(est - j[p]) <= 0.05, p
