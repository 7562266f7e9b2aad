"""Recommendations against a plain count. All likes are made up for the test."""

import random
from collections import Counter
from reviewkit.plans.affinity import recommended_products, supported_likes


def test_best_supported_products_without_counting_all(spark):
    draw = random.Random(3)
    users = [f"u{i:02}" for i in range(40)]
    liked = {(u, f"p{min(int(draw.paretovariate(0.5)), 300):03}") for u in users for _ in range(30)}
    reviewed = liked | {(u, f"p{draw.randrange(1, 9):03}") for u in users}
    pairs = [(a, b) for a in users for b in users if a < b and (a < "u10" or draw.random() < 0.1)]
    expected = []
    for user in users:
        partners = {b if a == user else a for a, b in pairs if user in (a, b)}
        support = Counter(p for u, p in liked if u in partners and (user, p) not in reviewed)
        best = sorted(support.items(), key=lambda item: (-item[1], item[0]))[:5]
        expected += [(user, p, n, rank) for rank, (p, n) in enumerate(best, 1)]
    frames = [spark.createDataFrame(sorted(rows), "user_id string, product_id string") for rows in (liked, reviewed)]
    found = recommended_products(spark.createDataFrame(pairs, "user_a string, user_b string"), *frames)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_rarely_liked_products_are_not_counted_for_users_with_many_partners(spark):
    links = spark.range(1, 21).selectExpr("0L AS user", "id AS partner")
    common = [(v, p, 20) for v in range(1, 21) for p in range(5)]
    likes = spark.createDataFrame(common + [(v, 100 + v, 1) for v in range(1, 21)], "partner long, product long, likers long")
    none = likes.selectExpr("partner AS user", "product").limit(0)
    assert supported_likes(links, likes, none, 5, popular=5).count() == 100
    assert supported_likes(links, likes, none, 6, popular=5).count() == 120
