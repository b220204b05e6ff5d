"""Last touches and also-viewed products against direct search, on events and orders built here."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tillroll.operators.browsing import also_viewed_products, last_touches
from tillroll.sources.tables import RAW_SCHEMAS

T0 = datetime(2024, 5, 1)
WEEK = timedelta(days=7)


def test_last_touch_matches_a_search(spark):
    draw = random.Random(4)
    kinds = ["view", "cart", "wishlist", "purchase", "click", None]
    when = lambda: T0 + timedelta(minutes=draw.choice([0, 1, 59, 60, 61, 10080, 10081, draw.randrange(30000)]))
    events = [(i, draw.choice([1, 2, 3, None]), 1, draw.choice(kinds), draw.choice([when(), when(), None]), T0) for i in range(300)]
    # An order exactly a week after a lone event, and one a microsecond later.
    events.append((1000, 9, 1, "view", T0, T0))
    orders = [(i, draw.choice([1, 2, 3, 4]), when(), "S", 1.0, T0) for i in range(120)]
    orders += [(900, 9, T0 + WEEK, "S", 1.0, T0), (901, 9, T0 + WEEK + timedelta(microseconds=1), "S", 1.0, T0), (902, 9, None, "S", 1.0, T0)]

    def search(user, at):
        found = [(e[4], e[0]) for e in events if e[1] == user and e[3] in kinds[:3] and e[4] and at - WEEK <= e[4] <= at]
        return max(found)[1] if found else None

    frame = spark.createDataFrame(orders, "order_id long, user_id long, order_date timestamp, order_status string, total_amount double, updated_at timestamp")
    got = last_touches(frame, spark.createDataFrame(events, RAW_SCHEMAS["user_events"])).collect()
    assert {r["order_id"]: r["touch"] and r["touch"]["event_id"] for r in got} == {o[0]: search(o[1], o[2]) for o in orders if o[2]}
    assert len(got) == len(orders) - 1


@pytest.mark.parametrize("heavy", [2, 6, 500])
def test_also_viewed_matches_all_pairs(spark, heavy):
    draw = random.Random(8)
    viewers = defaultdict(set)
    for user in range(40):
        for product in draw.sample(range(30), 28 if user < 3 else draw.randint(1, 8)):
            viewers[product].add(user)
    # Two products that only heavy accounts viewed, and one seen by nobody else.
    viewers[50], viewers[51], viewers[52] = {0, 1, 2}, {0, 1}, {77}
    rows = [(i, user, product, "view", T0, T0) for i, (product, user) in enumerate((p, u) for p, users in viewers.items() for u in users)]
    rows += [(9000 + i, *row[1:]) for i, row in enumerate(rows[:50])] + [(9990, 5, None, "view", T0, T0), (9991, 5, 52, "cart", T0, T0)]
    scores = defaultdict(list)
    for a, b in combinations(viewers, 2):
        common = len(viewers[a] & viewers[b])
        if common >= 2:
            similarity = common / len(viewers[a] | viewers[b])
            scores[a].append((-similarity, b, common))
            scores[b].append((-similarity, a, common))
    want = {(a, rank, b, common, -s) for a, found in scores.items() for rank, (s, b, common) in enumerate(sorted(found)[:5], 1)}
    got = also_viewed_products(spark.createDataFrame(rows, RAW_SCHEMAS["user_events"]), heavy=heavy)
    assert set(map(tuple, got.collect())) == want
