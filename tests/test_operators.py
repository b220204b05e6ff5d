"""Operators without a SQL statement, checked against brute-force Python on
small rows built here, including odd rows (nulls, empty text, repeats)."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from tillroll.operators import identity, itemsets, model, ranking
from tillroll.operators.reports import best_customers


def test_disambiguate_suffixes_repeats_by_position():
    assert model.disambiguate(["a", "b", "a", "c", "b", "a"]) == ["a", "b", "a_2", "c", "b_4", "a_5"]
    assert model.disambiguate(["x", "y"]) == ["x", "y"]


def test_disambiguate_columns_keeps_values(spark):
    df = spark.createDataFrame([(1, 2, 3)], "user_id long, order_id long, user_id long")
    out = model.disambiguate_columns(df)
    assert out.columns == ["user_id", "order_id", "user_id_2"]
    assert out.collect()[0] == (1, 2, 3)


def test_global_row_number_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 20), None if i % 11 == 0 else rng.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score int, v double").repartition(7)
    numbered = ranking.global_row_number(df, [F.col("score").desc(), F.col("id").asc()], "pos")
    got = {r.id: r.pos for r in numbered.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_global_row_number_of_empty_frame(spark):
    df = spark.createDataFrame([], "id long")
    assert ranking.global_row_number(df, [F.col("id")]).count() == 0


def _ntile(rank: int, total: int, groups: int) -> int:
    q, rem = divmod(total, groups)
    sizes = [q + 1] * rem + [q] * (groups - rem)
    edge = 0
    for g, size in enumerate(sizes, start=1):
        edge += size
        if rank <= edge:
            return g
    raise AssertionError


def test_ntile_of_rank_matches_definition(spark):
    cases = [(r, n, g) for n in (1, 2, 4, 5, 7, 13, 100) for g in (1, 3, 5) for r in range(1, n + 1)]
    df = spark.createDataFrame(cases, "r long, n long, g int")
    for g in (1, 3, 5):
        part = df.where(F.col("g") == g).select("r", "n", ranking.ntile_of_rank("r", F.col("n"), g).alias("t"))
        for row in part.collect():
            assert row.t == _ntile(row.r, row.n, g), (row.r, row.n, g)


def _union_find_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for a, b in itertools.combinations(rows, 2):
        same_email = a[2] is not None and a[2] != "" and a[2] == b[2]
        same_person = all(v not in (None, "") for v in (a[1], a[3], b[1], b[3])) and (
            a[1].lower() == b[1].lower() and a[3].lower() == b[3].lower()
        )
        if same_email or same_person:
            union(a[0], b[0])
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {uid: (min(g), len(g)) for g in groups.values() for uid in g}


def test_identity_resolution_matches_pairwise_union_find(spark):
    # Made-up shoppers for the test: chains through e-mail and name-and-city,
    # null and empty keys that must not link, case differences that must.
    rows = [
        (1, "Ann Lee", "ann@x.io", "Oslo"),
        (2, "ann lee", "other@x.io", "OSLO"),
        (3, "Bob", "other@x.io", "Rome"),
        (4, "Bob", "bob@x.io", "Rome"),
        (5, "Cy", None, "Lima"),
        (6, "Dee", None, "Lima"),
        (7, "", "", ""),
        (8, "", "", ""),
        (9, None, "solo@x.io", None),
        (10, "Eve", "eve@x.io", None),
        (11, "Eve", "eve2@x.io", None),
        (12, "Zed", "z@x.io", "Kyiv"),
        (13, "zed", "z2@x.io", "kyiv"),
        (14, "Q", "q@x.io", "Baku"),
        (15, "Q", "q@x.io", "Baku"),
    ]
    rng = random.Random(3)
    for uid in range(16, 120):
        rows.append((uid, rng.choice(["Al", "Bo", "Cid", None]), rng.choice([None, f"m{rng.randint(0, 30)}@x.io"]),
                     rng.choice(["Pisa", "Nice", ""])))
    users = spark.createDataFrame(rows, "user_id long, name string, email string, city string")
    got = {r.user_id: (r.identity_id, r.identity_size) for r in identity.shopper_identities(users).collect()}
    assert got == _union_find_groups(rows)


def _brute_itemsets(baskets, min_count):
    counts = {}
    for items in baskets:
        items = sorted(set(items))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {c: n for c, n in counts.items() if n >= min_count}


def test_frequent_itemsets_match_exhaustive_count(spark):
    rng = random.Random(11)
    lines = []
    baskets = {}
    for order in range(1, 400):
        size = rng.choice([1, 1, 2, 3, 4, 6])
        items = [rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 2, 3, 3]) for _ in range(size)]
        for p in items:
            lines.append((order, p))
        baskets[order] = items
    # The same product twice in one order counts once for that order.
    lines.append((1, baskets[1][0]))
    details = spark.createDataFrame(lines, "order_id long, product_id long")
    got = {tuple(r.itemset): (r.size, r.order_count) for r in itemsets.frequent_itemsets(details, 0.02, 2).collect()}
    min_count = itemsets.min_basket_count(len(baskets), 0.02, 2)
    want = _brute_itemsets(baskets.values(), min_count)
    assert got == {c: (len(c), n) for c, n in want.items()}


def test_min_basket_count_is_ceiling_with_floor():
    assert itemsets.min_basket_count(1000, 0.002) == 2
    assert itemsets.min_basket_count(1001, 0.002) == 3
    assert itemsets.min_basket_count(10, 0.002) == 2


def test_best_customers_ranks_ties_by_id(spark):
    rows = [(u, f"n{u}", f"e{u}", "F", "C", float(100 - (u // 3)), u, 1.0) for u in range(1, 40)]
    rows.append((99, None, None, None, None, None, 0, None))
    summary = spark.createDataFrame(
        rows,
        "user_id long, name string, email string, gender string, city string, "
        "total_spent double, total_orders long, avg_order_value double",
    )
    out = best_customers(summary, 20).toPandas()
    assert len(out) == 20
    assert list(out["rank"]) == list(range(1, 21))
    expected = sorted([r for r in rows if r[5] is not None], key=lambda r: (-r[5], r[0]))[:20]
    assert list(out["Name"]) == [r[1] for r in expected]


def _sessions_by_scan(rows, gap_seconds=1800):
    """Sessions found by walking each user's sorted events."""
    by_user = {}
    for user, at, etype in rows:
        if at is not None:
            by_user.setdefault(user, []).append((at, etype))
    out = set()
    for user, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        index, start, prev, n, views = 0, None, None, 0, 0
        for at, etype in evs:
            if prev is None or (at - prev).total_seconds() > gap_seconds:
                if prev is not None:
                    out.add((user, index, start, prev, n, views))
                index, start, n, views = index + 1, at, 0, 0
            n += 1
            views += etype == "view"
            prev = at
        out.add((user, index, start, prev, n, views))
    return out


def test_event_sessions_stitched_across_buckets_match_a_scan(spark):
    from datetime import datetime, timedelta

    from tillroll.operators import events

    rng = random.Random(11)
    base = datetime(2024, 3, 1, 23, 0, 0)
    rows = []
    # One heavy user and a few light ones; gaps of exactly thirty minutes,
    # a microsecond more, repeated timestamps and missing times included.
    for user, count in ((1, 400), (2, 30), (3, 5)):
        at = base
        for _ in range(count):
            step = rng.choice([0, 1, 60, 1799, 1800, 1800.000001, 1801, 4000, 90000])
            at = at + timedelta(seconds=step)
            rows.append((user, at, rng.choice(["view", "cart", "purchase", None])))
    rows.append((4, None, "view"))
    rows.append((5, base, "view"))
    df = spark.createDataFrame(rows, "user_id long, event_timestamp timestamp, event_type string")
    want = _sessions_by_scan(rows)
    # Buckets far narrower than the gap force many sessions across edges.
    for width in (60_000_000, 7 * 60_000_000, events.SESSION_BUCKET_MICROS, 10**12):
        got = {tuple(r) for r in events.event_sessions(df, bucket_micros=width).collect()}
        assert got == want, width


def test_status_transitions_paired_across_buckets_match_a_scan(spark):
    from datetime import datetime, timedelta

    from tillroll.operators import sales

    rng = random.Random(5)
    base = datetime(2024, 5, 1, 22, 0, 0)
    rows = []
    # One order exported many times, a few with one to three versions, exact
    # repeats, padded and lower-case statuses, and a missing status.
    for order, count in ((1, 300), (2, 3), (3, 1), (4, 2)):
        at = base
        for _ in range(count):
            at = at + timedelta(seconds=rng.choice([1, 59, 3600, 86399, 86400, 200000]))
            status = rng.choice(["pending", " PENDING ", "shipped", "Delivered", None])
            rows.append((order, 7, "2024-05-01", status, 10.0, at))
            if rng.random() < 0.1:
                rows.append((order, 7, "2024-05-01", status, 10.0, at))
    rows.append((None, 7, "2024-05-01", "pending", 1.0, base))
    df = spark.createDataFrame(
        rows, "order_id long, user_id long, order_date string, order_status string, total_amount double, updated_at timestamp"
    )
    versions = {}
    for order, _u, _d, status, _a, at in rows:
        if order is not None:
            versions[(order, at)] = None if status is None else status.strip(" ").upper()
    want = {}
    for order in {k[0] for k in versions}:
        seq = sorted((at, st) for (o, at), st in versions.items() if o == order)
        for (t0, s0), (t1, s1) in zip(seq, seq[1:]):
            if s0 != s1:
                n, total = want.get((s0, s1), (0, 0.0))
                want[(s0, s1)] = (n + 1, total + (t1 - t0).total_seconds() / 3600)
    want = {k: (n, round(total / n, 6)) for k, (n, total) in want.items()}
    for width in (60_000_000, 3600_000_000, sales.VERSION_BUCKET_MICROS, 10**13):
        got = {
            (r.from_status, r.to_status): (r.transitions, round(r.avg_hours, 6))
            for r in sales.order_status_transitions(df, bucket_micros=width).collect()
        }
        assert got == want, width


def test_identity_resolution_settles_a_long_chain_in_few_rounds(spark):
    # Made-up shoppers for the test: one chain of 300 linked alternately by
    # a shared e-mail and a shared name and city, ids falling along the
    # chain so the smallest id sits at the far end.
    n = 300
    rows = []
    for pos in range(n):
        uid = n - pos
        email = f"e{pos // 2}@x.io" if pos % 2 == 0 else f"e{(pos - 1) // 2}@x.io"
        link = (pos + 1) // 2
        rows.append((uid, f"n{link}", email, f"c{link}"))
    users = spark.createDataFrame(rows, "user_id long, name string, email string, city string")
    got = {r.user_id: (r.identity_id, r.identity_size) for r in identity.shopper_identities(users).collect()}
    assert got == _union_find_groups(rows)
    assert set(got.values()) == {(1, n)}


def test_tag_rows_keeps_one_copy_of_a_large_group_of_repeats(spark):
    from tillroll.operators import cleaning
    from tillroll.plans.quality import tag_rows
    from tillroll.sources.tables import RAW_SCHEMAS

    # Made-up shoppers for the test: one shopper exported 300 times, a
    # disagreeing copy of it, rows without an e-mail, and a shopper exported
    # twice with only the city differing.
    hot = (1, "Ann", "ann@x.io", "F", "Oslo")
    rows = [hot] * 300 + [(1, "Ann", "ann@x.io", "F", "Rome")]
    rows += [(2, "Bo", None, "M", "Pisa")] * 3 + [(None, "Cy", "cy@x.io", "M", "Lima")]
    rows += [(3, "Dee", "dee@x.io", "F", "Nice"), (3, "Dee", "dee@x.io", "F", "Bari")]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["shoppers"]).repartition(5)
    tagged = tag_rows(raw, "shoppers")
    counts = {tuple(r) for r in tagged.groupBy("user_id", "reason").count().collect()}
    assert counts == {
        (1, "kept", 1),
        (1, "duplicate", 300),
        (2, "missing_required", 3),
        (None, "missing_required", 1),
        (3, "kept", 1),
        (3, "duplicate", 1),
    }
    kept = {tuple(r) for r in tagged.where("reason = 'kept'").drop("reason").collect()}
    assert kept == {tuple(r) for r in cleaning.survivors(raw, "shoppers").collect()}


def test_tag_rows_moves_rows_once_to_find_survivors_and_once_to_mark_them(spark, capsys):
    from tillroll.plans.quality import tag_rows
    from tillroll.sources.tables import RAW_SCHEMAS

    # A made-up shopper.
    tag_rows(spark.createDataFrame([(1, "Ann", "ann@x.io", "F", "Oslo")], RAW_SCHEMAS["shoppers"]), "shoppers").explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and plan.count("Aggregate") == 2


def test_components_settle_on_hard_chains(spark):
    from tillroll.operators.components import connected_components

    rng = random.Random(11)
    shuffled = list(range(10, 1010))
    rng.shuffle(shuffled)
    # The two smallest nodes lie far apart on the first chain; the second visits its nodes in random order.
    first = [2000, *range(2500, 3000), 2001, *range(3000, 3500)]
    edges = [(a, b) for chain in (first, shuffled) for a, b in itertools.pairwise(chain)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*edges, (7, 7), (None, 5)], "a long, b long")).collect()}
    assert got == {x: min(chain) for chain in (first, shuffled) for x in chain}


def test_product_with_only_unrated_reviews_has_no_low_share(spark):
    from tillroll.operators.reviews import product_review_summary

    rows = [(1, "a", "c", 4.0, None), (2, "b", "c", 4.0, 1.0), (2, "b", "c", 4.0, 5.0)]
    df = spark.createDataFrame(rows, "product_id long, product_name string, category string, product_rating double, review_rating double")
    assert {r.product_id: r.low_share for r in product_review_summary(df).collect()} == {1: None, 2: 0.5}


def test_event_funnel_reads_only_what_it_counts(spark, small_dir):
    from tillroll.plans import batch

    plan = batch.event_funnel(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {x.split(":")[0] for x in read.split(",")} == {"event_id", "user_id", "event_type", "received_at"}


def test_rows_picked_whole_are_those_picked_by_column(spark):
    from tillroll.operators import cleaning

    rows = [(1, "b", 5), (1, "a", 3), (2, "c", 4), (1, "late", None), (3, None, 7), (3, "x", 8)]
    df = spark.createDataFrame(rows, "id long, word string, at long")
    for latest, want in ((False, {(1, "a", 3), (2, "c", 4), (3, None, 7)}), (True, {(1, "b", 5), (2, "c", 4), (3, "x", 8)})):
        for whole in (False, True):
            assert {tuple(r) for r in cleaning.keep_version(df, "id", "at", latest, whole).collect()} == want


def test_sessions_are_joined_in_as_many_tasks_as_the_session_shuffles_to(spark):
    from tillroll.operators import events

    df = spark.range(100).selectExpr("id AS user_id", "timestamp_seconds(id) AS event_timestamp", "'view' AS event_type")
    assert events.event_sessions(df).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
