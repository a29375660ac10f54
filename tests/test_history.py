"""Running totals, purchase-time features and review words on small hand-made tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from leadtime.operators.running import totals_up_to
from leadtime.plans.history import build_purchase_time_features, delivery_share_by_day
from leadtime.plans.reviews import score_complaints
from leadtime.sources.schemas import SOURCE_SCHEMAS


def test_running_totals_match_a_plain_sum(spark):
    """One key holds most events, spans are short, and keys and positions may be missing."""
    rng = random.Random(5)

    def place():
        return rng.choice(["hot"] * 6 + ["rare", None]), rng.choice([None, *range(-40, 60)])
    events = [(*place(), rng.randrange(9)) for _ in range(600)]
    rows = [(i, *place()) for i in range(200)]
    got = totals_up_to(spark.createDataFrame(rows, "id int, k string, at bigint"),
                       spark.createDataFrame(events, "k string, at bigint, v bigint"), ["k"], "at", ["v"], span=7)
    expected = {i: sum(v for key, place, v in events if key == k and None not in (key, at, place) and place <= at)
                for i, k, at in rows}
    assert {r.id: r.v for r in got.collect()} == expected


def write_tables(spark, folder, orders):
    """Made-up orders ``(id, status, bought, handed over, delivered)``, each with a line of one seller."""
    tables = {
        "shop_orders": [(i, "c", status, bought, None, carrier, arrived, "2018-03-01 00:00:00")
                        for i, status, bought, carrier, arrived in orders],
        "order_items": [(i, 1, "p", "s", "", 1.0, 1.0) for i, *_ in orders],
        "sellers": [("s", 2, "t", "S")], "shop_customers": [("c", "u", 1, "t", "R")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


ORDERS = [("a", "delivered", "2018-01-01 10:00:00", "2018-01-02 10:00:00", "2018-01-05 10:00:00"),
          ("b", "delivered", "2018-01-02 10:00:00", "2018-01-03 10:00:00", "2018-01-04 10:00:00"),
          ("x", "canceled", "2018-01-02 11:00:00", None, None),
          ("c", "shipped", "2018-01-05 10:00:00", None, None),
          ("d", None, "2018-01-05 10:00:01", None, None)]


def test_features_see_only_the_past(spark, tmp_path, scratch_root):
    def features(name, orders):
        found = build_purchase_time_features(spark, write_tables(spark, tmp_path / name, orders), root=f"{scratch_root}/{name}")
        return {r.order_id: tuple(r)[5:] for r in found.collect()}
    got = features("all", ORDERS)
    assert got["a"] == (0, 0, None, None)
    # Handed over, or delivered, in the very second of the purchase: no longer open, but not yet past.
    assert got["b"] == (0, 0, None, None) and got["c"] == (0, 1, 2.0, 2.0)
    assert got["d"] == (1, 2, 3.0, 3.0)
    earlier = features("early", ORDERS[:3])
    assert all(got[i] == earlier[i] for i in earlier)


def test_open_orders_stay_in_the_share(spark, tmp_path):
    got = [tuple(r) for r in delivery_share_by_day(spark, write_tables(spark, tmp_path / "t", ORDERS)).orderBy("day").collect()]
    assert got == [("R", 2, 2, 1, pytest.approx(0.5)), ("R", 4, 1, 1, 1.0)]


def test_words_of_other_reviews_decide(spark):
    """Made-up reviews: a good score with the words of bad ones, in other case and composition."""
    texts = [(1, "péssimo atraso"), (1, "atraso"), (2, "PÉSSIMO"), (5, "ótimo"), (5, "ótimo produto"), (4, "ótimo"),
             (5, "Péssimo atraso atraso"), (3, "único"), (5, "123 !"), (5, None)]
    reviews = spark.createDataFrame([(str(i), "o", score, None, text, "", "") for i, (score, text) in enumerate(texts)],
                                    SOURCE_SCHEMAS["order_reviews"])
    got = {r.review_id: r for r in score_complaints(reviews.union(reviews)).collect()}
    assert set(got) == set("01234567") and got["6"].words == 2
    assert [i for i in got if got[i].hidden_complaint] == ["6"]
    only_good = score_complaints(reviews.where(F.col("review_score") > 3)).collect()
    assert {(r.complaint_score, r.hidden_complaint) for r in only_good} == {(None, False)}
    assert score_complaints(reviews.limit(0)).collect() == []
