"""Hand-derived cases of the rating rules, on small inputs the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courier_scorecard.operators import scoring
from courier_scorecard.operators.attendance import attendance_weight, ticket_counts
from courier_scorecard.operators.deliveries import credited_deliveries, delivery_credit
from courier_scorecard.operators.eligibility import eligible_deliveries, excluded_clusters
from courier_scorecard.operators.smoothing import paired_rows, stored_rows, to_storage_form
from courier_scorecard.operators.versions import current_deliveries
from courier_scorecard.schemas import RATING_COLUMNS, SOURCE_SCHEMAS

D = dt.date(2025, 3, 1)
T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def after(minutes=0, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


@pytest.fixture()
def order_world(spark):
    riders = frame(spark, "riders", [(7, 70, 2, 1)])
    sellers = frame(spark, "sellers", [(500, 500, "Corner Shop"), (85, 85, "Grocer"),
                                       (1205, 1205, "Pharma"), (501, 500, "ACME REVERSE")])
    clusters = frame(spark, "clusters", [(2, "Riverside")])
    return riders, sellers, clusters


ORDERS = {  # case: (source, seller, minutes, seconds or None for undelivered) -> weight, credit
    "a": ((1, 500, 60, 59), 1.0, 1.0),      # just on time
    "b": ((1, 500, 61, 0), 1.0, 0.0),       # just late
    "c": ((1, 85, 80, 0), 0.75, 0.75),      # grocery on time
    "d": ((9, 500, None, None), 0.5, 0.5),  # e-commerce, undelivered
    "e": ((1, 1205, 45, 0), 1.0, 1.0),      # pharmacy at its limit
    "f": ((9, 85, 10, 0), 1.25, 0.5),       # e-commerce and grocery
    "g": ((9, 1205, 10, 0), 1.5, 0.5),      # e-commerce and pharmacy
    "i": ((None, 500, 10, 0), 1.0, 0.0),    # NULL source
    "j": ((1, 500, -5, 0), 1.0, 1.0),       # delivered early
    "k": ((1, 501, 500, 0), 0.5, 0.5),      # outlet named reverse
}


def _orders(spark, cases):
    rows = []
    for i, case in enumerate(cases):
        (source, seller, minutes, seconds), _, _ = ORDERS[case]
        delivered = None if minutes is None else after(minutes, seconds)
        rows.append((i + 1, 7, seller, 2, source, 1, T0, delivered, T0))
    return frame(spark, "deliveries", rows)


def test_weights_and_credits(spark, order_world):
    riders, sellers, clusters = order_world
    slas = frame(spark, "chain_slas", [(85, 90), (1205, 45), (85, 90)])  # a repeated copy
    cases = list(ORDERS)
    eligible = eligible_deliveries(current_deliveries(_orders(spark, cases)), riders, sellers, clusters)
    got = {r.order_id: (r.weight, r.credit) for r in delivery_credit(credited_deliveries(eligible, slas)).collect()}
    assert got == {i + 1: (ORDERS[c][1], ORDERS[c][2]) for i, c in enumerate(cases)}


def test_grocery_order_without_own_limit_earns_full_credit(spark, order_world):
    riders, sellers, clusters = order_world
    slas = frame(spark, "chain_slas", [(1205, 45)])
    orders = frame(spark, "deliveries", [(1, 7, 85, 2, 1, 1, T0, after(50), T0)])
    eligible = eligible_deliveries(current_deliveries(orders), riders, sellers, clusters)
    row = delivery_credit(credited_deliveries(eligible, slas)).first()
    assert (row.weight, row.credit, row.sla_minutes) == (0.75, 1.0, 60)


def test_latest_version_decides_eligibility(spark, order_world):
    riders, sellers, clusters = order_world
    orders = frame(spark, "deliveries", [
        (1, 7, 500, 2, 1, 1, T0, after(5), T0),
        (1, 7, 500, 2, 1, 7, T0, after(5), after(30)),   # later version: status 7 is not counted
        (1, 7, 500, 2, 1, 7, T0, after(5), after(30)),   # exact repeat
        (2, 7, 500, 2, 1, 7, T0, after(5), T0),
        (2, 7, 500, 2, 1, 2, T0, after(5), after(30)),   # later version becomes counted
    ])
    eligible = eligible_deliveries(current_deliveries(orders), riders, sellers, clusters)
    assert [r.order_id for r in eligible.collect()] == [2]


def test_look_alike_names_are_excluded(spark):
    clusters = frame(spark, "clusters", [(2, "Latest Extension"), (3, "Brisamar contest"), (4, "Ulo"),
                                         (5, None), (19, "Onboarding Pool"), (6, "Varnapur HUB")])
    riders = frame(spark, "riders", [(1, None, 99, 1)])
    deliveries = frame(spark, "deliveries", [])
    got = {r.cluster_id: r.reason for r in excluded_clusters(clusters, riders, deliveries).collect()}
    assert got == {2: "test", 3: "test", 5: "no_name", 19: "reserved", 6: "hub", 99: "unknown"}


HOURS = [((3.9, 0), 4.0), ((3.9, 2), 11.0), ((3.9, None), 9.0), ((4.0, 2), 4.0), ((13.0, 0), 13.0),
         ((13.1, 1), 9.0), ((None, 0), None)]


def test_hours_repair(spark):
    from courier_scorecard.operators.attendance import hours_repair
    riders = frame(spark, "riders", [(i, 100 + i, 2, 1) for i in range(len(HOURS))])
    profiles = frame(spark, "rider_profiles",
                     [(100 + i, "A", "B", "C", "FT", shift) for i, ((_, shift), _) in enumerate(HOURS)])
    marks = frame(spark, "attendance", [(i, D, 0, hours, T0) for i, ((hours, _), _) in enumerate(HOURS)])
    got = {r.rider_id: r.total_hours for r in hours_repair(marks, riders, profiles).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(HOURS)}


def test_ticket_counts_skip_additions_and_unknown_categories(spark):
    cats = frame(spark, "ticket_categories", [(1, "Late"), (2, "Payout ADDITION "), (3, None)])
    tickets = frame(spark, "tickets", [
        (10, 7, T0, 1, "made up for the test", T0),
        (10, 7, T0, 1, "made up for the test", T0),   # repeated copy counts once
        (11, 7, T0, 2, None, T0),
        (12, 7, T0, 3, None, T0),
        (13, 7, T0, 99, None, T0),
        (14, None, T0, 1, None, T0),
    ])
    row = ticket_counts(tickets, cats).collect()
    assert [(r.rider_id, r.tickets_count, r.ticket_points, r.all_tickets) for r in row] == [(7, 1, -10, 4)]


SCORE_SCHEMA = ("rider_id bigint, date date, rider_name string, cluster_id bigint, cluster_name string, "
                "city string, role string, attendance_status int, total_hours double, "
                "tickets_count bigint, ticket_points bigint")
ORDER_SCHEMA = ("rider_id bigint, date date, rider_name string, cluster_id bigint, cluster_name string, "
                "city string, role string, order_completed bigint, ecom_orders bigint, bb_orders bigint, "
                "pharmacy_orders bigint, other_orders bigint, n_order_count double, delivery_sla double")

DAYS = [  # status, hours, volume, credit, tickets -> score, rating (after rounding)
    ((0, 8.0, 4.25, 3.25, 0), 58.9, 2.2),
    ((0, 8.0, 4.25, 3.25, 2), 47.1, 1.9),
    ((0, 9.0, 0.75, 1.0, 0), 78.3, 2.6),
    ((0, 8.0, 0.0, 0.0, 0), 0.0, 0.8),
    ((2, 9.0, 0.0, 0.0, 0), -35.0, 0.0),
    ((4, 9.0, 0.0, 0.0, 5), -17.5, 0.4),
    ((2, 9.0, 0.0, 0.0, 20), 35.0, 1.6),
    ((0, 8.0, 8.0, 8.0, 20), -80.0, -1.0),
    ((0, 4.0, 28.0, 28.0, 0), 200.0, 5.0),
    ((0, None, 2.0, 2.0, 0), 60.0, 2.2),
]


def test_one_day_scores_and_cold_ratings(spark):
    att_rows, ord_rows = [], []
    for i, ((status, hours, volume, credit, tickets), _, _) in enumerate(DAYS):
        att_rows.append((i, D, "N", 2, "C", "City", "FT", status, hours, tickets, -10 * tickets))
        if volume:
            ord_rows.append((i, D, "N", 2, "C", "City", "FT", 1, 0, 0, 0, 1, volume, credit))
    att = spark.createDataFrame(att_rows, SCORE_SCHEMA)
    orders = spark.createDataFrame(ord_rows, ORDER_SCHEMA)
    got = {r.rider_id: (r.score, r.rating) for r in scoring.cold_start_rating(scoring.daily_score(att, orders)).collect()}
    assert got == {i: (score, rating) for i, (_, score, rating) in enumerate(DAYS)}


def test_orders_in_another_cluster_are_lost(spark):
    att = spark.createDataFrame([(1, D, "N", 2, "C", "City", "FT", 0, 8.0, 0, 0)], SCORE_SCHEMA)
    orders = spark.createDataFrame([(1, D, "N", 3, "C", "City", "FT", 4, 0, 0, 0, 4, 4.0, 4.0)], ORDER_SCHEMA)
    row = scoring.daily_score(att, orders).first()
    assert (row.n_order_count, row.attendance_bonus, row.score) == (0.0, 0, 0.0)


NINE_DAYS = [  # day, status, score -> weighted_score, days_counted, rating
    (1, 0, 50.0, 50.0, 0, 2.0), (2, 0, 80.0, 80.0, 1, 2.7), (3, 0, 61.0, 70.5, 2, 2.5),
    (4, 3, 0.0, 70.5, 2, 2.5), (5, 0, 40.0, 60.3, 3, 2.2), (6, 2, -35.0, 31.7, 4, 1.6),
    (7, 0, 90.0, 49.2, 5, 2.0), (9, 0, 20.0, 20.0, 0, 1.3),
]


def _score_row(spark, day, status, score):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("rider_id", "bigint"), ("date", "date"), ("cluster_id", "bigint"), ("city", "string"),
        ("attendance_status", "int"), ("total_hours", "double"), ("order_per_hour", "double"),
        ("n_order_count", "double"), ("ecom_orders", "bigint"), ("bb_orders", "bigint"),
        ("pharmacy_orders", "bigint"), ("other_orders", "bigint"), ("delivery_sla", "double"),
        ("percent_delivery_sla", "double"), ("tickets_count", "bigint"), ("score", "double")])
    return spark.createDataFrame([(1, day, 2, "Ulo", status, 8.0, 0.0, 0.0, 0, 0, 0, 0, 0.0, 0.0, 0, score)], cols)


def test_one_rider_over_nine_days(spark, scratch):
    from courier_scorecard.plans.daily import run_day
    from courier_scorecard.sources.ratings_store import RatingsTable
    store = RatingsTable(spark, f"{scratch}/ratings").create()
    start = dt.date(2025, 3, 1)
    for day_no, status, score, *_ in NINE_DAYS:
        day = start + dt.timedelta(days=day_no - 1)
        run_day(store, _score_row(spark, day, status, score), day)
    got = {r.date: (r.weighted_score, r.days_counted, r.rating) for r in store.read().collect()}
    want = {start + dt.timedelta(days=n - 1): (w, k, rating) for n, _, _, w, k, rating in NINE_DAYS}
    assert got == want


def test_carried_rows_are_rerated_from_the_rounded_state(spark):
    state = spark.createDataFrame(
        [(1, 2, "Ulo", dt.date(2025, 2, 28), 0, 8, 0.0, 0, 0, 0, 0, 0, 0.0, 0.0, 0, 61.8, 3, 61.8, 2.2)],
        "rider_id bigint, cluster_id bigint, city string, date date, attendance_status int, "
        "total_hours bigint, order_per_hour double, n_order_count bigint, ecom_orders bigint, "
        "bb_orders bigint, pharmacy_orders bigint, other_orders bigint, delivery_sla double, "
        "percent_delivery_sla double, tickets_count bigint, score double, days_counted bigint, "
        "weighted_score double, rating double")
    no_scores = _score_row(spark, D, 0, 0.0).limit(0)
    rows = stored_rows(paired_rows(no_scores, state)).collect()
    assert [(r.date, r.weighted_score, r.rating) for r in rows] == [(dt.date(2025, 2, 28), 61.8, 2.3)]


def test_rounding_halves_to_even_on_the_scaled_double(spark):
    from courier_scorecard.functions.rules import round_one_decimal
    df = spark.createDataFrame([(2.25,), (2.75,), (114.14999999999999,)], "x double")
    assert [r[0] for r in df.select(round_one_decimal(F.col("x"))).collect()] == [2.2, 2.8, 114.2]


def test_storage_form(spark):
    rows = spark.createDataFrame(
        [(1, 2, "MIDDLE EAST", D, 0, 4.5, 0.5, 4.2, 0, 0, 0, 0, 0.0, 0.0, 0, 1200.0, 0, -1200.0, 5.0)],
        ", ".join(f"{c} {t}" for c, t in zip(RATING_COLUMNS, [
            "bigint", "bigint", "string", "date", "int", "double", "double", "double", "bigint",
            "bigint", "bigint", "bigint", "double", "double", "bigint", "double", "bigint", "double",
            "double"])))
    r = to_storage_form(rows).first()
    assert (r.total_hours, r.n_order_count, r.city, r.score, r.weighted_score) == (5, 4, "MIDDL", 999.99, -999.99)


def test_state_without_a_count_takes_the_running_mean_branch(spark):
    schema = ("rider_id bigint, cluster_id bigint, city string, date date, attendance_status int, "
              "total_hours bigint, order_per_hour double, n_order_count bigint, ecom_orders bigint, "
              "bb_orders bigint, pharmacy_orders bigint, other_orders bigint, delivery_sla double, "
              "percent_delivery_sla double, tickets_count bigint, score double, days_counted bigint, "
              "weighted_score double, rating double")
    state = spark.createDataFrame(
        [(1, 2, "Ulo", dt.date(2025, 2, 28), 0, 8, 0.0, 0, 0, 0, 0, 0, 0.0, 0.0, 0, 50.0, None, 50.0, 2.0)], schema)
    row = paired_rows(_score_row(spark, D, 0, 80.0), state).first().new_row
    assert (row.weighted_score, row.days_counted) == (None, None)


def test_policy_from_a_config_mapping():
    from courier_scorecard.policy import DEFAULT_POLICY, RatingPolicy
    policy = RatingPolicy.from_mapping({"bb_weight": 0.8, "shift_default_hours": [[0, 4.0], [2, 11.0]]})
    assert policy.bb_weight == 0.8 and policy.shift_default_hours == DEFAULT_POLICY.shift_default_hours
    assert hash(policy)
    with pytest.raises(ValueError, match="bogus"):
        RatingPolicy.from_mapping({"bogus": 1})
