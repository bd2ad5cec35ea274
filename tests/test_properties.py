"""Property tests: random orders against a plain-Python statement of the credit rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courier_scorecard.operators.deliveries import credited_deliveries, delivery_credit
from courier_scorecard.operators.eligibility import eligible_deliveries
from courier_scorecard.operators.versions import current_deliveries
from courier_scorecard.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)
CHAINS = [85, 1205, 500, None]            # grocery, pharmacy, a chain without a limit, no chain
LIMITS = {85: 90, 1205: 45}
OUTLETS = ["Shop", "ACME Reverse", "reverse pickups"]

order = st.tuples(st.sampled_from([1, 9, None]),                 # source
                  st.sampled_from(CHAINS),                        # seller's chain
                  st.sampled_from(OUTLETS),                       # outlet name
                  st.one_of(st.none(), st.integers(-600, 12_000)))  # seconds to delivery


def expected(source, chain, outlet, seconds, limits):
    ecom3 = True if source == 9 or "reverse" in outlet.lower() else (None if source is None else False)
    ecom, bb, pharmacy = bool(ecom3), chain == 85, chain == 1205
    plain = ecom3 is False
    weight = 1.0 if not (ecom or bb or pharmacy) else 0.5 * ecom + 0.75 * bb + 1.0 * pharmacy
    minutes = None if seconds is None else int(seconds / 60)   # truncated toward zero
    own = limits.get(chain) if chain is not None else None
    limit = own if own is not None else 60
    if plain and bb and own is not None and minutes is not None and minutes <= own:
        credit = 0.75
    elif plain and minutes is not None and minutes <= limit:
        credit = 1.0
    elif ecom:
        credit = 0.5
    else:
        credit = 0.0
    return weight, credit


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=st.lists(order, min_size=1, max_size=40), drop_grocery_limit=st.booleans())
def test_credit_rules(spark, orders, drop_grocery_limit):
    limits = {k: v for k, v in LIMITS.items() if not (drop_grocery_limit and k == 85)}
    sellers, rows = [], []
    for i, (source, chain, outlet, seconds) in enumerate(orders):
        sellers.append((1000 + i, chain, outlet))
        delivered = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
        rows.append((i + 1, 7, 1000 + i, 2, source, 1, T0, delivered, T0))
    def frame(name, data):
        return spark.createDataFrame(data, SOURCE_SCHEMAS[name])
    eligible = eligible_deliveries(current_deliveries(frame("deliveries", rows)),
                                   frame("riders", [(7, 70, 2, 1)]), frame("sellers", sellers),
                                   frame("clusters", [(2, "Riverside")]))
    slas = frame("chain_slas", list(limits.items()))
    got = {r.order_id: (r.weight, r.credit) for r in delivery_credit(credited_deliveries(eligible, slas)).collect()}
    want = {i + 1: expected(*o, limits) for i, o in enumerate(orders)}
    assert got == want
