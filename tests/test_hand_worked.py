"""A small made-up market worked out by hand: every eligibility rule and both catalog rules.

The tables below are invented for the test; each line exercises one rule.
"""

from decimal import Decimal

import pytest

from segmint.operators.eligibility import window_inputs
from segmint.operators.metrics import grain_cells
from segmint.operators.profiles import build_profiles, profile_cells, profile_dropouts
from segmint.plans.profiling import ANY_PERIOD
from segmint.sources.tables import MissingPeriodError, SourceTables
from segmint.spec import (
    CATALOG_SCHEMA,
    DEFAULT_PROFILE,
    MARKET_SCHEMA,
    OFFER_SCHEMA,
    PRODUCT_SCHEMA,
    SALES_SCHEMA,
)

AS_OF = "201803"

PRODUCTS = [(1, "A", "FRAGANCIAS"), (2, "B", "MAQUILLAJE"), (3, "D", "FRAGANCIAS"),
            (4, "C", "OTHER"), (5, "C", "CUIDADO PERSONAL")]
OFFERS = [("001", "01"), ("030", "01"), ("002", "02")]
CATALOG = [("201715", "00010"), ("201718", "00010"), ("201718", "00010"), ("201801", "00010"),
           ("201801", "00020"), ("201801", "00000")]
# entity, period, ref_period, product, sale_code, offer, units, net, rate
LINES = [
    (1, "201718", "201718", 1, "00010", "001", 2, 60, 3),   # counts twice under any_period
    (1, "201801", "201801", 1, "00020", "001", 4, 180, 3),  # second active period
    (1, "201801", "201801", 2, "00020", "001", 1, 30, 3),   # second brand
    (1, "201801", "201801", 3, "00020", "001", 2, 120, 3),  # category grain only
    (1, "201802", "201802", 2, "00010", "001", 3, 45, 3),   # only under any_period
    (1, "201801", "201718", 1, "00020", "001", 9, 90, 3),   # dropped: reference period
    (1, "201801", "201801", 1, "00000", "001", 9, 90, 3),   # dropped: sentinel code
    (1, "201801", "201801", 1, "00020", "030", 9, 90, 3),   # dropped: blocked offer
    (1, "201801", "201801", 1, "00020", "002", 9, 90, 3),   # dropped: profit type
    (1, "201801", "201801", 4, "00020", "001", 9, 90, 3),   # dropped: category
    (1, "201715", "201715", 1, "00010", "001", 9, 90, 3),   # dropped: before the window
    (2, "201801", "201801", 5, "00020", "001", 2, 20, 2),   # cancelled by the next line
    (2, "201801", "201801", 5, "00020", "001", -2, -20, 2),
    (3, "201801", "201801", 5, "00020", "001", 1, 10, 2),   # ordinary line
    (3, "201801", "201801", 5, "00020", "001", 1, 10, 0),   # units count, revenue does not
    (4, "201801", "201801", 3, "00020", "001", 1, 30, 3),   # category cell but no profile
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hand"))
    country = "PE"
    sales = [(country, p, r, e, prod, code, offer, units, Decimal(net), Decimal(rate), None)
             for e, p, r, prod, code, offer, units, net, rate in LINES]
    spark.createDataFrame(sales, SALES_SCHEMA).write.parquet(f"{root}/sale_facts.parquet")
    spark.createDataFrame([(country, p, c, None, None) for p, c in CATALOG],
                          CATALOG_SCHEMA).write.parquet(f"{root}/sale_codes.parquet")
    spark.createDataFrame([(country, o, t, "X") for o, t in OFFERS],
                          OFFER_SCHEMA).write.parquet(f"{root}/offer_kinds.parquet")
    spark.createDataFrame([(p, b, c, "x", "201701") for p, b, c in PRODUCTS],
                          PRODUCT_SCHEMA).write.parquet(f"{root}/product_master.parquet")
    spark.createDataFrame([(country, "Peru", "PEN", True)],
                          MARKET_SCHEMA).write.parquet(f"{root}/markets.parquet")
    return SourceTables(spark, root)


def _cells(tables, spec):
    inputs = window_inputs(tables, AS_OF, spec, strict=False)
    cells = profile_cells(inputs, spec)
    out = {}
    for grain in ("brand", "category", "cross"):
        for r in grain_cells(cells, grain).collect():
            out[(r["entity_id"], r[2])] = (r["n_periods"], r["units"], r["pup"], r["psp"],
                                               r["ppu"])
    return out, cells


SAME = {
    (1, "A"): (2, 6, 3, 40, 13.3333), (1, "B"): (1, 1, 1, 10, 10),
    (1, "FG"): (2, 8, 4, 60, 15), (1, "AFG"): (2, 6, 3, 40, 13.3333),
    (1, "MQ"): (1, 1, 1, 10, 10), (1, "BMQ"): (1, 1, 1, 10, 10),
    (3, "C"): (1, 2, 2, 5, 2.5), (3, "CP"): (1, 2, 2, 5, 2.5), (3, "CCP"): (1, 2, 2, 5, 2.5),
    (4, "FG"): (1, 1, 1, 10, 10),
}
ANY = dict(SAME)
ANY.update({
    (1, "FG"): (2, 10, 5, 70, 14), (1, "AFG"): (2, 8, 4, 50, 12.5),
    (1, "MQ"): (2, 7, 3.5, 20, 5.7143), (1, "BMQ"): (2, 7, 3.5, 20, 5.7143),
})


@pytest.mark.parametrize("spec,expected", [(DEFAULT_PROFILE, SAME), (ANY_PERIOD, ANY)],
                         ids=["same_period", "any_period"])
def test_cells(tables, spec, expected):
    got, _ = _cells(tables, spec)
    assert set(got) == set(expected)
    for key, (n, u, pup, psp, ppu) in expected.items():
        gn, gu, gpup, gpsp, gppu = got[key]
        assert (gn, gu) == (n, u), key
        assert gpup == pytest.approx(pup) and gpsp == pytest.approx(psp), key
        assert gppu == pytest.approx(ppu, abs=1e-4), key


def test_profiles_and_dropouts(tables):
    inputs = window_inputs(tables, AS_OF, strict=False)
    rows = {r["entity_id"]: r for r in build_profiles(inputs, AS_OF).collect()}
    assert set(rows) == {1, 3}
    one = rows[1]
    assert one["pup_a"] == Decimal("3.0000") and one["ppu_a"] == Decimal("13.3333")
    assert one["pup_a_fg"] == Decimal("3.0000") and one["pup_b_mq"] == Decimal("1.0000")
    assert one["pup_c"] == 0 and one["ppu_tf"] == 0
    assert one["pup_tercile"] == 3 and one["ppu"] == 0
    assert rows[3]["ppu_c_cp"] == Decimal("2.5000")
    _, cells = _cells(tables, DEFAULT_PROFILE)
    drop = {r["entity_id"]: (r["has_brand"], r["has_category"], r["has_cross"])
            for r in profile_dropouts(cells).collect()}
    assert drop == {4: (False, True, False)}


def test_strict_window_fails_on_missing_campaign(tables):
    with pytest.raises(MissingPeriodError):
        window_inputs(tables, AS_OF, strict=True)


def test_strict_span_fails_like_a_strict_window(tables):
    from segmint.operators.eligibility import span_inputs

    with pytest.raises(MissingPeriodError):
        span_inputs(tables, ["201802", "201803"], strict=True)
    lenient = span_inputs(tables, ["201802", "201803"], strict=False)
    assert set(lenient.periods) == {"201715", "201716", "201717", "201718", "201801",
                                    "201802", "201803"}
