"""Cells do not depend on the order or partitioning of the sales lines."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from segmint.operators.metrics import all_cells, cell_base

LINE = "country string, entity_id long, brand string, category_code string, period string, " \
       "units long, net_amount decimal(18,2), fx_rate decimal(12,4)"

# Made-up eligible lines: a few buyers, brands, categories and campaigns, with returns.
lines = st.lists(st.tuples(
    st.sampled_from(["X", "Y"]), st.integers(1, 4), st.sampled_from(["A", "B", "C", "D", None]),
    st.sampled_from(["CP", "FG", "MQ"]), st.sampled_from(["202501", "202502", "202503"]),
    st.integers(-3, 5), st.integers(-50, 500), st.sampled_from([0, 1, 2, 3])),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(lines, st.randoms(use_true_random=False), st.integers(1, 7))
def test_cells_independent_of_order(spark, rows, rnd, parts):
    data = [(c, e, b, k, p, u, Decimal(n), Decimal(r)) for c, e, b, k, p, u, n, r in rows]
    shuffled = list(data)
    rnd.shuffle(shuffled)
    a = all_cells(cell_base(spark.createDataFrame(data, LINE)))
    b = all_cells(cell_base(spark.createDataFrame(shuffled, LINE).repartition(parts)))
    key = ["country", "entity_id", "grain", "value", "n_periods", "units"]
    got_a = sorted(map(tuple, a.select(*key).collect()))
    assert got_a == sorted(map(tuple, b.select(*key).collect()))
