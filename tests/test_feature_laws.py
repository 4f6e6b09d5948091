"""Laws of the features: shares of a block sum to 1, batch-scaled prices lie in [0, 1]."""

import numpy as np

from segmint.plans import segmentation
from segmint.spec import DEFAULT_SEGMENTS


def test_shares_sum_to_one_and_prices_in_unit_range(spark, sf001):
    spec = DEFAULT_SEGMENTS
    df = segmentation.segment_features(spark, sf001).toPandas()
    brands = [c for c in spec.share_columns() if c[6:] in ("a", "b", "c")]
    categories = [c for c in spec.share_columns() if c not in brands]
    for block in (brands, categories):
        values = df[block].to_numpy(dtype=float)
        rows = ~np.isnan(values).all(axis=1)
        assert np.allclose(np.nansum(values[rows], axis=1), 1.0, atol=1e-12)
    prices = df[spec.price_columns()].to_numpy(dtype=float)
    finite = prices[~np.isnan(prices)]
    assert finite.min() >= 0.0 and finite.max() <= 1.0
    # Every market reaches both ends of each scaled column it has.
    for _, group in df.groupby("country"):
        for c in spec.price_columns():
            col = group[c].dropna()
            if len(col):
                assert col.min() == 0.0 and col.max() == 1.0
