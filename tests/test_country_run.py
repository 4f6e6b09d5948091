"""Single-market runs: arguments are validated before anything is read or written."""

import os

import pytest

from segmint.operators.clustering import lloyd
from segmint.plans import profiling, segmentation
from segmint.sources.workspace import fresh_dir
from segmint.spec import DEFAULT_SEGMENTS


@pytest.mark.parametrize("country,as_of", [
    ("BR", "202503"),    # on the market list but not active
    ("ZZ", "202503"),    # not on the market list
    ("CL", "202519"),    # campaign out of range
    ("CL", "2025-03"),   # not a campaign label
    ("CL", "20253"),
])
def test_invalid_arguments_write_nothing(spark, sf001, country, as_of):
    out = fresh_dir(spark, "t-country")
    with pytest.raises(profiling.InvalidRunArguments):
        profiling.run_country_profiles(spark, sf001, out, country, as_of)
    assert not os.path.exists(out.replace("file:", ""))


def test_one_market_equals_its_rows_of_the_all_market_run(spark, sf001):
    one = profiling.run_country_profiles(spark, sf001, fresh_dir(spark, "t-country"), "CL",
                                         "202503")
    every = profiling.build_profiles(spark, sf001).where("country = 'CL'")
    assert one.count() == every.count() and one.exceptAll(every).count() == 0


def test_one_market_scores_as_it_does_among_all(spark, sf001):
    own = segmentation.score_country_run(spark, sf001)
    among_all = segmentation.score_segments(spark, sf001, "202505").where("country = 'CL'")
    assert own.count() == among_all.count() > 0
    assert own.exceptAll(among_all).count() == 0


def test_one_market_trains_to_the_means_of_its_members(spark, sf001):
    features = list(DEFAULT_SEGMENTS.model_features)
    centres = {(r.country, r.segment): [r[f] for f in features] for r in segmentation.train_country_run(spark, sf001).collect()}
    assert sorted(centres) == [("AR", s) for s in range(6)]
    inliers = segmentation.training_inliers(spark, sf001, "202418").where("country = 'AR'")
    again = lloyd(spark, inliers, centres, features, max_steps=1)
    assert all(again.members[key] for key in centres)
    assert all(abs(a - b) < 1e-6 for key in centres for a, b in zip(centres[key], again.centres[key]))


def test_runs_with_wrong_arguments_are_rejected(spark, sf001):
    for job in (segmentation.train_country_run, segmentation.score_country_run):
        for country, as_of in (("cl", "202503"), ("CL", "202503\n"), ("CL", "202519"), ("ZZ", "202503")):
            with pytest.raises(profiling.InvalidRunArguments):
                job(spark, sf001, country, as_of)
