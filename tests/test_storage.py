"""Write semantics: partition overwrite, append, resumable backfill, segment merge, ingest."""

from segmint.plans import profiling
from segmint.sources.workspace import fresh_dir


def test_overwrite_replaces_only_written_partitions(spark, sf001):
    table = fresh_dir(spark, "t-profiles")
    first = profiling.run_profiles(spark, sf001, table, "202502", strict=False).count()
    once = profiling.run_profiles(spark, sf001, table, "202503", strict=False).count()
    profiling.run_profiles(spark, sf001, table, "202503", strict=False)
    back = profiling.read_profiles(spark, table)
    counts = {r[0]: r[1] for r in back.groupBy("as_of_period").count().collect()}
    assert counts == {"202502": first, "202503": once}
    assert back.select("country", "as_of_period", "entity_id").distinct().count() == back.count()


def test_append_keeps_both_copies(spark, sf001):
    table = fresh_dir(spark, "t-profiles")
    n = profiling.run_profiles(spark, sf001, table, "202503", mode="append", strict=False).count()
    profiling.run_profiles(spark, sf001, table, "202503", mode="append", strict=False)
    assert profiling.read_profiles(spark, table).count() == 2 * n


def test_chained_run_twice_replaces_its_partitions(spark, sf001):
    from segmint.plans.segmentation import run_profile_and_segments
    from segmint.sources.models import load_centres

    warehouse = fresh_dir(spark, "t-warehouse")
    first = run_profile_and_segments(spark, sf001, warehouse).count()
    run_profile_and_segments(spark, sf001, warehouse)
    segments = spark.read.parquet(f"{warehouse}/segments")
    assert segments.count() == first
    assert segments.select("country", "entity_id").distinct().count() == first
    centres = load_centres(spark, f"{warehouse}/models")
    assert centres.count() == centres.select("country", "segment").distinct().count()


def test_multi_window_build_equals_one_window_at_a_time(spark, sf001):
    from functools import reduce

    from segmint.operators.eligibility import span_inputs, window_inputs
    from segmint.operators.profiles import build_profiles, build_profiles_for
    from segmint.sources.tables import SourceTables

    tables = SourceTables(spark, sf001)
    as_ofs = ["202417", "202418", "202501", "202502"]
    multi = build_profiles_for(span_inputs(tables, as_ofs, strict=False), as_ofs)
    singles = reduce(lambda a, b: a.unionByName(b), [
        build_profiles(window_inputs(tables, a, strict=False), a) for a in as_ofs])
    assert multi.count() == singles.count()
    assert multi.exceptAll(singles).count() == 0 and singles.exceptAll(multi).count() == 0
