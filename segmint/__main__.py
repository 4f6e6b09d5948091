"""Command line: ``python -m segmint <job> --source DIR --warehouse DIR --as-of YYYYCC``.

Jobs:

* ``profile``   build one campaign's profiles into ``<warehouse>/profiles``;
* ``train``     train per-market models from those profiles into
  ``<warehouse>/models``;
* ``score``     score those profiles with the stored models into
  ``<warehouse>/segments``;
* ``backfill``  build every campaign from ``--as-of`` to ``--last``, resuming.

``--country`` limits any job to one market, which is validated first.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever the launcher set.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from segmint.plans import profiling, segmentation, storage
from segmint.sources.models import load_centres


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="segmint", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["profile", "train", "score", "backfill"])
    parser.add_argument("--source", required=True, help="folder of the source tables")
    parser.add_argument("--warehouse", required=True, help="folder of the output tables")
    parser.add_argument("--as-of", required=True, help="campaign YYYYCC")
    parser.add_argument("--last", help="last campaign of a backfill")
    parser.add_argument("--country", help="work on one market only")
    parser.add_argument("--lenient", action="store_true",
                        help="skip window campaigns without data instead of failing")
    args = parser.parse_args(argv)
    if args.last and args.job != "backfill":
        parser.error("--last is for backfill only")
    if args.lenient and args.job != "profile":
        parser.error("--lenient is for profile only")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"segmint-{args.job}").getOrCreate()
    base = args.warehouse.rstrip("/")
    profiles_path = f"{base}/profiles"
    countries = None
    if args.country:
        profiling.validate_run_arguments(spark, args.source, args.country, args.as_of)
        countries = [args.country]
    if args.job == "profile":
        rows = profiling.run_profiles(spark, args.source, profiles_path, args.as_of,
                                      countries=countries, strict=not args.lenient)
        logging.info("profiles written: %d", rows.count())
    elif args.job == "train":
        profiles = profiling.read_profiles(spark, profiles_path, args.as_of, countries)
        result = segmentation.train_from_profiles(spark, profiles, f"{base}/models")
        for country, reason in sorted(result.failed.items()):
            logging.error("market %s not trained: %s", country, reason)
    elif args.job == "score":
        profiles = profiling.read_profiles(spark, profiles_path, args.as_of, countries)
        rows = segmentation.run_scoring(spark, profiles, load_centres(spark, f"{base}/models", countries),
                                        f"{base}/segments")
        logging.info("segments written: %d", rows.count())
    else:
        built = storage.backfill(spark, args.source, profiles_path, args.as_of,
                                 args.last or args.as_of, country=args.country)
        logging.info("campaigns built: %s", ", ".join(built) or "none")
    return 0


if __name__ == "__main__":
    sys.exit(main())
