"""Run settings, table schemas and column naming shared by every job.

A profile run is described by two frozen specs: :class:`ProfileSpec` (which
sales lines count and how they are grouped) and :class:`SegmentSpec` (how
profiles become features, outliers and segments).  The wide column lists of
the profile and segment tables are generated from the brands and categories
of the spec, so adding a brand changes configuration, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Offer types that never count towards a profile (the source lists 082 twice;
# it appears once here).
BLOCKED_OFFER_TYPES = (
    "030", "031", "040", "050", "051", "061", "062", "065", "066", "068",
    "071", "072", "077", "078", "079", "082", "083", "085", "090", "091",
    "093", "098", "099", "109",
)

# Category names as stored in the product master, with their two-letter code.
CATEGORY_CODES = (
    ("CUIDADO PERSONAL", "CP"),
    ("FRAGANCIAS", "FG"),
    ("MAQUILLAJE", "MQ"),
    ("TRATAMIENTO CORPORAL", "TC"),
    ("TRATAMIENTO FACIAL", "TF"),
)

PROFILED_BRANDS = ("A", "B", "C")

# Model inputs after normalisation, in the model's vector order.
MODEL_FEATURES = ("share_a", "share_c", "share_cp", "share_mq", "share_tc", "price_fg")

MEASURE_TYPE = T.DecimalType(12, 4)
KEY_COLUMNS = ("country", "exposure_period", "as_of_period", "entity_id")
PARTITION_COLUMNS = ("country", "as_of_period")


@dataclass(frozen=True)
class ProfileSpec:
    """Which sales lines count towards a profile and how they are grouped."""

    window: int = 6
    periods_per_year: int = 18
    invalid_sale_code: str = "00000"
    profit_type: str = "01"
    blocked_offer_types: tuple[str, ...] = BLOCKED_OFFER_TYPES
    brands: tuple[str, ...] = PROFILED_BRANDS
    categories: tuple[tuple[str, str], ...] = CATEGORY_CODES
    # "same_period": a line's sale code must be listed in its own campaign.
    # "any_period": category and cross grains match the code in any window
    # campaign, counting the line once per listing campaign.
    catalog_match: str = "same_period"
    # Dimension sides larger than this are joined without a broadcast.
    max_broadcast_rows: int = 1_000_000
    # Partitions of the buyer-keyed base; None takes as many as the number of
    # sales lines needs.
    buyer_partitions: int | None = None

    @property
    def category_codes(self) -> tuple[str, ...]:
        return tuple(code for _, code in self.categories)

    @property
    def cross_keys(self) -> tuple[str, ...]:
        return tuple(b + c for b in self.brands for c in self.category_codes)

    def brand_suffixes(self) -> list[tuple[str, str]]:
        return [(b, b.lower()) for b in self.brands]

    def category_suffixes(self) -> list[tuple[str, str]]:
        return [(c, c.lower()) for c in self.category_codes]

    def cross_suffixes(self) -> list[tuple[str, str]]:
        return [
            (b + c, f"{b.lower()}_{c.lower()}")
            for b in self.brands
            for c in self.category_codes
        ]

    def measure_columns(self) -> list[str]:
        """The 46 pivoted measure columns of the profile, in table order."""
        names = []
        for measure in ("pup", "ppu"):
            for block in (self.brand_suffixes(), self.category_suffixes(), self.cross_suffixes()):
                names.extend(f"{measure}_{suffix}" for _, suffix in block)
        return names

    def profile_columns(self) -> list[str]:
        return [*KEY_COLUMNS, *self.measure_columns(), "pup", "ppu", "pup_tercile", "ppu_tercile"]


@dataclass(frozen=True)
class SegmentSpec:
    """How profiles become features, outlier flags and segments."""

    k: int = 6
    seed: int = 10
    fence_multiplier: float = 1.5
    model_features: tuple[str, ...] = MODEL_FEATURES
    # Relative rank error of the sketch that brackets exact quartiles.
    quantile_accuracy: int = 10_000
    # Relative rank error of approximate quartiles (1 / accuracy).
    approx_accuracy: int = 1_000
    # Fences from exact quartiles (default) or from the sketch alone, which
    # skips the bracket pass for very large markets.
    exact_fences: bool = True
    # Distinct points of a market that the first fit starts from. All points
    # then take part in the steps that settle the centres.
    fit_sample: int = 100_000
    # Spark ML iterates until no centre moves more than ``fit_tolerance``;
    # distributed Lloyd steps then confirm (or finish) the fixed point where
    # every centre is its members' mean.
    fit_max_iter: int = 100
    fit_tolerance: float = 1e-9
    fit_parallelism: int = 8
    profile: ProfileSpec = field(default_factory=ProfileSpec)

    def share_columns(self) -> list[str]:
        return [f"share_{s}" for _, s in self.profile.brand_suffixes()] + [
            f"share_{s}" for _, s in self.profile.category_suffixes()
        ]

    def price_columns(self) -> list[str]:
        return [f"price_{s}" for _, s in self.profile.brand_suffixes()] + [
            f"price_{s}" for _, s in self.profile.category_suffixes()
        ]

    def feature_columns(self) -> list[str]:
        return self.share_columns() + self.price_columns()


DEFAULT_PROFILE = ProfileSpec()
DEFAULT_SEGMENTS = SegmentSpec()


# Declared read schemas of the source tables.  Reading with a schema skips
# footer inference and keeps codes with leading zeros as strings.
SALES_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("ref_period", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("sale_code", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("net_amount", T.DecimalType(18, 2)),
    T.StructField("fx_rate", T.DecimalType(12, 4)),
    T.StructField("loaded_at", T.TimestampType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("sale_code", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("list_price", T.DecimalType(18, 2)),
])

OFFER_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("profit_type", T.StringType()),
    T.StructField("offer_name", T.StringType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("launch_period", T.StringType()),
])

MARKET_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

CENTRE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("trained_as_of", T.StringType()),
    *[T.StructField(f, T.DoubleType()) for f in MODEL_FEATURES],
])

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]
LINE_COLUMNS = [c for c in SALES_COLUMNS if c != "loaded_at"]


def profile_schema(spec: ProfileSpec = DEFAULT_PROFILE) -> T.StructType:
    """Schema of the 54-column profile table."""
    fields = [T.StructField(c, T.StringType()) for c in KEY_COLUMNS[:3]]
    fields.append(T.StructField("entity_id", T.LongType()))
    fields += [T.StructField(c, MEASURE_TYPE) for c in spec.measure_columns()]
    fields += [T.StructField("pup", MEASURE_TYPE), T.StructField("ppu", MEASURE_TYPE)]
    fields += [T.StructField("pup_tercile", T.IntegerType()),
               T.StructField("ppu_tercile", T.IntegerType())]
    return T.StructType(fields)


def segment_schema(spec: SegmentSpec = DEFAULT_SEGMENTS) -> T.StructType:
    """Schema of the 21-column segment table."""
    fields = [T.StructField(c, T.StringType()) for c in KEY_COLUMNS[:3]]
    fields.append(T.StructField("entity_id", T.LongType()))
    fields += [T.StructField(c, T.DoubleType()) for c in spec.feature_columns()]
    fields.append(T.StructField("segment", T.IntegerType()))
    return T.StructType(fields)
