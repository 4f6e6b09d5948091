"""URL filter: host and path rules, then boosted trees on the look of a URL.

The longest rule that fits decides. For all other URLs gradient-boosted trees
judge lexical features: length, depth, digit ratio, entropy, parameters, and
how often URLs with the same host suffixes are unwanted. They are trained on
labelled URLs. Rules state a policy and say little about how an unwanted URL
looks, so they are no labels; words that are typical of unwanted hosts give
some where nobody has labelled URLs by hand.

A null URL, or one without ``://``, has an empty host and path and fits no
rule. Where the labels are all alike or absent, that label, or else ``allow``,
is the verdict on every URL that no rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.batches import free_name
from segmint.operators.joins import join_small
from segmint.sources.workspace import materialize

BLOCK, ALLOW = "block", "allow"


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)

#: Words in the host of an unwanted URL.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

#: Labelled URLs to train the trees on, at most about this many.
SAMPLE_URLS = 100_000
#: Trees, and how deep they are.
TREES, TREE_DEPTH = 10, 4
#: Labels at a host's end whose statistics are features: the top-level domain and the site.
SUFFIX_LABELS = (1, 3)
#: URLs that a suffix is assumed to have besides those seen, with the overall share blocked.
PRIOR_URLS = 1

#: Lexical features as expressions over ``url``, ``host`` and ``path``.
FEATURES = {
    "url_length": "double(length(url))",
    "host_length": "double(length(host))",
    "host_depth": "double(length(host) - length(replace(host, '.', '')))",
    "path_depth": "double(length(path) - length(replace(path, '/', '')))",
    "digit_ratio": "length(regexp_replace(url, '[^0-9]', '')) / greatest(length(url), 1)",
    "parameters": "double(length(regexp_replace(split_part(url, '?', 2), '[^=]', '')))",
    "entropy": """aggregate(array_distinct(split(url, '')), 0D, (sum, c) -> sum - CASE WHEN c = '' THEN 0D ELSE
        (length(url) - length(replace(url, c, ''))) / length(url)
        * log2((length(url) - length(replace(url, c, ''))) / length(url)) END)""",
}


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def fitting_rule(host: str, path: str, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda rule: len(rule.text)):
        fits = (F.concat(F.lit("."), host).endswith(f".{rule.host}")) & F.col(path).startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass
class UrlModel:
    """Boosted trees with the suffix statistics they were trained on, or one verdict for all."""

    blocked_share: float
    suffixes: DataFrame | None = None
    trees: GBTClassificationModel | None = None


def _lexical(df: DataFrame) -> DataFrame:
    """Add the features of ``url``, ``host`` and ``path``, and the host's suffixes."""
    df = df.withColumn("url", F.coalesce("url", F.lit("")))
    return df.withColumns({name: F.expr(text) for name, text in FEATURES.items()} | {
        f"suffix_{labels}": F.substring_index("host", ".", -labels) for labels in SUFFIX_LABELS})


def _assembled(df: DataFrame, model: UrlModel, counted: str = "all") -> DataFrame:
    """Add the share blocked of each suffix among ``all`` labelled URLs or the ``other`` half, and put all features in a vector."""
    names = []
    for labels in SUFFIX_LABELS:
        names.append(f"blocked_{labels}")
        share = (F.col(f"{counted}_blocked") + PRIOR_URLS * model.blocked_share) / (F.col(f"{counted}_urls") + PRIOR_URLS)
        own = model.suffixes.where(F.col("labels") == labels).select(
            F.col("suffix").alias(f"suffix_{labels}"), share.alias(names[-1]))
        df = join_small(df, own, f"suffix_{labels}", "left")
    df = df.fillna(model.blocked_share, names)
    return VectorAssembler(inputCols=[*FEATURES, *names], outputCol="features").transform(df)


def train_url_model(labelled: DataFrame, sample_urls: int = SAMPLE_URLS) -> UrlModel:
    """Learn from the columns ``url`` and ``blocked`` (boolean, null where unknown).

    All labelled URLs count for the suffix statistics. The trees are trained on
    a bounded sample of one half, beside the statistics of the other half: these
    hold no label of the URLs to train on, which would give the answer away.
    """
    spark = labelled.sparkSession
    labelled = labelled.where("blocked IS NOT NULL").select(
        "url", F.col("blocked").cast("double").alias("label"), F.expr("xxhash64(url) % 2 = 0").alias("for_trees"))
    suffixes = F.explode(F.array(*(
        F.struct(F.lit(labels).alias("labels"), F.substring_index("host", ".", -labels).alias("suffix"))
        for labels in SUFFIX_LABELS))).alias("of")
    other = F.when(~F.col("for_trees"), F.col("label"))
    suffixes = labelled.withColumn("host", host_of("url")).select("label", "for_trees", suffixes)
    suffixes = materialize(spark, suffixes.groupBy("of.labels", "of.suffix").agg(
        F.sum("label").alias("all_blocked"), F.count("label").alias("all_urls"),
        F.coalesce(F.sum(other), F.lit(0.0)).alias("other_blocked"), F.count(other).alias("other_urls")), "url-suffixes")
    total, blocked = suffixes.where(F.col("labels") == SUFFIX_LABELS[0]).agg(F.sum("all_urls"), F.sum("all_blocked")).first()
    if not total or blocked in (0, total):
        return UrlModel(blocked / total if total else 0.0)
    model = UrlModel(blocked / total, suffixes)
    rows = labelled.where("for_trees").where(F.rand(42) * total < sample_urls)
    rows = _lexical(rows.withColumns({"host": host_of("url"), "path": path_of("url")}))
    training = materialize(spark, _assembled(rows, model, "other").select("features", "label"), "url-features")
    if training.select("label").distinct().count() < 2:
        return UrlModel(float(round(model.blocked_share)))
    model.trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=42).fit(training.coalesce(4))
    return model


def label_by_words(df: DataFrame, url: str = "url", words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """``url`` and ``blocked``, which tells whether one of ``words`` stands in the host."""
    return df.select(F.col(url).alias("url"), host_of(url).rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)").alias("blocked"))


def judge_urls(df: DataFrame, model: UrlModel, url: str = "url", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``, the trees' chance of a block.

    Columns of ``df`` with the name of a new one are left out.
    """
    new = ("host", "path", "rule", "verdict", "block_score")
    row = free_name(df, "row")
    carried = F.struct(F.lit(0), *(c for c in df.columns if c.lower() not in new)).alias(row)
    rows = df.select(carried, F.col(url).alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("found", fitting_rule("host", "path", rules))
    if model.trees:
        rows = model.trees.transform(_assembled(_lexical(rows), model))
        score = vector_to_array("probability")[1]
    else:
        score = F.lit(float(model.blocked_share))
    rows = rows.withColumn("block_score", score)
    own = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return rows.select(*(F.col(row)[c].alias(c) for c in df.columns if c.lower() not in new), "host", "path",
                       F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "block_score")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, train_url_model(label_by_words(pages)))
