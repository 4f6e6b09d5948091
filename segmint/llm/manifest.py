"""Merkle manifest of a dataset: one hash for all rows, and a short proof for each.

Every row is a leaf, the hash of its columns. The leaves of a group lie in the
order of their ids under a tree whose nodes hash up to eight others; the trees
of all groups lie under another one. A row is proved by the hashes beside its
path to the root.

Rows are never sorted. Each group has a bitmap of its ids in words of 64 bits, of which
only those with a bit are kept, and a directory of the bits that are set before each word;
the number of bits before an id is the place of its leaf. Nodes then meet in
arrays of 512 neighbours, which rise three levels at once.

Rows without an id are one leaf at the front of their group. Rows that repeat an id
within a group share a leaf as well: equal rows are no different from a
single one, and if they differ the smallest hash counts and the rows aren't
verified (``conflicting``). An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.sources.workspace import materialize

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

#: Nodes under a node, and the bits of a position among them.
RUN, RUN_BITS = 8, 3
#: Levels that an array of neighbours rises at once.
LEVELS = 3
#: Bits of the position of a word in one step of the directory.
STEP_BITS = 12

NO_ID = -(1 << 63)


def digest(text: Column | str) -> Column:
    """Lowercase hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def written(value: Column | str) -> Column:
    """A value with its length in bytes before it, or ``-`` for null, so that no two rows read alike."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf(columns: Sequence[Column | str]) -> Column:
    """The hash of a row."""
    return digest(F.concat(*map(written, columns)))


def joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


# ------------------------------------------------------------ places

def bits_before(words: DataFrame, spread: int) -> DataFrame:
    """Adds ``before``: set bits in the words before each one of its ``tree``.

    ``words`` has ``tree``, ``word`` and ``ones``; positions differ by less than
    ``spread``. At most 4096 words are put in order together; a wider range is
    counted in stretches of that many first.
    """
    running = Window.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    if spread <= 1 << STEP_BITS:
        return words.withColumn("before", F.coalesce(F.sum("ones").over(running.partitionBy("tree")), F.lit(0)))
    words = words.withColumn("stretch", F.shiftright("word", STEP_BITS))
    stretches = words.groupBy("tree", F.col("stretch").alias("word")).agg(F.sum("ones").alias("ones"))
    # an unaligned range can touch one stretch more
    stretches = bits_before(stretches, (spread >> STEP_BITS) + 2).select(
        "tree", F.col("word").alias("stretch"), F.col("before").alias("before_stretch"))
    inside = F.coalesce(F.sum("ones").over(running.partitionBy("tree", "stretch")), F.lit(0))
    return words.withColumn("inside", inside).join(stretches, ["tree", "stretch"]).select(
        "tree", "word", "ones", (F.col("inside") + F.col("before_stretch")).alias("before"))


def with_places(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, the rank of ``position`` in its ``tree``, from the bitmap of all positions."""
    leaves = leaves.withColumn("word", F.shiftright("position", 6))
    bit = F.col("position").bitwiseAND(63).cast("int")
    bitmap = leaves.groupBy("tree", "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    bitmap = materialize(leaves.sparkSession, bitmap.withColumn("ones", F.bit_count("bits").cast("long")), "id-bitmap")
    low, high = bitmap.agg(F.min("word"), F.max("word")).first()
    directory = bits_before(bitmap.drop("bits"), 0 if low is None else high - low + 1)
    smaller = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    return (leaves.join(bitmap.select("tree", "word", "bits"), ["tree", "word"])
            .join(directory.select("tree", "word", "before"), ["tree", "word"])
            .withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(smaller)))
            .drop("word", "bits", "before"))


# ------------------------------------------------------------ tree

def parents(nodes: Column) -> Column:
    """The hashes of every eight consecutive nodes."""
    starts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(starts, lambda i: digest(joined(F.slice(nodes, i * RUN + 1, RUN))))


def beside(nodes: Column, at: Column) -> Column:
    """The other nodes of the run of position ``at``: those to its left, and those to its right, as texts."""
    own = at.bitwiseAND(RUN - 1)
    start = at - own
    return F.struct(joined(F.slice(nodes, start + 1, own)).alias("left"),
                    joined(F.slice(nodes, at + 2, RUN - 1 - own)).alias("right"))


def with_paths(nodes: DataFrame, height: int) -> DataFrame:
    """The columns of ``nodes``, with the ``root`` of their tree and the ``path`` to it.

    ``nodes`` has ``tree``, ``place`` (without gaps from 0), ``node``,
    ``levels`` (of its tree, at most ``height``) and any ``row``. ``path`` has what lies
    beside a node and its ancestors, level by level.
    """
    if height <= 0:
        return nodes.select("tree", "place", "row", F.col("node").alias("root"),
                            F.expr("CAST(array() AS array<struct<left: string, right: string>>)").alias("path"))
    bits = RUN_BITS * LEVELS
    slots = F.array_sort(F.collect_list(F.struct("place", "node", "row")))
    blocks = nodes.groupBy("tree", "levels", F.shiftright("place", bits).alias("block")).agg(slots.alias("slots"))
    blocks = blocks.withColumn("level_0", F.col("slots.node"))
    for level in range(LEVELS):
        below = F.col(f"level_{level}")
        blocks = blocks.withColumn(f"level_{level + 1}", F.when(F.col("levels") > level, parents(below)).otherwise(below))
    blocks = materialize(nodes.sparkSession, blocks, "tree-blocks")

    tops = blocks.select("tree", F.col("block").alias("place"), F.col(f"level_{LEVELS}")[0].alias("node"),
                         F.greatest(F.col("levels") - LEVELS, F.lit(0)).alias("levels"), F.lit(None).alias("row"))
    above = with_paths(tops, height - LEVELS).select("tree", F.col("place").alias("block"), "root", "path")

    def opened(slot: Column, at: Column) -> Column:
        steps = F.array(*(F.when(F.col("levels") > level, beside(F.col(f"level_{level}"), F.shiftright(at, RUN_BITS * level)))
                          for level in range(LEVELS)))
        return F.struct(slot["place"].alias("place"), slot["row"].alias("row"), F.col("root").alias("root"),
                        F.concat(F.filter(steps, lambda step: step.isNotNull()), F.col("path")).alias("path"))

    return blocks.join(above, ["tree", "block"]).select("tree", F.inline(F.transform("slots", opened)))


def levels_of(nodes: Column) -> Column:
    """Levels between so many nodes and their root: the digits to base eight of the last position."""
    return F.when(nodes > 1, F.length(F.conv((nodes - 1).cast("string"), 10, RUN))).otherwise(0)


def build_tree(nodes: DataFrame) -> DataFrame:
    """:func:`with_paths` for trees of any height."""
    sizes = materialize(nodes.sparkSession, nodes.groupBy("tree").agg(
        levels_of(F.count(F.lit(1))).alias("levels")), "tree-levels")
    height = sizes.agg(F.max("levels")).first()[0] or 0
    return with_paths(nodes.join(sizes, "tree"), height)


# ------------------------------------------------------------ manifest

def merkle_manifest(df: DataFrame, columns: Sequence[str], seen: dict[str, Column] | None = None,
                    key: str = "doc_id", group: str = "lang") -> DataFrame:
    """One row for every ``group`` and ``key`` of ``df``: its leaf, the roots above it, and its proof.

    The leaf covers ``columns``; ``key`` is an integer. ``seen`` gives the
    present value of columns that may have changed since the manifest was made:
    ``folded_root`` follows from the row as it is now and the proof, and
    ``verified`` tells whether it is still ``root``. Other columns of ``df`` play no part.
    """
    spark = df.sparkSession
    present = leaf([(seen or {}).get(name, F.col(name)) for name in columns])
    leaves = df.select(
        written(group).alias("tree"), F.col(group).alias("label"), F.col(key).cast("long").alias("id"),
        F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("position"), leaf(columns).alias("leaf"), present.alias("now"))
    leaves = materialize(spark, leaves, "leaves")
    rows = leaves.groupBy("tree", "position").agg(
        F.any_value("label").alias("label"), F.any_value("id").alias("id"), F.min(F.struct("leaf", "now")).alias("kept"),
        (F.max("leaf") != F.min("leaf")).alias("conflicting"))
    rows = rows.select("tree", "position", F.col("kept.leaf").alias("node"),
                       F.struct("label", "id", "kept.leaf", "kept.now", "conflicting").alias("row"))
    placed = materialize(spark, with_places(rows).drop("position"), "placed-leaves")
    proved = build_tree(placed)

    # the trees of all groups, as many as there are groups, lie under one more
    labels = placed.groupBy("tree").agg(F.any_value("row.label").alias("label"))
    order = Window.orderBy(F.asc_nulls_first("label"))
    groups = proved.groupBy("tree").agg(F.any_value("root").alias("node")).join(labels, "tree")
    tops = build_tree(groups.select(
        F.lit("").alias("tree"), (F.row_number().over(order) - 1).cast("long").alias("place"), "node", F.col("tree").alias("row")))
    tops = tops.select(F.col("row").alias("tree"), F.col("root").alias("top"), F.col("path").alias("top_path"))

    path = F.concat("path", "top_path")
    folded = F.aggregate(path, F.col("row.now"), lambda node, step: digest(F.concat(step["left"], node, step["right"])))
    proof = digest(joined(F.transform(path, lambda step: F.concat(step["left"], step["right"]))))
    return proved.join(tops, "tree").select(
        F.col("row.id").alias(key), F.col("row.label").alias(group), "row.leaf", F.col("root").alias("subroot"), F.col("top").alias("root"),
        proof.alias("proof_sha256"), folded.alias("folded_root"), "row.conflicting",
    ).withColumn("verified", (F.col("folded_root") == F.col("root")) & ~F.col("conflicting"))


#: One document in three is read with its capital letters gone, to show that the manifest notices.
CHANGED = "crc32(string(doc_id)) % 3 = 0"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, and a check of it after a third of the texts lost their capital letters."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    text = F.when(F.expr(CHANGED), F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    return merkle_manifest(documents, COLUMNS, {"text": text}).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
