"""Mixing sources to target weights under a token budget.

The budget runs down a tree of domains, languages and sources. At each node
the children share it by weight, but none gets more than the tokens below it;
what one cannot use goes to its siblings first, and only what they cannot use
either is left to the rest of the tree. Each source then gives a prefix of
its documents in an order drawn anew for each epoch from a seed.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.storage import ROW_KEY, settle, with_row_keys
from cartlens.sources.tables import read_table

TREE = ("domain", "language", "source")

# Target shares. Names that are not listed get the share under "other".
WEIGHTS = {
    "domain": {"note": 0.2, "article": 0.5, "book": 0.3},
    "language": {"en": 0.5, "de": 0.2, "fr": 0.2, "other": 0.1},
    "source": {"other": 1.0},
}
# The part of all tokens that the mixture takes.
BUDGET_SHARE = 0.8
MAX_EPOCHS = 3

# Documents of a source are ordered within slices of their seeded hash, so that a large source is many small sorts.
SLICES = 4096


def domain_by_length(tokens: Column) -> Column:
    """Kind of text by its length: note, article or book."""
    return F.when(tokens < 200, "note").when(tokens < 2000, "article").otherwise("book")


def word_count(text: Column) -> Column:
    """Tokens as runs of other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    of_level = weights[level]
    out = F.lit(float(of_level.get("other", 0)))
    for name, share in of_level.items():
        out = F.when(F.col(level) == name, float(share)).otherwise(out)
    return out


def share_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's `budget` among its children by `weight`, up to `capacity`.

    Adds `granted`. Children fill up in the order of capacity over weight; from the
    first that does not fill up, the rest share what is left by weight.
    """
    by_ratio = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), *TREE[: len(parent) + 1])
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    left = F.greatest(F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0)), F.lit(0))
    children = children.withColumn("level", left / F.sum("weight").over(after))
    # A child that fills up needs less than the level; the first that does not fixes the level for all after it.
    children = children.withColumn("open", F.col("level") * F.col("weight") < F.col("capacity"))
    fixed = F.min(F.when(F.col("open"), F.struct(F.col("capacity") / F.col("weight"), F.col("level").alias("level")))).over(
        Window.partitionBy(*parent)
    )["level"]
    granted = F.when(F.col("open"), F.least(fixed * F.col("weight"), F.col("capacity"))).otherwise(F.col("capacity"))
    return children.withColumn("granted", granted).drop("level", "open")


def leaf_budgets(leaves: DataFrame, total: float, weights: dict[str, dict[str, float]]) -> DataFrame:
    """`granted` tokens of each leaf (domain, language, source, capacity); shares of 0 get nothing."""
    for level in TREE:
        # What lies below a share of 0 is no room for tokens.
        leaves = leaves.where(_weight(level, weights) > 0)
    granted = leaves.sparkSession.range(1).select(F.lit(float(total)).alias("granted"))
    for depth, level in enumerate(TREE):
        parent, own = list(TREE[:depth]), list(TREE[: depth + 1])
        children = leaves.groupBy(*own).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights))
        children = children.where("weight > 0 AND capacity > 0")
        granted = granted.withColumnRenamed("granted", "budget")
        # The root is one row, so that every child of it meets the same budget.
        children = children.join(granted, parent) if parent else children.withColumn("budget", F.lit(float(total)))
        granted = share_budget(children, parent).select(*own, "granted")
    return granted


def mix(
    docs: DataFrame,
    weights: dict[str, dict[str, float]] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Choose documents: `docs` (doc_id, text, lang, source) to doc_id, the leaf, n_tokens, copies.

    `copies` says in how many epochs a document is taken; documents that are
    not taken are left out. An epoch takes documents in its order as long as
    the budget is not reached, so a source exceeds its share by less than one
    document. A null language or source is the name "unknown"; texts without
    tokens are never taken. Repeated rows count each. Columns of `docs` that
    are named in `keep` are returned too.
    """
    tokens = word_count(F.col("text"))
    rows = settle(
        docs.select(
            "doc_id",
            domain_by_length(tokens).alias("domain"),
            F.coalesce("lang", F.lit("unknown")).alias("language"),
            F.coalesce("source", F.lit("unknown")).alias("source"),
            tokens.alias("n_tokens"),
            F.xxhash64("text").alias("content"),
            *keep,
        ).where("n_tokens > 0"),
        "mixing-tokens",
    )
    leaves = rows.groupBy(*TREE).agg(F.sum("n_tokens").alias("tokens"))
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * budget_share
    budgets = leaf_budgets(leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs))), total, weights)
    budgets = leaves.join(budgets, list(TREE)).select(
        *TREE,
        F.least(F.floor(F.col("granted") / F.col("tokens")), F.lit(max_epochs)).cast("long").alias("whole"),
        (F.col("granted") % F.col("tokens")).alias("rest"),
    )
    # Only the last epoch is cut short; its order decides who is in the prefix.
    rows = rows.join(budgets, list(TREE)).withColumn("order", F.xxhash64(F.lit(seed), "whole", "doc_id", "content"))
    rows = rows.withColumn("slice", F.shiftrightunsigned("order", 64 - SLICES.bit_length() + 1))
    slices = rows.groupBy(*TREE, "slice").agg(F.sum("n_tokens").alias("in_slice"))
    earlier = Window.partitionBy(*TREE).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)))
    rows = rows.join(slices, [*TREE, "slice"])
    whole_slice = F.col("before") + F.col("in_slice") <= F.col("rest")
    # The budget ends within one slice of each source; only there are documents put in order.
    cut = rows.where(~whole_slice & (F.col("before") < F.col("rest")))
    within = Window.partitionBy(*TREE, "slice").orderBy("order", "doc_id", *keep).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    out = ["doc_id", *TREE, "n_tokens", *keep]
    cut = cut.select(*out, (F.col("whole") + (reached < F.col("rest")).cast("long")).alias("copies"))
    others = rows.where(whole_slice | (F.col("before") >= F.col("rest")))
    others = others.select(*out, (F.col("whole") + whole_slice.cast("long")).alias("copies"))
    return others.unionByName(cut).where("copies > 0")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that make up the mixture, and how often each is repeated."""
    return mix(read_table(spark, data_dir, "documents"))


def keep_mixture(docs: DataFrame) -> DataFrame:
    """The documents of a mixture without repetition, with their columns as they were.

    Rows count singly, even if their doc_id is repeated or null.
    """
    rows = with_row_keys(docs)
    chosen = mix(rows, max_epochs=1, keep=(ROW_KEY,)).select(ROW_KEY)
    return rows.join(chosen.hint("merge"), ROW_KEY, "left_semi").select(*docs.columns)
