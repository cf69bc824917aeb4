"""Mixing the sources of a corpus to target weights, in whole numbers of equal blocks.

Every source gets a target number of words. Its documents are dealt by hash to
shards of about a million words, laid end to end there in a seeded order, and
cut into blocks of equally many words. Blocks are then shared out like seats in
a parliament, by the highest quotients of Sainte-Laguë: first to the sources,
then, within a source, to its shards. A shard that holds B blocks and gets K
takes all of them K div B times and a seeded run of K mod B blocks once more.
Since that run is one piece, at most two documents of a shard are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.graph import store
from emberline.sources.tables import read_table

WEIGHTS = (3, 1, 2)
#: The mix holds this many times the words of the corpus, and no source more than `MOST` times its own.
SHARE = 1.5
MOST = 2
BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000

_WORD = r"[^\x20\x09-\x0D]+"
_WHITE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    marks = F.translate(F.regexp_replace(text, _WORD, "x"), _WHITE, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Adds ``target`` to a table of sources (``source``, ``source_size``).

    Sources in the order of their names, null last, take the weights in turn.
    A source that would get more than `most` times its size stops there and
    the others share what is left. Going through the sources by how soon they
    stop, each is offered its part of what the ones before left; the highest
    offer is the level at which all is shared out.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    weighted = sources.withColumns(
        {"weight": F.element_at(F.array(*map(F.lit, map(float, weights))), turn), "limit": F.col("source_size") * float(most)}
    )
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(Window.partitionBy()) * float(share) - before
    offered = weighted.withColumn("offer", left / F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max("offer").over(Window.partitionBy())
    return offered.withColumn("target", F.least("limit", F.col("weight") * level)).drop("weight", "limit", "offer")


def apportion(claims: DataFrame, claim: str, seats: Column, within: Sequence[str] = (), ties: Sequence[str] = ()) -> Column:
    """A column with each row's whole number of `seats`, in proportion to `claim` among the rows of the same `within`.

    Highest quotients of Sainte-Laguë, held to a row's exact part rounded down
    or up: everyone gets the part rounded down, and what is left goes one by
    one to the highest quotients ``part / (2 * seats + 1)``.
    """
    group = Window.partitionBy(*within)
    part = F.coalesce(F.try_divide(F.col(claim) * seats, F.sum(claim).over(group)), F.lit(0.0))
    sure = F.floor(part)
    rank = F.row_number().over(group.orderBy((part / (2 * sure + 1)).desc(), *(F.col(x).asc_nulls_last() for x in ties)))
    return sure + ((part > sure) & (rank <= seats - F.sum(sure).over(group))).cast("long")


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """How many words the mix takes of every document (``doc_id``, ``source``, ``text``).

    Returns one row per document: ``doc_id``, ``source``, ``size`` (its words),
    ``source_size``, ``target`` (of its source), ``taken`` (repeats counted)
    and ``passes``, how often the whole document is taken before the extra run
    of blocks. A null text has no words and nothing is taken of it. A null
    source is a source like others. Rows that are equal, also in their id, are
    documents of their own. The same rows and seed give the same mix, in
    whatever order and partitions they come. Other columns are ignored.
    """
    sized = store(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("place")),
        "document-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sources, weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    shards = F.ceil((F.col("source_size") + F.col("documents")) / shard_words)
    targets = targets.select(
        "source", "source_size", "target", shards.alias("shards"), apportion(targets, "target", blocks, ties=["source"]).alias("source_blocks")
    )
    targets = store(targets.withColumn("number", F.monotonically_increasing_id()).withColumnRenamed("source", "name"), "source-targets")
    dealt = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", F.pmod(F.xxhash64("place"), "shards"))
    held = dealt.groupBy("number", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    held = held.withColumn("blocks", F.ceil(F.col("shard_size") / block_words))
    quota = F.least(apportion(held, "shard_size", F.col("source_blocks"), ["number"], ["shard"]), F.col("blocks") * most)
    held = held.withColumn("quota", quota).where("quota > 0").withColumn("extra", F.col("quota") % F.col("blocks"))
    first = F.pmod(F.xxhash64("number", "shard", F.lit(seed)), F.col("blocks") - F.col("extra") + 1)
    quotas = store(
        held.select(
            "number",
            "shard",
            F.floor(F.col("quota") / F.col("blocks")).alias("passes"),
            (first * block_words).alias("run_start"),
            ((first + F.col("extra")) * block_words).alias("run_end"),
        ),
        "shard-quotas",
    )
    laid = Window.partitionBy("number", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    lined = dealt.withColumn("end", F.sum("size").over(laid)).join(quotas, ["number", "shard"], "left")
    passes = F.coalesce("passes", F.lit(0))
    inside = F.least("end", "run_end") - F.greatest(F.col("end") - F.col("size"), "run_start")
    again = F.when(F.col("run_end").isNotNull() & (inside > 0), inside).otherwise(0)
    return lined.select("doc_id", "source", "size", "source_size", "target", (passes * F.col("size") + again).alias("taken"), passes.alias("passes"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_documents(read_table(spark, tables_dir, "documents"))
