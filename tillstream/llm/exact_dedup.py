"""Exact deduplication with a heavy-hitter split, using only DataFrame functions.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
Misra-Gries summaries find candidate heavy hitters, and an exact aggregation verifies them and
selects their canonical rows. This small result is broadcast, so their duplicates are resolved
map-side. Only the remaining digests are shuffled, each with at most 1 / (counters + 1) of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import text_or_empty
from tillstream.sources.workspace import materialize

_ROWS_PER_COUNTER = 64


def text_digest() -> Column:
    """Hash the normalized text with SHA-256. Single spaces need no change, so are not matched."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "), 256)
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    """Compute each row's `digest` and `claim`, a sort key ordering by id, then by row position."""
    doc_id = F.col("doc_id").cast("long")
    row_id = F.monotonically_increasing_id()
    sort_key = F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), row_id.alias("row")
    )
    return materialize(
        documents.select(text_digest().alias("digest"), sort_key.alias("claim"))
    )


def misra_gries(df: DataFrame, item_col: str, counters: int) -> DataFrame:
    """Return up to `counters` items, including all with more than 1 / (counters + 1) of the rows.

    Each bounded block of rows is summarized by counting its items, subtracting the count at rank
    `counters + 1` from every counter and dropping those that reach zero. Summaries are merged by
    addition and the same decrement (Agarwal et al., "Mergeable summaries", PODS 2012). An item's
    `count` underestimates its true count by at most 1 / (counters + 1) of the rows.
    """

    def decrement(counts: DataFrame) -> DataFrame:
        window = Window.partitionBy("block").orderBy(F.desc("count"))
        window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cutoff = F.coalesce(F.nth_value("count", counters + 1).over(window), F.lit(0))
        return counts.withColumn("count", F.col("count") - cutoff).filter(
            F.col("count") > 0
        )

    rows_per_block = F.lit(_ROWS_PER_COUNTER * counters)
    block_id = F.call_function("div", F.monotonically_increasing_id(), rows_per_block)
    summaries = decrement(
        df.select(item_col, block_id.alias("block")).groupBy("block", item_col).count()
    )
    merged = summaries.groupBy(item_col).agg(F.sum("count").alias("count"))
    top_items = merged.orderBy(F.desc("count"), item_col).limit(counters + 1)
    return decrement(top_items.withColumn("block", F.lit(0))).drop("block")


def _find_heavy_hitters(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return up to `counters` verified frequent digests with their `winner` and `group_size`.

    The default number of counters keeps every other group below a quarter of a partition.
    """
    num_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counters = counters or max(1024, 4 * num_partitions)
    candidates = misra_gries(digests, "digest", counters)
    verified = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, digests.count() // (counters + 1)))
    )
    return F.broadcast(materialize(verified))


def find_exact_duplicates(
    documents: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Exactly one row per duplicate group is marked as kept: the one with the smallest id, with nulls
    last and ties broken by row position. Null text is treated as empty. Texts are read once, in
    full, and never shuffled. Other columns are ignored, and empty input produces empty output.
    """
    digests = _compute_digests(documents)
    heavy_hitters = _find_heavy_hitters(digests, counters)
    window = Window.partitionBy("digest")
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"winner": F.min("claim").over(window), "group_size": F.count("*").over(window)}
    )
    return infrequent_rows.unionByName(digests.join(heavy_hitters, "digest")).select(
        "claim.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim.row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged.

    Duplicates of frequent texts are filtered out first, so their contents are never shuffled.
    """
    heavy_hitters = _find_heavy_hitters(_compute_digests(documents), counters)
    hashed_documents = documents.select(
        F.struct("*").alias("document"), text_digest().alias("digest")
    )
    doc_id = F.col("document.doc_id")
    is_candidate = F.col("winner").isNull() | doc_id.eqNullSafe(F.col("winner.doc_id"))
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(doc_id.asc_nulls_last())
    )
    candidates = hashed_documents.join(heavy_hitters, "digest", "left").filter(
        is_candidate
    )
    return (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("document.*")
    )
