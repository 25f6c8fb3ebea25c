"""Benchmark decontamination with a broadcast set of benchmark n-grams.

Documents are searched for every window of ten consecutive words of a
benchmark item. Any such window holds a whole block of five words that
starts at a multiple of six in the document, so only those blocks are
hashed and looked up, against all five-word grams of the items. A match is
then verified on the words themselves: the run of equal words is extended
to both sides and counts if it covers a whole window.

Items of fewer than ten words are a single window of their own length, and
documents are searched once more for each such length that occurs.

Everything is built from DataFrame expressions. Blocks carry the few words
around them, so texts are never shuffled.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.llm.document_ids import document_number
from mensis.sources.tables import table

WINDOW_WORDS = 10
BLOCK_WORDS = 5
# Up to this many benchmark grams, about 200 bytes each, are broadcast; more are joined by shuffling.
BROADCAST_GRAMS = 500_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def fold(text: Column) -> Column:
    """Lower-cases A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _blocks(texts: DataFrame, window: int, every: bool) -> DataFrame:
    """Blocks of the ``words`` of each row: ``hash``, ``start`` and ``near``, the words of all windows around.

    A window holds a block at some multiple of ``window - size + 1``, so
    ``every`` start is needed on one side of the comparison only.
    """
    size = min(BLOCK_WORDS, window)
    reach = window - size
    last = F.size("words") - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(1 if every else reach + 1)))
    word = [F.get("words", F.col("start") + k) for k in range(-reach, size + reach)]
    return texts.select("*", F.explode(starts).alias("start")).select(
        *(c for c in texts.columns if c != "words"),
        F.xxhash64(F.lower(F.concat_ws(" ", *word[reach:reach + size])), F.lit(window)).alias("hash"),
        "start",
        F.concat_ws(" ", *(F.coalesce(w, F.lit("")) for w in word)).alias("near"),
    )


def _run_around(window: int) -> tuple[Column, Column]:
    """First and last word of the run of equal words that a matched block lies in, null where the block differs.

    The run is followed only as far as windows that hold the block reach.
    """
    size = min(BLOCK_WORDS, window)
    reach = window - size

    def equal(k: int) -> Column:
        return (F.get("doc_near", F.lit(k)) == F.get("item_near", F.lit(k))) & (F.get("item_near", F.lit(k)) != "")

    before, after = F.lit(reach), F.lit(reach)
    for k in range(reach, 0, -1):
        before = F.when(equal(reach - k), before).otherwise(k - 1)
        after = F.when(equal(reach + size - 1 + k), after).otherwise(k - 1)
    block = reduce(Column.__and__, (equal(reach + k) for k in range(size)))
    return F.when(block, F.col("start") - before), F.when(block, F.col("start") + size - 1 + after)


def _hits(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Runs of words in ``texts`` that cover windows of this length of ``items``.

    The few matched blocks are dealt out by document before they are verified,
    which keeps that work out of the loop that reads the texts.
    """
    grams = _blocks(items, window, every=True).select(
        F.col("hash").alias("item_hash"), "item_id", F.col("near").alias("item_near")
    ).distinct()
    if grams.limit(BROADCAST_GRAMS + 1).count() <= BROADCAST_GRAMS:
        grams = F.broadcast(grams)
    first, last = _run_around(window)
    return (
        _blocks(texts, window, every=False)
        .join(grams, F.col("hash") == F.col("item_hash"))
        .repartition("doc_id", "text_hash")
        .withColumns({"doc_near": F.split(fold(F.col("near")), " "), "item_near": F.split("item_near", " ")})
        .select("doc_id", "text_hash", F.col("item_id").cast("string"), first.alias("first"), last.alias("last"))
        .where(F.col("last") - F.col("first") + 1 >= window)
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Words of each document that lie inside an occurrence of a benchmark window.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (sorted positions from 0)
    and ``item_ids`` (sorted as text). Null and empty texts have no words and
    no hits; benchmark items without words match nothing. Rows that repeat a
    document in full count as one document. Other columns are left out.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    items = benchmark.select("item_id", words_of(fold(F.col("text"))).alias("words"))
    length = F.least(F.size("words"), F.lit(window_words))
    lengths = [row[0] for row in items.select(length).distinct().collect() if row[0]]
    found = texts.select(
        "doc_id", "text_hash", F.size("words").alias("n_words"), F.lit(None).cast("string").alias("item_id"), *(F.lit(None).cast("int").alias(c) for c in ("first", "last"))
    )
    for window in lengths:
        hits = _hits(texts, items.where(length == window), window)
        found = found.unionByName(hits, allowMissingColumns=True)
    run = F.when(F.col("first").isNotNull(), F.struct("first", "last"))
    return (
        found.groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_set(run).alias("runs"),
            F.collect_set("item_id").alias("items"),
        )
        .select(
            "doc_id", "n_words",
            F.array_sort(
                F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"]))))
            ).alias("hit_words"),
            F.array_sort("items").alias("item_ids"),
        )
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, all columns kept.

    A row without a ``doc_id`` is judged by its own text.
    """
    found = contamination(docs.withColumn("doc_id", document_number()), benchmark)
    hit = found.where(F.size("hit_words") > 0).select(F.col("doc_id").alias("number")).distinct()
    return docs.join(hit, document_number() == hit["number"], "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
