"""Quality rules: fixed limits, and an isolation forest over the rule statistics.

Each whole text is reduced to a few statistics of its words, symbols and
repetitions. Random splits of those statistics isolate unusual documents
after few steps, so a short mean path marks a document as anomalous. How
short is too short is read off labelled documents: the limit is the one with
the least mistakes, where rejecting a good document weighs more than keeping
a bad one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.llm.samples import lowest_hashes
from mensis.sources.tables import cut_lineage, table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES = 100
TREE_ROWS = 256
SEED = 7
# How many bad documents kept weigh as much as one good document rejected.
GOOD_WEIGHT = 3
SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    repeated = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k:k + len(windows)] |= repeated
    return int(inside.sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The values named in ``STATISTICS``; all 0 for a null text."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text or "") - (len(raw) - len(raw.translate(None, SPACES))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text, one row per row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column) for column in np.ascontiguousarray(rows.T))], ["doc_id", *STATISTICS]
            )

    schema = "doc_id bigint, " + ", ".join(f"{name} bigint" for name in STATISTICS)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, schema)


def shape(rows: np.ndarray) -> np.ndarray:
    """Statistics as rates, so that documents of any length compare: word length, symbols, repeated lines and words.

    Repeated words count in fifths: a little repetition is common and sets no document apart.
    """
    words, chars, symbols, dup_lines, repeats, lines = rows.astype(float).T
    some = np.maximum(words, 1)
    return np.stack([chars / some, symbols / some, dup_lines / np.maximum(lines, 1), np.round(5 * repeats / some)], axis=1)


class IsolationForest:
    """Random trees over a sample; each row of ``nodes`` is feature, cut, left child, right child, path length."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = SEED):
        random = np.random.default_rng(seed)
        self.tree_rows = min(tree_rows, len(sample))
        self.depth = max(1, int(np.ceil(np.log2(max(2, self.tree_rows)))))
        self.trees = [
            self._grow(sample[random.choice(len(sample), self.tree_rows, replace=False)], random) for _ in range(trees)
        ]

    def _grow(self, sample: np.ndarray, random: np.random.Generator) -> np.ndarray:
        nodes: list[list[float]] = []

        def add(rows: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([0, np.inf, at, at, depth + mean_path(len(rows))])
            spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else ()
            if depth < self.depth and len(spread):
                feature = int(random.choice(spread))
                low, high = rows[:, feature].min(), rows[:, feature].max()
                cut = random.uniform(low, high)
                below = rows[:, feature] <= cut
                nodes[at][:4] = feature, cut, add(rows[below], depth + 1), add(rows[~below], depth + 1)
            return at

        add(sample, 0)
        return np.array(nodes)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher for rows that are isolated sooner."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for nodes in self.trees:
            at = np.zeros(len(rows), int)
            for _ in range(self.depth):
                feature, cut = nodes[at, 0].astype(int), nodes[at, 1]
                at = np.where(rows[every, feature] <= cut, nodes[at, 2], nodes[at, 3]).astype(int)
            total += nodes[at, 4]
        return 2.0 ** (-total / len(self.trees) / max(mean_path(self.tree_rows), 1e-9))


def mean_path(rows: int) -> float:
    """Expected depth at which a random binary tree isolates one of so many rows."""
    if rows < 2:
        return 0.0
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else 1.0


def with_anomaly(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    """Adds ``anomaly`` to a table of text statistics."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(name).to_numpy() for name in STATISTICS], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(forest.anomaly(shape(rows)))], [*batch.schema.names, "anomaly"]
            )

    schema = ", ".join(f"{name} {kind}" for name, kind in stats.dtypes)
    return stats.mapInArrow(scan, f"{schema}, anomaly double")


def anomaly_limit(scored: DataFrame, labels: DataFrame) -> float:
    """The highest anomaly to keep, in thousandths, by all documents with a quality label; 1 without any."""
    bins = (
        scored.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
        .groupBy(F.ceil(F.col("anomaly") * 1000).alias("bin"))
        .agg(F.sum("quality").alias("good"), F.count("*").alias("all"))
    )
    gain, best, limit = 0, 0, 1.0
    for row in sorted(bins.collect(), reverse=True):
        gain += row["all"] - row["good"] - GOOD_WEIGHT * row["good"]
        if gain > best:
            best, limit = gain, (row["bin"] - 1) / 1000
    return limit


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each whole text with ``base_failed``, ``anomaly`` and ``kept``.

    One row out per row in. A null or empty text has no words and fails the
    fixed limits. The forest is grown from ``TREES * TREE_ROWS`` documents at
    most, those with the lowest hashes among the ones that pass the limits;
    its limit comes from all labelled documents, and without any only the
    fixed limits apply.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = cut_lineage(text_statistics(docs)).withColumn("base_failed", failed)
    passing = stats.where("not base_failed")
    sample = lowest_hashes(passing, TREES * TREE_ROWS).select(*STATISTICS).collect()
    if not sample:
        return stats.withColumns({"anomaly": F.lit(0.0), "kept": ~F.col("base_failed")})
    scored = with_anomaly(stats, IsolationForest(shape(np.array(sample))))
    limit = anomaly_limit(scored.where("not base_failed"), labels)
    kept = ~F.col("base_failed") & (F.col("anomaly") <= limit)
    return scored.withColumn("kept", kept)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    judged = judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "anomaly")
