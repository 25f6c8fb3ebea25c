"""Phrases whose words belong together, mined from all texts of each language.

Texts are gathered into shards. Each shard numbers its words and builds a
word-level FM-index in both reading directions. Phrases grow one word at a
time, in turn to the left and to the right: the index of one direction lists
all words found next to an interval of suffixes together with their counts,
and the interval of the other direction is narrowed in step. Suffixes are
sorted only as deep as phrases may grow. The counts of all shards are summed.

Most phrases occur once, so a first pass counts hashed word pairs. The
second pass only grows phrases whose pairs may all be frequent by a bitmap of
those sums. Two pairs can share a bit, which costs time and never a phrase.
Its size follows the number of frequent pairs and ends at 128 MB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.sources.tables import cut_lineage, table

MIN_COUNT = 30
LONGEST = 4
TOP = 2000
# A phrase is dropped for a longer one that makes up this percentage of its occurrences.
ABSORBED_PERCENT = 80
SHARD_CHARS = 5_000_000
BITMAP_BITS = range(20, 31)
BITMAP_ROW = 32768

# Everything that ends a piece becomes a line end, and a tab becomes a space.
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
BREAK = 0


class WordNumbers(dict):
    """Numbers for the words of one language; numbers are shared by all languages of a shard."""

    def __init__(self, language: str, known: list[tuple[str, bytes]]):
        super().__init__({b"": -1, b"\n": BREAK})
        self.language, self.known = language, known

    def __missing__(self, word: bytes) -> int:
        self.known.append((self.language, word))
        self[word] = len(self.known)
        return len(self.known)


def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes in the order of their first ``depth`` words or more."""
    rank, width = text, 1
    while width < depth:
        pairs = rank * (int(rank.max()) + 1) + np.roll(rank, -width)
        rank, width = np.unique(pairs, return_inverse=True)[1], 2 * width
    return np.argsort(rank, kind="stable")


class Direction:
    """FM-index of a text: the word before each sorted suffix, and where that longer suffix is sorted."""

    def __init__(self, text: np.ndarray, depth: int):
        self.before = text[_sorted_suffixes(text, depth) - 1]
        self.longer = np.empty(len(text), np.int64)
        self.longer[np.argsort(self.before, kind="stable")] = np.arange(len(text))

    def extensions(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """All words found before intervals of suffixes.

        Returns for each the interval it was found in, the word, the start
        and size of the longer phrase's interval, and how many suffixes of
        the old interval have a smaller word before them.
        """
        offset = np.cumsum(size) - size
        at = np.repeat(start - offset, size) + np.arange(size.sum())
        keys = np.repeat(np.arange(len(size)) << 32, size) | self.before[at]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        parent, word = keys[first] >> 32, keys[first] & 0xFFFFFFFF
        count = np.diff(first, append=len(keys))
        found = word != BREAK
        return tuple(x[found] for x in (parent, word, self.longer[at[order[first]]], count, first - offset[parent]))


def frequent_phrases(text: np.ndarray, longest: int, allowed) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Word numbers and counts of all phrases of one word, then of two, and so on.

    ``text`` starts with a break. ``allowed`` tells which pairs of words a
    phrase may hold.
    """
    counts = np.bincount(text)
    words = np.flatnonzero(counts)
    words = words[words != BREAK]
    phrase, size = [words], counts[words]
    yield phrase, size
    starts = (np.cumsum(counts) - counts)[words]
    # Interval starts in the direction that grows next, and in the other one.
    here, there = starts, starts
    directions = [Direction(text, longest), None]
    for length in range(2, longest + 1):
        leftwards = length % 2 == 0
        if not leftwards and directions[1] is None:
            directions[1] = Direction(text[::-1], longest)
        parent, word, start, count, smaller = directions[0 if leftwards else 1].extensions(here, size)
        pair = (word, phrase[0][parent]) if leftwards else (phrase[-1][parent], word)
        kept = allowed(*pair)
        parent, word = parent[kept], word[kept]
        older = [part[parent] for part in phrase]
        phrase = [word, *older] if leftwards else [*older, word]
        here, there, size = (there[parent] + smaller[kept]), start[kept], count[kept]
        yield phrase, size


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple[str, bytes]], np.ndarray]]:
    """Known words and the numbered text of each shard, with a break around every piece."""
    known, languages, texts, chars = [], {}, [np.zeros(1, np.int64)], 0
    for batch in batches:
        for language, text in zip(batch.column("lang"), batch.column("text")):
            language, text = language.as_py(), text.as_py()
            if not text:
                continue
            numbers = languages.setdefault(language, WordNumbers(language, known))
            words = text.encode().lower().translate(BREAKS).replace(b"\n", b" \n ").split(b" ")
            found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            texts += [found[found >= 0], np.zeros(1, np.int64)]
            chars += len(text)
            if chars >= SHARD_CHARS:
                yield known, np.concatenate(texts)
                known, languages, texts, chars = [], {}, [np.zeros(1, np.int64)], 0
    if known:
        yield known, np.concatenate(texts)


def _pair_keys(known: list[tuple[str, bytes]]):
    """A function that hashes pairs of word numbers alike in every shard."""
    words = np.fromiter((xxhash.xxh64_intdigest(language.encode() + b"\0" + word) for language, word in known), np.uint64, len(known))
    words = np.append(np.uint64(0), words)

    def keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = (words[left] * np.uint64(0x9E3779B97F4A7C15) + words[right]) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed ^ mixed >> np.uint64(32)) >> np.uint64(1)

    return keys


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for known, text in _shards(batches):
        *_, (pair, count) = frequent_phrases(text, 2, lambda left, right: np.full(len(left), True))
        keys = _pair_keys(known)(*pair).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(count)], ["pair", "n"])


def _count_phrases(longest: int, bitmap: np.ndarray):
    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for known, text in _shards(batches):
            keys = _pair_keys(known)

            def allowed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
                bit = keys(left, right) % np.uint64(8 * len(bitmap))
                return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

            languages = pa.array([None, *(language for language, _ in known)]).dictionary_encode()
            words = pa.array([None, *(word.decode() for _, word in known)])
            for phrase, count in frequent_phrases(text, longest, allowed):
                joined = pc.binary_join_element_wise(*(words.take(pa.array(part)) for part in phrase), " ")
                yield pa.RecordBatch.from_arrays(
                    [languages.take(pa.array(phrase[0])).cast(pa.string()), joined, pa.array(np.full(len(count), len(phrase), np.int32)), pa.array(count)],
                    ["lang", "phrase", "words", "n"],
                )

    return count_phrases


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bitmap of the hashes of all word pairs that may occur ``min_count`` times."""
    pairs = cut_lineage(
        texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count).select("pair")
    )
    power = min(max((16 * pairs.count()).bit_length(), BITMAP_BITS[0]), BITMAP_BITS[-1])
    bit = F.col("pair") % (1 << power)
    rows = (
        pairs.groupBy(F.floor(bit / BITMAP_ROW).alias("row"))
        .agg(F.bitmap_construct_agg(bit % BITMAP_ROW).alias("bits")).collect()
    )
    bitmap = np.zeros((1 << power) // 8, np.uint8)
    for row in rows:
        bits = np.frombuffer(row["bits"], np.uint8)
        bitmap[row["row"] * BITMAP_ROW // 8:][:len(bits)] = bits
    return bitmap


def phrase_counts(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and count ``n``, for all words and all frequent phrases.

    Words are joined by single spaces, A-Z in lower case. Occurrences may
    overlap and do not cross punctuation or line ends.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bitmap = _frequent_pairs(texts, min_count)
    return (
        texts.mapInArrow(_count_phrases(longest, bitmap), "lang string, phrase string, words int, n long")
        .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
        .where((F.col("n") >= min_count) | (F.col("words") == 1))
    )


def _span(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def top_phrases(
    docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP, absorbed_percent: int = ABSORBED_PERCENT
) -> DataFrame:
    """The best phrases of each language by how much more often their parts occur together than apart.

    A phrase that occurs ``a`` times is cut in two wherever its parts, which
    occur ``l`` and ``r`` times, score lowest by 2,000,000 a / (l + r). A
    phrase is left out if a longer one that holds it makes up most of its
    occurrences. ``n`` is the number of words in the language. Texts without
    a language count as ``und``; null and empty texts hold no words. Rows
    that repeat a document count each. Other columns are left out.
    """
    counts = cut_lineage(phrase_counts(docs, longest, min_count))
    frequent = counts.where(F.col("n") >= min_count).select("lang", "phrase", "n")
    candidates = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"), "words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        _span(F.col("w"), F.lit(1), F.col("k")).alias("first"), _span(F.col("w"), F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"),
    )
    first = frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = frequent.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("(2000000BD * a) div (cast(l as decimal(20,0)) + r)")
    scored = (
        cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    spans = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: _span(F.col("w"), start, length)),
    ))
    held = (
        candidates.where("words > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    absorbed = F.expr(f"longer is not null and 100BD * longer >= {absorbed_percent}BD * a")
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.join(held, ["lang", "phrase"], "left").where(~absorbed)
        .withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def phrases_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to four words in each language of ``documents``."""
    return top_phrases(table(spark, tables_dir, "documents"))
