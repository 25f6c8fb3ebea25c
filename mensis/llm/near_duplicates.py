"""Near-duplicate groups by SimHash fingerprints and bit-sliced comparison.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Documents whose fingerprints differ in a few
bits are linked, and linked documents form groups.

Equal fingerprints are one entry from the start, so exact copies cost
nothing further. The search cuts the 64 bits into more blocks than bits may
differ: two fingerprints within the radius agree on some set of whole
blocks, and every such set is a bucket key. Inside a bucket the fingerprints
are stored as vertical bit planes, 64 fingerprints to a machine word.
Differing bits of 64 pairs are added at once with carry-save counters that
overflow when a pair leaves the radius, and words in which all pairs have
left are abandoned.

A bucket beyond ``BUCKET_ROWS`` is cut into slices and every pair of slices
becomes a bucket of its own, so no task gets an unbounded group and no pair
is missed. Each bucket reports a spanning forest of its links, which is
linear in its rows, and the groups come from an iterative star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.llm.document_ids import document_number, hashed_number
from mensis.sources.tables import cut_lineage, table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BUCKET_ROWS = 4096
# Rows handed to one comparison, and machine words compared in one step.
COMPARED_ROWS = 1 << 17
COMPARED_WORDS = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: a bit is 1 if over half of its shingle hashes set it.

    Only A-Z are lower-cased and words end at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(b" ".join(s), HASH_SEED) for s in zip(*(words[k:] for k in range(width)))], np.uint64
    )
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed 64-bit integer, one row per row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, "doc_id bigint, fingerprint bigint")


def close_pairs(values: np.ndarray, bucket: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs in the same bucket that differ in at most ``max_bits`` bits.

    Rows of a bucket are adjacent. Row ``i`` is compared with row ``i + d``
    for growing ``d``, as bit planes shifted by ``d``.
    """
    n = len(values)
    words = -(-n // 64)
    bits = np.zeros((64, 64 * words), np.uint8)
    bits[:, :n] = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    del bits
    ends = np.append(np.flatnonzero(np.diff(bucket)) + 1, n)
    after = np.zeros(64 * words, np.int64)
    after[:n] = np.repeat(ends, np.diff(ends, prepend=0)) - 1 - np.arange(n)
    after = after.reshape(words, 64)
    longest = after.max(axis=1)
    planes = np.pad(planes, ((0, 0), (0, int(longest.max()) // 64 + 2)))
    counters = max_bits.bit_length()
    headroom = (1 << counters) - 1 - max_bits
    d = 1
    while (open_words := np.flatnonzero(longest >= d)).size:
        steps = np.arange(d, d + max(1, COMPARED_WORDS // open_words.size))
        d += len(steps)
        word = np.tile(open_words, len(steps))
        step = np.repeat(steps, open_words.size)
        kept = longest[word] >= step
        word, step = word[kept], step[kept]
        live = np.packbits(after[word] >= step[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
        count = [np.full(len(word), -(headroom >> k & 1), np.int64).view(np.uint64) for k in range(counters)]
        for first in range(0, 64, 8):
            skip, shift = step // 64, (step % 64).astype(np.uint64)
            for plane in planes[first:first + 8]:
                other = plane[word + skip] >> shift | plane[word + skip + 1] << np.uint64(1) << np.uint64(63) - shift
                carry = plane[word] ^ other
                for k in range(counters):
                    count[k], carry = count[k] ^ carry, count[k] & carry
                live &= ~carry
            if not (kept := live != 0).all():
                word, step, live, count = word[kept], step[kept], live[kept], [c[kept] for c in count]
            if not word.size:
                break
        at, bit = np.nonzero(np.unpackbits(live.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left = 64 * word[at] + bit
        yield left, left + step[at]


def spanning_links(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows that belong together, as links from each row to the first row of its group."""
    root = np.arange(n)
    for left, right in pairs:
        apart = root[left] != root[right]
        for i, j in zip(left[apart].tolist(), right[apart].tolist()):
            while root[i] != i:
                i = root[i]
            while root[j] != j:
                j = root[j]
            root[max(i, j)] = min(i, j)
        while (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _bucket_links(max_bits: int):
    """Links found in partitions whose rows are sorted by bucket."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        keys = np.stack([rows.column(c).to_numpy() for c in ("choice", "key", "slice")])
        bucket = np.append(0, np.cumsum((np.diff(keys, axis=1) != 0).any(axis=0)))
        ids = rows.column("doc_id").to_numpy()
        values = np.ascontiguousarray(rows.column("fingerprint").to_numpy())
        left, right = spanning_links(len(ids), close_pairs(values, bucket, max_bits))
        return pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], ["a", "b"])

    def last_bucket(rows: pa.Table) -> int:
        """Where the last bucket begins; the rest of it may follow in the next batch."""
        same = np.ones(rows.num_rows, bool)
        for c in ("choice", "key", "slice"):
            values = rows.column(c).to_numpy()
            same &= values == values[-1]
        return rows.num_rows - int(same.sum())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= COMPARED_ROWS:
                rows = pa.Table.from_batches(held)
                cut = last_bucket(rows)
                if cut:
                    yield compare(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
        if held and sum(b.num_rows for b in held):
            yield compare(pa.Table.from_batches(held))

    return scan


def fingerprint_links(entries: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``-``b`` between the ``doc_id`` of distinct fingerprints at most ``max_bits`` apart.

    Not every close pair is listed, but the links join the same groups.
    """
    blocks = max_bits + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    keys = []
    for choice, kept in enumerate(combinations(range(blocks), blocks - max_bits)):
        mask = sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in kept)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(choice).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("key")))
    rows = entries.select("doc_id", "fingerprint", F.inline(F.array(*keys)))
    large = rows.groupBy("choice", "key").count().where(F.col("count") > BUCKET_ROWS)
    slices = F.ceil(F.coalesce("count", F.lit(1)) / BUCKET_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), "slices")
    dealt = (
        rows.join(large, ["choice", "key"], "left")
        .withColumn("slices", slices)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)))
        .select(
            "choice", "key", "doc_id", "fingerprint",
            (F.least("own", "other") * F.col("slices") + F.greatest("own", "other")).alias("slice"),
        )
    )
    return (
        dealt.repartition("choice", "key", "slice")
        .sortWithinPartitions("choice", "key", "slice")
        .mapInArrow(_bucket_links(max_bits), "a bigint, b bigint")
    )


def linked_groups(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node that its links reach, as ``group``.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours to the smallest node around it, then its smaller ones.
    The rounds grow with the logarithm of the longest chain of links.
    """
    state = None
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        pairs = cut_lineage(pairs)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("group"))
        state = now
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = smaller.union(least).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` its links reach.

    One row out per row in. Texts without words, null ones included, share
    fingerprint 0 and are linked like any others. Rows that repeat a
    ``doc_id`` each keep their own fingerprint. A group in which no row has a
    ``doc_id`` gets a number by its fingerprints. Other columns are left out.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words))
    entries = cut_lineage(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        .select("fingerprint", F.coalesce("doc_id", hashed_number("fingerprint")).alias("doc_id"))
    )
    groups = linked_groups(fingerprint_links(entries, max_bits))
    placed = entries.join(groups, entries.doc_id == groups.node, "left").select(
        "fingerprint", F.coalesce("group", "doc_id").alias("component_id")
    )
    return marked.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, all columns kept.

    Rows that repeat a ``doc_id`` are one document and stay or go together.
    Rows without one are told apart by their texts, and one row of each text
    can stay.
    """
    groups = near_duplicate_groups(docs.select(document_number().alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("number")).distinct()
    rows = docs.where("doc_id is not null").union(docs.where("doc_id is null").dropDuplicates(["text"]))
    return rows.join(kept, document_number() == kept["number"], "left_semi").select(docs.columns)


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
