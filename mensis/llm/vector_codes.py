"""Compact codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are learned by Lloyd's method with the members resident at
their owners. A member is one part of one vector. Members live in blocks by
position in the vector, nearest entry and salt; the salt spreads an entry
that holds many vectors over several owners. In each round the owners add up
their resident members, which moves the entries, and every member looks for
its nearest entry again. Only members that change entry are shuffled to new
owners; the rest stay where they are. A round's members are written to the
shared folder, so a lost executor repeats one round at most.

All arithmetic is on integers, so results do not depend on the order in
which rows arrive. What reaches the driver is bounded by the codebooks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.sources.tables import cut_lineage, new_work_dir, table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Vectors for which an owner is wanted, and members compared at once.
OWNER_VECTORS = 1_000_000
COMPARED = 1 << 14
# Distances between components below this are exact in floating point.
EXACT = 1 << 21

MEMBERS = "position int, entry int, salt int, members binary"


def nearest(members: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry, the lowest of equals, and the squared distance to it."""
    small = max(np.abs(members).max(initial=0), np.abs(book).max(initial=0)) < EXACT
    kind = np.float64 if small else object
    book = book.astype(kind)
    norms = (book * book).sum(axis=1)
    entry, distance = np.empty(len(members), np.int64), np.empty(len(members), np.int64 if small else object)
    for i in range(0, len(members), COMPARED):
        some = members[i:i + COMPARED].astype(kind)
        apart = norms - 2 * (some @ book.T)
        best = apart.argmin(axis=1)
        entry[i:i + COMPARED] = best
        distance[i:i + COMPARED] = apart[np.arange(len(some)), best] + (some * some).sum(axis=1)
    return entry, distance


def _blocks(position: int, entry: np.ndarray, members: np.ndarray, salt: int) -> Iterator[tuple]:
    order = np.argsort(entry, kind="stable")
    entry, members = entry[order], members[order]
    cuts = np.flatnonzero(np.diff(entry, prepend=-1)).tolist() + [len(entry)]
    for i, j in zip(cuts, cuts[1:]):
        yield position, int(entry[i]), salt, members[i:j].astype("<i4").tobytes()


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["position", "entry", "salt", "members"])


def _components(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("components").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)


def _settle(books: list[np.ndarray], salts: int):
    """Blocks of all members by their nearest entry, from whole vectors."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            salt = (TaskContext.get().partitionId() + number) % salts
            parts = np.split(_components(batch), len(books), axis=1) if batch.num_rows else []
            yield _as_batch([
                row for position, part in enumerate(parts)
                for row in _blocks(position, nearest(part, books[position])[0], part, salt)
            ])

    return settle


def _reassign(books: list[np.ndarray], moving: bool):
    """Blocks of the resident members that change entry, or of those that stay."""

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for position, book in enumerate(books):
                here = batch.filter(pa.array(batch.column("position").to_numpy() == position))
                for salt in np.unique(here.column("salt").to_numpy()).tolist():
                    owned = here.filter(pa.array(here.column("salt").to_numpy() == salt))
                    members = [np.frombuffer(m.as_py(), "<i4").reshape(-1, book.shape[1]) for m in owned.column("members")]
                    before = np.repeat(owned.column("entry").to_numpy(), [len(m) for m in members])
                    members = np.concatenate(members).astype(np.int64)
                    entry, _ = nearest(members, book)
                    chosen = (entry != before) == moving
                    rows += _blocks(position, entry[chosen], members[chosen], salt)
            yield _as_batch(rows)

    return reassign


def _add_up(width: int):
    """Componentwise sums over the members of each block; component -1 is their number."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["position", "entry", "component", "total"]
        for batch in batches:
            members = [np.frombuffer(m.as_py(), "<i4").reshape(-1, width) for m in batch.column("members")]
            sums = np.array([np.append(m.sum(axis=0, dtype=np.int64), len(m)) for m in members], np.int64).reshape(-1, width + 1)
            repeated = [np.repeat(batch.column(c).to_numpy(), width + 1) for c in names[:2]]
            component = np.tile(np.append(np.arange(width), -1), len(members)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*map(pa.array, repeated), pa.array(component), pa.array(sums.ravel())], names)

    return add_up


def _moved_entries(members: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks in which each entry is the rounded-down mean of its members; unused entries stay."""
    width = books[0].shape[1]
    sums = members.select("position", "entry", "members").mapInArrow(
        _add_up(width), "position int, entry int, component int, total long"
    )
    totals = {
        (row["position"], row["entry"], row["component"]): int(row["total"])
        for row in sums.groupBy("position", "entry", "component")
        .agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()
    }
    moved = [book.copy() for book in books]
    for (position, entry, component), total in totals.items():
        if component >= 0:
            moved[position][entry, component] = total // totals[position, entry, -1]
    return moved


def whole_components(vector: str) -> Column:
    """Components as integers, rounded down after scaling; null unless all of them are finite numbers."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")))


def learn_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, owner_vectors: int = OWNER_VECTORS
) -> list[np.ndarray]:
    """One codebook per part from ``vec_id`` and integer ``components``; none if there are no vectors.

    The first entries are the parts of the vectors with the smallest ids,
    rows that repeat an id in the order of their components. With fewer
    vectors than entries, every vector is an entry.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).select("components").collect()
    if not first:
        return []
    books = np.split(np.array([row[0] for row in first], np.int64), parts, axis=1)
    salts = vectors.count() // owner_vectors + 1
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-codes")
    owners = ["position", "entry", "salt"]
    members = vectors.select("components").mapInArrow(_settle(books, salts), MEMBERS).repartition(*owners)
    for number in range(rounds):
        path = os.path.join(folder, str(number))
        members.write.option("compression", "zstd").parquet(path)
        resident = spark.read.schema(MEMBERS).parquet(path)
        books = _moved_entries(resident, books)
        staying = resident.mapInArrow(_reassign(books, moving=False), MEMBERS)
        members = staying.union(resident.mapInArrow(_reassign(books, moving=True), MEMBERS).repartition(*owners))
    return books


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and squared ``error`` of each vector, and a digest of the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A vector that is
    null or holds a null, infinite or undefined component is dropped. All
    others must have the same number of components, a multiple of ``parts``,
    each below two million in magnitude. Rows that repeat an id are encoded
    each. Other columns are left out.
    """
    whole = vectors.select("vec_id", "label", whole_components("embedding").alias("components")).where("components is not null")
    books = learn_codebooks(whole, parts, entries, rounds)
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    digest = hashlib.sha256(numbers.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [nearest(part, book) for part, book in zip(np.split(_components(batch), len(books), axis=1), books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(">u2" if entries > 256 else np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                 pa.array(sum(distance for _, distance in found).tolist(), pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    kinds = dict(whole.dtypes)
    coded = whole.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")
    return coded.withColumn("codebooks_sha256", F.lit(digest))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` with the error of each vector and of all vectors with its label."""
    coded = cut_lineage(encode_vectors(table(spark, tables_dir, "embeddings")))
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, coded["label"].eqNullSafe(labels["_label"])).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )
