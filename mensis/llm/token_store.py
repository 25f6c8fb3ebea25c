"""Token ids of a corpus stored as ORC files in document order.

Documents are dealt to files by ranges of ``doc_id`` and sorted inside each
file. ORC keeps the ids as run-length encoded integers in stripes that can
be read in parallel; row indexes and Bloom filters on ``doc_id`` let a
reader that looks for some documents skip stripes and row groups by their
metadata. Each row also holds its token offset inside its file part, so the
place of a document in the whole token stream is found from one total per
part, without passing the rows through one task.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.llm.byte_bpe import remembered_bytes
from mensis.llm.slices import text_slices
from mensis.sources.tables import new_work_dir, table

END_ID = 2
STORE_SCHEMA = "doc_id bigint, part int, part_offset bigint, n_tokens bigint, ids array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}
# Memory for words met before, in bytes per Python worker, before it starts afresh.
REMEMBERED = 160 << 20
# Words encoded at once; the tokenizer's own results are many times the size of the ids.
ENCODED_WORDS = 10_000
# Rows encoded and handed back at once, and characters of text split into words at once.
ROWS = 500
SLICE_CHARS = 1_000_000


def plain_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case where that cannot change the ids.

    Lower case could make a special token of other text, or let a letter join
    a combining mark that has no capital form; such texts keep their case.
    """
    raw = (text or "").encode()
    special_or_marks = b"<|" in raw or b"\xcc" in raw or b"\xcd" in raw
    return (raw if special_or_marks else raw.lower()).split()


def is_plain(word: bytes) -> bool:
    """Printable ASCII without the start of a special token: normalising only lower-cases such a word."""
    return word.isascii() and word.decode().isprintable() and b"<|" not in word


class WordEncoder:
    """Encodes texts word by word with a tokenizer that lower-cases and drops white space.

    Such a tokenizer never joins characters across a space, so every distinct
    word is encoded once and looked up afterwards. Plain words are split by the
    tokenizer's own pattern and go straight to its merges, which takes a
    fraction of the time of a call with normalising and offsets.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.parts = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.words: dict[bytes, bytes] = {}
        self.held = 0

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each whole text, little-endian 32-bit; null is the empty text."""
        for some in text_slices(texts, SLICE_CHARS):
            if self.held > REMEMBERED:
                self.words, self.held = {}, 0
            split = list(map(plain_words, some))
            new = list(set().union(*split).difference(self.words))
            self.held += remembered_bytes(new)
            for word in filter(is_plain, new):
                ids = [token.id for part in self.parts(word.decode().lower()) for token in self.merge(part)]
                self.words[word] = struct.pack(f"<{len(ids)}i", *ids)
            new = [word for word in new if word not in self.words]
            for i in range(0, len(new), ENCODED_WORDS):
                words = new[i:i + ENCODED_WORDS]
                encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
                self.words.update((w, np.array(e.ids, "<i4").tobytes()) for w, e in zip(words, encoded))
            for words in split:
                yield b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, so that its memory of words outlives a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def write_token_store(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode whole texts and write them to ``path`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text has that id
    alone. Rows that repeat a ``doc_id`` stay, next to each other. Columns
    other than ``doc_id`` and ``text`` are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset = word_encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            blobs = [ids + end for ids in encoder.encode_all(batch.column("text").to_pylist())]
            sizes = np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4
            stops = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(0, stops), pa.int32()), pa.array(np.frombuffer(b"".join(blobs), "<i4"))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(sizes), part), pa.int32()),
                    pa.array(offset + stops - sizes),
                    pa.array(sizes),
                    lists,
                ],
                ["doc_id", "part", "part_offset", "n_tokens", "ids"],
            )
            offset += int(sizes.sum())

    (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, STORE_SCHEMA)
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents with ``start``: the number of ids in all documents before each.

    The totals hold one row per file part, so their running sum is small
    however many documents there are.
    """
    stored = spark.read.schema(STORE_SCHEMA).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        stored.groupBy("part")
        .agg(F.sum("n_tokens").alias("_total"))
        .select("part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    )
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("_before") + F.col("part_offset")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(stored: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[i:j]) for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "start", "n_tokens"]).columns, pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return stored.mapInArrow(checksum, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every document's ids with the 49k word vocabulary in TOKENIZER_DIR and read the files back."""
    path = new_work_dir(spark, "token-store")
    write_token_store(
        table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path
    )
    return with_checksums(read_token_store(spark, path))
