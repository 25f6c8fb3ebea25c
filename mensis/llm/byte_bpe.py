"""Byte-level BPE encoding and decoding of whole documents.

Every match of the split pattern is merged on its own. The merge loop keeps
a queue of candidate pairs in buckets, one bucket per merge rank, each
holding the left positions of the pairs in a linked list of parts. A
two-level bitmap marks the ranks that have a bucket, so the next merge is
found by two find-first-set steps whatever the length of the pre-token, and
entries that an earlier merge made stale are skipped when they surface. The
cost is near-linear in the pre-token, where rescanning all pairs would be
quadratic.

Ordinary pre-tokens share one queue: those not met before are laid end to
end, and each step merges the next rank in all of them at once. A very long
pre-token gets a queue of its own.

Token ids travel as one binary value per document: little-endian unsigned
32-bit integers, the layout trainers map into memory.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from mensis.llm.slices import text_slices
from mensis.sources.tables import table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_BYTES = 64
# Memory for words and pre-tokens met before, in bytes per Python worker, before it starts afresh.
REMEMBERED = 160 << 20


def remembered_bytes(texts: Iterable[str | bytes]) -> int:
    """A bound on what it takes to remember these texts with their ids."""
    return sum(200 + 16 * len(text) for text in texts)


class RankBitmap:
    """The set of ranks that have a bucket, as 256-bit leaves under one summary word."""

    def __init__(self):
        self.summary = 0
        self.leaves: dict[int, int] = {}

    def add(self, rank: int) -> None:
        leaf = rank >> 8
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 255)
        self.summary |= 1 << leaf

    def take_first(self) -> int:
        """Remove and return the lowest rank."""
        leaf = (self.summary & -self.summary).bit_length() - 1
        bits = self.leaves[leaf]
        low = bits & -bits
        self.leaves[leaf] = bits ^ low
        if bits == low:
            self.summary ^= 1 << leaf
        return (leaf << 8) + low.bit_length() - 1


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: lowest rank first, leftmost first among equals."""
    n = len(piece)
    following = list(range(1, n + 1))
    previous = list(range(-1, n - 1))
    rank_at = [-1] * n
    buckets: dict[int, list[int]] = {}
    queue = RankBitmap()

    def offer(left: int) -> None:
        right = following[left]
        rank = ranks.get(piece[left:following[right]], -1) if right < n else -1
        rank_at[left] = rank
        if rank < 0:
            return
        if rank not in buckets:
            buckets[rank] = []
            queue.add(rank)
        heappush(buckets[rank], left)

    for i in range(n - 1):
        offer(i)
    while queue.summary:
        rank = queue.take_first()
        i = heappop(buckets[rank])
        if buckets[rank]:
            queue.add(rank)
        else:
            del buckets[rank]
        if rank_at[i] != rank:
            continue
        gone = following[i]
        end = following[i] = following[gone]
        rank_at[gone] = -1
        if end < n:
            previous[end] = i
        offer(i)
        if previous[i] >= 0:
            offer(previous[i])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:following[i]]])
        i = following[i]
    return ids


class ByteBpe:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {}
        for line in rank_file.splitlines():
            if line:
                token, rank = line.split()
                self.ranks[base64.b64decode(token)] = int(rank)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.matches = regex.compile(pattern).findall
        self.pretokens: dict[str, bytes] = {}
        self.words: dict[str, bytes | None] = {}
        self.held = 0
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.no_token = max(self.tokens) + 1
        pairs = sorted(
            (self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        )
        self.pair_keys, self.pair_ranks = (np.array(x, np.int64) for x in zip(*pairs, (1 << 62, -1)))

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens forms, or -1."""
        key = left << 32 | right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], -1)

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many pre-tokens, merged side by side.

        All pieces lie in one linked list, each closed by a token that pairs
        with nothing. A step takes the lowest rank of all and merges its
        leftmost pair in every piece that has one, which is the order each
        piece would follow alone.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        token = self.byte_ids[np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)]
        ends = np.cumsum(sizes) - 1
        token[ends] = self.no_token
        owner = np.repeat(np.arange(len(pieces)), sizes)
        following = np.arange(1, len(token) + 1)
        previous = np.arange(-1, len(token) - 1)
        rank_at = np.append(self._pair_rank(token[:-1], token[1:]), -1)
        buckets: dict[int, list[np.ndarray]] = {}
        queue = RankBitmap()

        def offer(at: np.ndarray) -> None:
            ranks = rank_at[at]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, i, j in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(at)]):
                if rank in buckets:
                    buckets[rank].append(at[i:j])
                else:
                    buckets[rank] = [at[i:j]]
                    queue.add(rank)

        offer(np.flatnonzero(rank_at >= 0))
        while queue.summary:
            rank = queue.take_first()
            at = np.concatenate(buckets.pop(rank))
            at = np.unique(at[rank_at[at] == rank])
            if not len(at):
                continue
            later = np.flatnonzero(np.diff(owner[at]) == 0) + 1
            if len(later):
                buckets[rank] = [at[later]]
                queue.add(rank)
                at = np.delete(at, later)
            gone = following[at]
            end = following[gone]
            following[at] = end
            previous[end] = at
            token[at] = rank
            token[gone] = rank_at[gone] = -1
            before = previous[at]
            rank_at[at] = self._pair_rank(token[at], token[end])
            rank_at[before] = self._pair_rank(token[before], token[at])
            changed = np.concatenate([at, before])
            offer(changed[rank_at[changed] >= 0])
        token[ends] = -1
        ids = token[token >= 0].astype("<u4").tobytes()
        stops = (4 * np.cumsum(token >= 0)[ends]).tolist()
        return [ids[i:j] for i, j in zip([0, *stops], stops)]

    def _split_and_merge(self, text: str) -> bytes:
        found = self.matches(text)
        self._learn_pretokens(found)
        return b"".join(map(self.pretokens.__getitem__, found))

    def _learn_pretokens(self, found: Iterable[str]) -> None:
        """Merge the pre-tokens that are not remembered yet."""
        short, short_bytes = [], []
        unseen = set(found).difference(self.pretokens)
        self.held += remembered_bytes(unseen)
        for text in unseen:
            piece = text.encode()
            if piece in self.ranks:
                self.pretokens[text] = np.array(self.ranks[piece], "<u4").tobytes()
            elif len(piece) > LONG_BYTES:
                self.pretokens[text] = np.array(merge_long(piece, self.ranks), "<u4").tobytes()
            else:
                short.append(text)
                short_bytes.append(piece)
        if short:
            self.pretokens.update(zip(short, self.merge_all(short_bytes)))

    def _learn_words(self, texts: list[str]) -> None:
        """Encode the words of these texts that are not remembered yet, each with one space before it.

        A word that is empty or has white space at an edge is remembered as
        None: the space beside it is not a safe place to cut.
        """
        if self.held > REMEMBERED:
            self.pretokens.clear()
            self.words.clear()
            self.held = 0
        unseen: set[str] = set()
        for text in texts:
            unseen.update(text.split(" ")[1:])
        unseen.difference_update(self.words)
        self.held += remembered_bytes(unseen)
        matched = {w: self.matches(" " + w) for w in unseen if w and not w[0].isspace() and not w[-1].isspace()}
        first_words = map(self.matches, {text.split(" ", 1)[0] for text in texts})
        self._learn_pretokens(m for found in (*matched.values(), *first_words) for m in found)
        self.words.update(dict.fromkeys(unseen))
        self.words.update((w, b"".join(map(self.pretokens.__getitem__, found))) for w, found in matched.items())

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each whole text as little-endian 32-bit integers; null is the empty text.

        No match of the pattern crosses a single space between two visible
        characters, so a text is cut there and each word looked up. A text
        with other white space around a space is matched as a whole.
        """
        for some in text_slices(texts):
            self._learn_words(some)
            for text in some:
                first, *rest = text.split(" ")
                ids = list(map(self.words.__getitem__, rest))
                if None in ids or rest and (not first or first[-1].isspace()):
                    yield self._split_and_merge(text)
                else:
                    yield self._split_and_merge(first) + b"".join(ids)

    def decode_all(self, encoded: list[bytes]) -> Iterator[bytes]:
        for ids in encoded:
            yield b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_bpe(rank_file: bytes) -> ByteBpe:
    """One codec per worker process, so that its memory of words outlives a task."""
    return ByteBpe(rank_file)


def _with_binary(docs: DataFrame, rank_path: str, *steps: tuple[str, str, str]) -> DataFrame:
    """Adds a binary column per step: the codec's method, its input column, and the new column's name."""
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe(ranks.value)
        for batch in batches:
            for method, source, target in steps:
                values = pa.array(getattr(codec, method)(batch.column(source).to_pylist()), pa.binary())
                batch = pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, target])
            yield batch

    added = [StructField(target, BinaryType()) for _, _, target in steps]
    return docs.mapInArrow(convert, StructType([*docs.schema.fields, *added]))


ENCODE = ("encode_all", "text", "ids")
DECODE = ("decode_all", "ids", "decoded")


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id``, ``text`` and the text's token ids as the binary column ``ids``.

    One row out per row in, repeated rows included. A null or empty text has
    no ids. Other columns of ``docs`` are left out. The rank file (a megabyte
    or so) is read where the session runs and sent to the executors.
    """
    return _with_binary(docs.select("doc_id", "text"), rank_path, ENCODE)


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Adds the binary column ``decoded``: the bytes that ``ids`` stand for."""
    return _with_binary(encoded, rank_path, DECODE)


def encode_and_decode(docs: DataFrame, rank_path: str) -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one pass over the texts."""
    return _with_binary(docs.select("doc_id", "text"), rank_path, ENCODE, DECODE)


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to, per document."""
    return encode_and_decode(docs, rank_path).select(
        "doc_id",
        F.expr("bigint(octet_length(ids) div 4)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_tokens(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids``, and ``exact``: whether the ids decode to the text's own bytes."""
    return encode_and_decode(docs, rank_path).select(
        "doc_id",
        F.expr("bigint(octet_length(ids) div 4)").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("exact"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary in TOKENIZER_DIR and decode it again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(table(spark, tables_dir, "documents"), path)
