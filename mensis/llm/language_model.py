"""Language model of one to three words held in an Elias-Fano coded trie.

Documents are dealt into blocks. A block lists its distinct words, word pairs
and triples once, however often they occur, and sends them to shards of the
model. Each shard adds up the training counts of all blocks and builds one
trie level for pairs and one for triples. It answers every block with the
counts of its words and the smoothed probabilities of its pairs and triples.
The block then scores its documents. No task holds the whole model, and
texts, counts and answers each cross the network once.

A level maps contexts to the words that follow them. Its pointers, where the
successors of each context begin, only rise and are Elias-Fano coded: low bits
as they are, high bits as a bitmap. A lookup reads two pointers in that form
and searches the successors between them. Levels lie in mapped memory, and
probabilities are rounded to one of 255 steps on a logarithmic scale.

The number of shards is fixed until shards would outgrow a task, so the
messages grow with the number of blocks, and they never outnumber the words,
pairs and triples. Words and pairs that are followed too often for one shard
are counted first, and their successors are spread over several shards.
"""

from __future__ import annotations

import math
import mmap
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.llm.slices import text_slices
from mensis.sources.tables import cut_lineage, table

BLOCK_CHARS = 12_000_000
# Shards at least, and the text for which another one is added beyond that.
SHARDS = 512
SHARD_CHARS = 32_000_000
# Weight of the shorter context's probabilities, as so many occurrences of every context.
SMOOTHING = {"pair": 100.0, "triple": 20.0}
CODE_STEP = 0.07
END = np.uint64(0)
HALF = np.uint64(32)

LISTS = {
    f"{level}_{name}": kind
    for level in SMOOTHING
    for name, kind in {"contexts": "<u8", "context_counts": "<u4", "children": "<u4", "successors": "<u4", "counts": "<u4"}.items()
}
ANSWERS = {"word_counts": "<i8", "pair_codes": "u1", "triple_weights": "u1", "triple_codes": "u1"}
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy in mapped memory outside the heap."""
    memory = mmap.mmap(-1, max(values.nbytes, 1))
    memory.write(values.tobytes())
    return np.frombuffer(memory, values.dtype, len(values))


class EliasFano:
    """A rising sequence of integers, read in its coded form."""

    def __init__(self, values: np.ndarray):
        spread = int(values[-1]) // len(values) if len(values) else 0
        self.low_bytes = (spread.bit_length() + 7) // 8 if spread > 1 else 0
        high = (values >> 8 * self.low_bytes) + np.arange(len(values))
        bits = np.zeros(int(high[-1]) // 64 * 64 + 64 if len(values) else 64, np.uint8)
        bits[high] = 1
        self.high = mapped(np.packbits(bits))
        self.low = mapped(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :self.low_bytes]).ravel())
        # How many values have their bit in earlier groups of 64.
        self.earlier = np.append(0, np.cumsum(bits.reshape(-1, 64).sum(axis=1)))

    def take(self, places: np.ndarray) -> np.ndarray:
        """The values at some places."""
        found = np.empty(len(places), np.int64)
        for i in range(0, len(places), 1 << 16):
            at = places[i:i + (1 << 16)]
            group = np.searchsorted(self.earlier, at, "right") - 1
            bits = np.unpackbits(self.high.reshape(-1, 8)[group], axis=1)
            nth = (at - self.earlier[group] + 1)[:, None]
            bit = (np.cumsum(bits, axis=1, dtype=np.int8) >= nth).argmax(axis=1)
            low = np.zeros((len(at), 8), np.uint8)
            low[:, :self.low_bytes] = self.low.reshape(-1, self.low_bytes)[at] if self.low_bytes else 0
            found[i:i + (1 << 16)] = (group * 64 + bit - at << 8 * self.low_bytes) | low.view("<i8")[:, 0]
        return found


class TrieLevel:
    """The successors of each context with a rounded probability, and the weight left to shorter contexts."""

    def __init__(self, context_counts: np.ndarray, grams: np.ndarray, counts: np.ndarray, smoothing: float):
        """``grams`` hold the number of the context in the high and the successor in the low 32 bits."""
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, int)
        counts = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
        context = (grams[first] >> HALF).astype(np.int64)
        self.pointers = EliasFano(np.append(0, np.cumsum(np.bincount(context, minlength=len(context_counts)))))
        self.successors = mapped(grams[first].astype("<u4"))
        self.codes = mapped(_code(counts / (context_counts[context] + smoothing)))
        self.weights = mapped(_code(smoothing / (context_counts + smoothing)))

    def find(self, context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """Probability codes, 0 for what training never saw."""
        at, end = self.pointers.take(context), self.pointers.take(context + 1)
        low, high, open_ = at.copy(), end.copy(), np.flatnonzero(at < end)
        while open_.size:
            middle = (low[open_] + high[open_]) >> 1
            before = self.successors[middle] < successor[open_]
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
            open_ = open_[low[open_] < high[open_]]
        codes = np.zeros(len(context), np.uint8)
        inside = np.flatnonzero(low < end)
        same = inside[self.successors[low[inside]] == successor[inside]]
        codes[same] = self.codes[low[same]]
        return codes


def _code(probabilities: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log(probabilities) / CODE_STEP) + 1, 1, 255).astype(np.uint8)


def _decode(codes: np.ndarray) -> np.ndarray:
    return np.append(0.0, np.exp(-CODE_STEP * np.arange(255)))[codes]


def is_held_out(doc_id: int | None) -> bool:
    """A seventh of all documents, by the CRC-32 of the id as text, that the model does not learn from."""
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 48-bit number for each pair from the hash of its first word and the upper half of its second word's."""
    mixed = (first ^ second * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> HALF) & np.uint64(0xFFFFFFFFFFFF)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with one end per text, and the number of tokens of each text."""
    digest, hashes, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = (text or "").encode().lower().split()
        sizes.append(len(words) + 1)
        hashes += [np.fromiter(map(digest, words), np.uint64, len(words)), [END]]
    return np.concatenate(hashes).astype(np.uint64) if hashes else np.zeros(0, np.uint64), np.array(sizes, np.int64)


def count_contexts(docs: DataFrame, shards: int) -> tuple[int, int, dict[int, int]]:
    """Training tokens, distinct training words, and over how many shards to spread what follows frequent contexts.

    All words are counted. A pair is counted in the portions of text where it
    makes up more than one part in ``shards``. What that leaves out is less
    than a shard's share. At most some ``shards`` words and pairs reach the driver.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("doc_id").to_pylist(), 0
            for texts in text_slices(batch.column("text").to_pylist(), BLOCK_CHARS):
                tokens, sizes = _tokens(texts)
                trained = np.repeat([not is_held_out(i) for i in ids[done:done + len(texts)]], sizes)
                done += len(texts)
                words, word, n = np.unique(tokens, return_inverse=True, return_counts=True)
                learned = np.bincount(word, trained, len(words)).astype(np.int64)
                # Both words of a frequent pair are frequent.
                often = (n * shards > len(tokens))[word]
                at = np.flatnonzero(often & np.roll(often, 1))
                pairs, pair_n = np.unique(pair_hashes(tokens[at - 1], tokens[at] >> HALF), return_counts=True)
                frequent = pair_n * shards > len(tokens)
                keys = np.concatenate([words, pairs[frequent]]).view(np.int64)
                single = np.repeat([True, False], [len(words), frequent.sum()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(single), pa.array(np.append(n, pair_n[frequent])),
                     pa.array(np.append(learned, np.zeros(frequent.sum(), np.int64)))],
                    ["context", "single", "n", "learned"],
                )

    counts = cut_lineage(
        docs.select("doc_id", "text").mapInArrow(scan, "context bigint, single boolean, n bigint, learned bigint")
        .groupBy("context", "single").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))
    )
    total, learned, types = counts.agg(
        F.sum(F.when(F.col("single"), F.col("n"))), F.sum("learned"), F.count_if(F.col("learned") > 0)
    ).first()
    rows = counts.where(F.col("n") * shards > (total or 0)).collect()
    return learned or 0, types, {row["context"] % (1 << 64): min(shards, row["n"] * shards // total + 2) for row in rows}


class Grams:
    """The pairs or triples of a block: contexts, successors, counts and the shards that they belong to."""

    def __init__(
        self, contexts: np.ndarray, context: np.ndarray, tokens: np.ndarray, trained: np.ndarray, shards: int, frequent: dict[int, int]
    ):
        """``context`` has the number of each token's context."""
        keys = context.astype(np.uint64) << HALF | tokens >> HALF
        grams, self.gram = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(self.gram, trained, len(grams)).astype(np.int64)
        self.context, self.successor = (grams >> HALF).astype(np.int64), grams & np.uint64(0xFFFFFFFF)
        self.contexts = contexts
        context_counts = np.bincount(context, trained, len(contexts)).astype(np.int64)
        hot = np.flatnonzero(np.isin(contexts, np.fromiter(frequent, np.uint64, len(frequent))))
        spread = np.ones(len(contexts), np.int64)
        spread[hot] = [frequent[c] for c in contexts[hot].tolist()]
        base = (contexts % np.uint64(1 << 31)).astype(np.int64)
        home = (base[self.context] + self.successor.astype(np.int64) % spread[self.context]) % shards
        self.order = np.argsort(home, kind="stable")
        self.ends = np.searchsorted(home[self.order], np.arange(shards + 1))
        # A shard needs the count of a spread context even if this block has no successor there.
        used, children = np.unique(home[self.order] << 32 | self.context[self.order], return_counts=True)
        slices = np.arange(spread[hot].sum()) - np.repeat(np.cumsum(spread[hot]) - spread[hot], spread[hot])
        every = np.unique(np.append(used, (np.repeat(base[hot], spread[hot]) + slices) % shards << 32 | np.repeat(hot, spread[hot])))
        self.entries = every & 0xFFFFFFFF
        self.entry_ends = np.searchsorted(every >> 32, np.arange(shards + 1))
        self.children = np.zeros(len(every), np.int64)
        self.children[np.searchsorted(every, used)] = children
        self.lists = contexts[self.entries], context_counts[self.entries], self.children, self.successor[self.order], self.counts[self.order]

    def message(self, shard: int) -> list[np.ndarray]:
        """What a shard is told: contexts, their counts and numbers of successors, successors and their counts."""
        i, j = self.entry_ends[shard:shard + 2]
        k, m = self.ends[shard:shard + 2]
        return [*(part[i:j] for part in self.lists[:3]), *(part[k:m] for part in self.lists[3:])]


class Block:
    """The words, pairs and triples of some documents, in an order that does not depend on the documents' order."""

    def __init__(self, docs: pa.Table, shards: int, frequent: dict[int, int]):
        self.ids = docs.column("doc_id").to_pylist()
        tokens, self.sizes = _tokens(docs.column("text").to_pylist())
        trained = np.repeat([not is_held_out(i) for i in self.ids], self.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words, self.word = np.unique(tokens, return_inverse=True)
        before = np.roll(self.word, 1)
        before[self.starts] = np.searchsorted(self.words, END)
        pairs = Grams(self.words, before, tokens, trained, shards, frequent)
        # The first word of a text follows no pair.
        follows = np.ones(len(tokens), bool)
        follows[self.starts] = False
        self.inner = np.flatnonzero(follows)
        hashes = pair_hashes(self.words[pairs.context], pairs.successor)
        triples = Grams(hashes, pairs.gram[self.inner - 1], tokens[self.inner], trained[self.inner], shards, frequent)
        self.levels = {"pair": pairs, "triple": triples}
        self.contexts = {"pair": before, "triple": pairs.gram[self.inner - 1]}

    def message(self, shard: int) -> list[np.ndarray]:
        return [*self.levels["pair"].message(shard), *self.levels["triple"].message(shard)]


def _schema(columns: dict[str, str]) -> str:
    return "shard int, block int, " + ", ".join(f"{name} binary" for name in columns)


def _by_digit(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on; those that hardly differ then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_digits(data: bytes, kind: str) -> np.ndarray:
    digits = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(digits.T).view(kind).ravel()


def _message_table(rows: list[tuple], columns: dict[str, str]) -> pa.Table:
    """Rows of shard, block and one array per column, compressed in the column's number format."""
    parts, pack = list(zip(*rows)) or [[]] * (2 + len(columns)), zstandard.ZstdCompressor(1).compress
    arrays = [pa.array([pack(_by_digit(a.astype(kind))) for a in part], pa.binary()) for part, kind in zip(parts[2:], columns.values())]
    return pa.table([pa.array(parts[0], pa.int32()), pa.array(parts[1], pa.int32()), *arrays], names=["shard", "block", *columns])


def _unpacked(messages: pa.Table, columns: dict[str, str]) -> dict[str, list[np.ndarray]]:
    unpack = zstandard.ZstdDecompressor().decompress
    return {name: [_from_digits(unpack(v.as_py()), kind) for v in messages.column(name)] for name, kind in columns.items()}


def _list_block(shards: int, frequent: dict[int, int]):
    def list_block(key: tuple, docs: pa.Table) -> pa.Table:
        block, number = Block(docs, shards, frequent), key[0].as_py()
        messages = ((shard, number, *block.message(shard)) for shard in range(shards))
        return _message_table([m for m in messages if any(len(part) for part in m[2:])], LISTS)

    return list_block


def answer_lists(lists: dict[str, list[np.ndarray]]) -> dict[str, list[np.ndarray]]:
    """A shard's answers to the lists of all blocks, one array per block and column of ``ANSWERS``."""

    def per_block(values: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
        return np.split(values, np.cumsum([len(part) for part in like])[:-1])

    answers = {}
    for level, smoothing in SMOOTHING.items():
        part = {name: np.concatenate(lists[f"{level}_{name}"]) for name in ("contexts", "context_counts", "children", "successors", "counts")}
        contexts, number = np.unique(part["contexts"], return_inverse=True)
        context_counts = np.bincount(number, part["context_counts"], len(contexts))
        context, known = np.repeat(number, part["children"]), part["counts"] > 0
        grams = context.astype(np.uint64) << HALF | part["successors"]
        trie = TrieLevel(context_counts, grams[known], part["counts"][known].astype(np.int64), smoothing)
        if level == "pair":
            # Every token is followed by another or begins a text, so a word is counted by what follows it.
            answers["word_counts"] = per_block(context_counts.astype(np.int64)[number], lists["pair_contexts"])
        else:
            answers["triple_weights"] = per_block(trie.weights[number], lists["triple_contexts"])
        answers[f"{level}_codes"] = per_block(trie.find(context, part["successors"]), lists[f"{level}_successors"])
    return answers


def _answer_blocks(key: tuple, lists: pa.Table) -> pa.Table:
    answers = answer_lists(_unpacked(lists, LISTS))
    blocks = lists.column("block").to_pylist()
    return _message_table(list(zip([key[0].as_py()] * len(blocks), blocks, *(answers[name] for name in ANSWERS))), ANSWERS)


def _score_block(shards: int, frequent: dict[int, int], tokens: int, types: int):
    def score_block(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        names = [field.split()[0] for field in SCORES.split(", ")]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        if not docs.num_rows:
            return pa.table([pa.array([], kind) for kind in kinds], names=names)
        block = Block(docs, shards, frequent)
        counts = np.zeros(len(block.words), np.int64)
        weights = np.ones(len(block.levels["triple"].contexts), np.uint8)
        codes = {level: np.zeros(len(grams.counts), np.uint8) for level, grams in block.levels.items()}
        found = _unpacked(answers, ANSWERS)
        for i, shard in enumerate(answers.column("shard").to_pylist()):
            for level, by_context in (("pair", counts), ("triple", weights)):
                grams = block.levels[level]
                codes[level][grams.order[grams.ends[shard]:grams.ends[shard + 1]]] = found[f"{level}_codes"][i]
                entries = grams.entries[grams.entry_ends[shard]:grams.entry_ends[shard + 1]]
                by_context[entries] = found["word_counts" if level == "pair" else "triple_weights"][i]
        single = (counts + 1) / (tokens + types + 1)
        chance = single[block.word]
        left = {"pair": SMOOTHING["pair"] / (counts + SMOOTHING["pair"]), "triple": _decode(weights)}
        for level, at in (("pair", slice(None)), ("triple", block.inner)):
            grams = block.levels[level]
            chance[at] = _decode(codes[level])[grams.gram] + left[level][block.contexts[level]] * chance[at]
        known = np.add.reduceat((counts > 0)[block.word].astype(np.int64), block.starts)
        base = np.add.reduceat(np.log10(single)[block.word], block.starts)
        score = np.add.reduceat(np.log10(np.minimum(1.0, chance)), block.starts)
        columns = [block.ids, [is_held_out(i) for i in block.ids], block.sizes, known, np.full(len(known), tokens), base, score]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    return score_block


def score_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS, shards: int = SHARDS) -> DataFrame:
    """Log10 probability of each whole text under a model of the documents that are not held out.

    Tokens are the words, A-Z lower-cased, and one end per document; a null
    or empty text is an end alone. ``base_score`` uses single words with
    add-one smoothing, ``score`` the pairs and triples as well. One row out
    per row in; other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, shards = chars // block_chars + 1, max(shards, math.ceil(chars / SHARD_CHARS))
    tokens, types, frequent = count_contexts(docs, shards)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    lists = dealt.groupBy("block").applyInArrow(_list_block(shards, frequent), _schema(LISTS))
    answers = lists.groupBy("shard").applyInArrow(_answer_blocks, _schema(ANSWERS))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score_block(shards, frequent, tokens, types), SCORES)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document beside its single-word score."""
    return score_texts(table(spark, tables_dir, "documents"))
