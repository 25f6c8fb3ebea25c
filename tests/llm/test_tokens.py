import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from mensis.llm import byte_bpe, token_store

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_matches_tiktoken_and_decodes_to_the_text():
    with open(RANKS, "rb") as file:
        codec = byte_bpe.ByteBpe(file.read())
    library = tiktoken.Encoding(
        "same", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab c'sé\n\t\x1c\xa0١²3.!日🙂 ", k=draw.randrange(14))) for _ in range(3000)]
    texts += ["ab" * 3000, "aaaa" * 50, "supercalifragilistic" * 20, None]
    encoded = list(codec.encode_all(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [library.encode_ordinary(t or "") for t in texts]
    assert list(codec.decode_all(encoded)) == [(t or "").encode() for t in texts]


def test_digests_keep_every_row(odd_docs, no_docs):
    rows = byte_bpe.training_tokens(odd_docs, RANKS).collect()
    assert len(rows) == odd_docs.count() and all(row["exact"] for row in rows)
    assert byte_bpe.token_digests(no_docs, RANKS).count() == 0


def test_token_store_round_trip(spark, odd_docs, no_docs, tmp_path):
    library = Tokenizer.from_file(WORDS)
    token_store.write_token_store(odd_docs, WORDS, str(tmp_path / "ids"))
    start = 0
    rows = token_store.read_token_store(spark, str(tmp_path / "ids")).orderBy("start").collect()
    texts = {row["doc_id"]: row["text"] for row in odd_docs.collect()}
    assert [row["doc_id"] for row in rows] == sorted([*texts, 3])
    for row in rows:
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(want), want)
        start += len(want)
    token_store.write_token_store(no_docs, WORDS, str(tmp_path / "none"))
    assert token_store.with_checksums(token_store.read_token_store(spark, str(tmp_path / "none"))).count() == 0


def test_words_keep_the_ids_of_the_whole_text():
    with open(WORDS, encoding="utf-8") as file:
        encoder = token_store.WordEncoder(file.read())
    draw = random.Random(2)
    parts = ["H", "E", "s", "\u0331", "\u0301", "\u03a3", "\u0130", "\x0b", "\x1c", "\x85", "\u3000", " ", "\n", "'", "<|ENDOFTEXT|>", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(10))) for _ in range(5000)]
    ascii_parts = [*map(chr, range(128)), "'s", "'LL", "the", "ing", "2024", "<|endoftext|>"]
    texts += ["".join(draw.choices(ascii_parts, k=draw.randrange(30))) for _ in range(5000)]
    library = Tokenizer.from_file(WORDS)
    wanted = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode_all(texts)] == wanted


def test_long_words_are_forgotten_in_time(monkeypatch):
    """Texts without spaces: what is remembered stays within the limit and one portion of text."""
    draw = random.Random(3)
    texts = ["".join(draw.choices("日本語のながいぶんしょう", k=1500)) for _ in range(60)]
    with open(RANKS, "rb") as ranks, open(WORDS, encoding="utf-8") as words:
        codecs = byte_bpe.ByteBpe(ranks.read()), token_store.WordEncoder(words.read())
    want = [list(codec.encode_all(texts)) for codec in codecs]
    for module, codec, ids in zip((byte_bpe, token_store), codecs, want):
        monkeypatch.setattr(module, "REMEMBERED", 100_000)
        found = []
        for text in texts:
            found += codec.encode_all([text])
            assert codec.held <= 100_000 + 3 * byte_bpe.remembered_bytes([text])
        assert found == ids


def test_checksums_of_real_rows(spark, odd_docs, tmp_path):
    library = Tokenizer.from_file(WORDS)
    token_store.write_token_store(odd_docs, WORDS, str(tmp_path / "ids"))
    texts = {row["doc_id"]: row["text"] for row in odd_docs.collect()}
    for row in token_store.with_checksums(token_store.read_token_store(spark, str(tmp_path / "ids"))).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
