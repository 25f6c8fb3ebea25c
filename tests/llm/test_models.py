import math
from collections import Counter

import numpy as np
import pytest

from mensis.llm import language_id, language_model, quality_rules, toxicity
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    read = {name: spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet") for name in ("documents", "labels")}
    return read["documents"], read["labels"]


def test_elias_fano_is_read_in_its_coded_form():
    random = np.random.default_rng(0)
    for top in (10, 3000, 1 << 20, 1 << 50):
        values = np.sort(random.integers(0, top, 3000))
        places = random.permutation(3000)
        assert (language_model.EliasFano(values).take(places) == values[places]).all()


def test_trie_level_finds_what_a_dictionary_holds():
    random = np.random.default_rng(1)
    context = np.minimum(random.geometric(0.1, 5000), 60)
    successor = random.integers(0, 400, 5000).astype(np.uint32)
    counts, totals = Counter(zip(context.tolist(), successor.tolist())), np.bincount(context, minlength=70)
    grams = context.astype(np.uint64) << np.uint64(32) | successor
    level = language_model.TrieLevel(totals, grams, np.ones(5000, np.int64), 5.0)
    asked = [(c, s) for c in range(70) for s in range(-0, 402, 3)]
    codes = level.find(np.array([c for c, _ in asked]), np.array([s for _, s in asked], np.uint32))
    want = [counts[c, s] / (totals[c] + 5.0) for c, s in asked]
    found = np.append(0.0, np.exp(-language_model.CODE_STEP * np.arange(255)))[codes]
    assert np.allclose(found, want, rtol=language_model.CODE_STEP / 2 + 0.001, atol=0)


def test_scores_match_a_dictionary_model(spark, odd_docs):
    """Smoothed probabilities from plain counts, up to the rounding of three probabilities per token."""
    random = np.random.default_rng(2)
    words = np.array(["the", "The", "of", "cat", "sat", "é", "notwithstanding"])
    rows = [(i, " ".join(words[random.choice(7, random.integers(0, 40), p=[.3, .1, .2, .1, .1, .1, .1])])) for i in range(200)]
    docs = odd_docs.select("doc_id", "text").where("doc_id < 9").union(spark.createDataFrame(rows, "doc_id long, text string").where("doc_id > 20"))
    texts = [(r["doc_id"], [b"", *(r["text"] or "").encode().lower().split(), b""]) for r in docs.collect()]
    ones, twos, threes, firsts = Counter(), Counter(), Counter(), Counter()
    for doc_id, t in texts:
        if not language_model.is_held_out(doc_id):
            ones.update(t[1:])
            firsts.update(t[:-1])
            twos.update(zip(t, t[1:]))
            threes.update(zip(t, t[1:], t[2:]))
    followed = Counter()
    for (a, b, _), n in threes.items():
        followed[a, b] += n
    pair, triple = language_model.SMOOTHING.values()
    want = {}
    for doc_id, t in texts:
        total = 0.0
        for i in range(1, len(t)):
            p = (ones[t[i]] + 1) / (ones.total() + len(ones) + 1)
            p = (twos[t[i - 1], t[i]] + pair * p) / (firsts[t[i - 1]] + pair)
            if i > 1:
                p = (threes[t[i - 2], t[i - 1], t[i]] + triple * p) / (followed[t[i - 2], t[i - 1]] + triple)
            total += math.log10(p)
        want[doc_id] = total, len(t) - 1
    for options in ({}, {"block_chars": 100_000, "shards": 7}):
        found = language_model.score_texts(docs, **options).collect()
        assert len(found) == len(texts)
        for row in found:
            score, tokens = want[row["doc_id"]]
            assert row["n_tokens"] == tokens and abs(row["score"] - score) <= 0.04 * tokens


def test_scores_do_not_depend_on_how_texts_are_dealt(tables):
    """A pair that one block holds once still has a third word to learn from."""
    docs = tables[0].where("doc_id % 5 = 0")
    whole, parts = (
        {row["doc_id"]: row["score"] for row in language_model.score_texts(docs, block_chars=chars, shards=16).collect()}
        for chars in (12_000_000, 100_000)
    )
    assert len(whole) > 50 and parts == pytest.approx(whole)


def test_messages_grow_with_the_corpus(spark, tables):
    docs = tables[0].select("doc_id", "text").toArrow()
    few = len(language_model._list_block(64, {})((language_model.pa.scalar(0),), docs.slice(0, 50)))
    many = sum(len(language_model._list_block(64, {})((language_model.pa.scalar(i),), docs.slice(50 * i, 50))) for i in range(4))
    assert many <= 4.1 * few


def test_language_model_counts_and_held_out_gain(tables, odd_docs, no_docs):
    docs = tables[0]
    rows = language_model.score_texts(docs, block_chars=400_000).collect()
    counts, words = Counter(), {}
    for row in docs.collect():
        words[row["doc_id"]] = [*(row["text"] or "").encode().lower().split(), b""]
        if not language_model.is_held_out(row["doc_id"]):
            counts.update(words[row["doc_id"]])
    total = counts.total() + len(counts) + 1
    for row in rows:
        base = sum(math.log10((counts[w] + 1) / total) for w in words[row["doc_id"]])
        assert row["base_score"] == pytest.approx(base) and row["train_tokens"] == counts.total()
    held_out = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(row["base_score"] for row in held_out)
    assert language_model.score_texts(odd_docs).count() == odd_docs.count()
    assert language_model.score_texts(no_docs).count() == 0


def test_what_follows_a_frequent_word_or_pair_is_spread_over_shards(spark):
    text = " ".join(f"not withstanding w{i}" for i in range(4000))
    docs = spark.createDataFrame([(0, text)], "doc_id long, text string")
    _, types, frequent = language_model.count_contexts(docs, 20)
    block = language_model.Block(docs.toArrow(), 20, frequent)
    assert types == 4003
    for grams in block.levels.values():
        shares = np.diff(grams.ends)
        assert shares.sum() == len(grams.counts) and shares.max() < 0.15 * len(grams.counts)


def test_toxicity_on_held_out_documents(tables, odd_docs, no_docs):
    docs, labels = tables
    model = toxicity.fit_toxicity(docs, labels)
    held_out = labels.where(toxicity.held_out(labels["doc_id"]))
    rows = model.score(docs).join(held_out, "doc_id").collect()
    assert sum((row["score"] >= 0.5) == bool(row["toxic"]) for row in rows) >= 0.9 * len(rows)
    assert model.score(odd_docs).count() == odd_docs.count()
    assert toxicity.fit_toxicity(no_docs, labels).score(odd_docs).where("score != 0").count() == 0


def test_language_network_gradients_and_accuracy(tables, odd_docs, no_docs):
    network = language_id.LanguageNetwork(["a", "b", "c"])
    random = np.random.default_rng(0)
    windows, answers = random.integers(97, 105, (5, 7)).astype(np.uint8), random.integers(0, 3, 5)
    for weight, gradient in zip(network.weights, network.gradients(windows, answers)[0]):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        held = weight[at]
        losses = []
        for step in (0.01, -0.01):
            weight[at] = held + step
            losses.append(network.gradients(windows, answers)[1])
        weight[at] = held
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(gradient[at], rel=0.02)
    docs = tables[0]
    trained = language_id.fit_languages(docs)
    held_out = docs.where(language_id.held_out(docs["doc_id"])).select("doc_id", "lang")
    rows = language_id.identify_languages(docs, trained).join(held_out, "doc_id").collect()
    assert sum(row["lang"] == row["lang_pred"] for row in rows) >= 0.95 * len(rows)
    odd = {row["doc_id"]: row["lang_pred"] for row in language_id.identify_languages(odd_docs, trained).collect()}
    assert odd[0] == odd[1] == odd[2] == language_id.UNKNOWN != odd[3]
    assert language_id.fit_languages(no_docs) is None


def test_quality_statistics_and_verdicts(tables, odd_docs, no_docs):
    docs, labels = tables
    assert quality_rules.statistics("a b c\na b c\n\n# é") == (8, 8, 1, 1, 6, 3)
    judged = quality_rules.judge_quality(docs, labels).join(labels, "doc_id").where("not base_failed").collect()
    for quality, least in ((1, 0.95), (0, 0.8)):
        rows = [row for row in judged if row["quality"] == quality]
        assert sum(row["kept"] == bool(quality) for row in rows) >= least * len(rows)
    assert quality_rules.judge_quality(odd_docs, labels.where("doc_id < 0")).count() == odd_docs.count()
    assert quality_rules.judge_quality(no_docs, labels).count() == 0


def test_a_text_of_equal_long_lines_is_unusual():
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(3000)]
    texts = ["\n".join(" ".join(random.choice(words, 14)) for _ in range(30)) for _ in range(300)]
    forest = quality_rules.IsolationForest(quality_rules.shape(np.array([quality_rules.statistics(t) for t in texts])))
    line = " ".join(words[:14])
    repeated = texts[0] + ("\n" + line) * 10
    first, second = forest.anomaly(quality_rules.shape(np.array([quality_rules.statistics(t) for t in (texts[1], repeated)])))
    assert second > first + 0.05
