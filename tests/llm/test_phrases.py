import re
from collections import Counter, defaultdict

import numpy as np

from mensis.llm import phrases


def by_counting(rows, min_count, top):
    """Best phrases from counts of all word sequences."""
    counts = defaultdict(Counter)
    for language, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            counts[language or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for language, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= min_count}
        longer = Counter()
        for phrase, a in frequent.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        longer[phrase[i:j]] = max(longer[phrase[i:j]], a)
        kept = []
        for phrase, a in frequent.items():
            if 100 * longer[phrase] < 80 * a:
                score, k = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((language, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def test_phrases_match_plain_counts(spark, odd_docs, monkeypatch):
    random = np.random.default_rng(1)
    words = ["New", "york", "the", "of", "é", "\x00", "日本", "a-b", "Of", "city."]
    texts = [" ".join(random.choice(words, 60, p=[.2, .2, .2, .1, .05, .05, .05, .05, .05, .05])) + "\t\n the the the" for _ in range(40)]
    rows = [(i, text, [None, "en", "und"][i % 3]) for i, text in enumerate(texts)]
    docs = odd_docs.select("doc_id", "text", "lang").union(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    want = by_counting([(r["lang"], r["text"]) for r in docs.collect()], 3, 50)
    for chars in (phrases.SHARD_CHARS, 500):
        monkeypatch.setattr(phrases, "SHARD_CHARS", chars)
        assert sorted(map(tuple, phrases.top_phrases(docs, min_count=3, top=50).collect())) == want


def test_a_full_bitmap_loses_nothing():
    text = np.array([0, 1, 2, 1, 2, 3, 0, 2, 1, 2, 3, 1, 0])
    found = {}
    for phrase, count in phrases.frequent_phrases(text, 4, lambda left, right: np.full(len(left), True)):
        found.update(zip(zip(*(p.tolist() for p in phrase)), count.tolist()))
    want = Counter(
        tuple(text[i:i + k].tolist()) for k in range(1, 5) for i in range(len(text) - k + 1) if (text[i:i + k] > 0).all()
    )
    assert found == want


def test_no_texts(spark, no_docs):
    assert phrases.top_phrases(no_docs).count() == 0
