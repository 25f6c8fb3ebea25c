import hashlib

import numpy as np

from mensis.llm import vector_codes as codes


def by_all_distances(vectors, parts, entries, rounds):
    """Codes, errors and codebooks from one table of all distances per part."""
    books = [part[:entries].copy() for part in np.split(vectors, parts, axis=1)]
    for left in range(rounds, -1, -1):
        apart = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(np.split(vectors, parts, axis=1), books)]
        chosen = [d.argmin(axis=1) for d in apart]
        for part, book, entry in zip(np.split(vectors, parts, axis=1), books, chosen):
            for e in np.unique(entry) if left else []:
                book[e] = part[entry == e].sum(axis=0) // (entry == e).sum()
    return [bytes(c).hex() for c in np.stack(chosen, 1).astype(np.uint8)], sum(d.min(axis=1) for d in apart).tolist(), books


def test_codes_match_all_distances_with_hot_entries_and_odd_rows(spark, monkeypatch):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 8)).round(1)
    vectors[100:220] = vectors[5]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "x"), (-2, [1.0] * 7 + [None], 1, "x"), (-3, [float("nan")] * 8, 1, "x"), (-4, [float("-inf")] * 8, 1, "x")]
    table = spark.createDataFrame(rows + rows[:1] + odd, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    real = codes.learn_codebooks
    monkeypatch.setattr(codes, "learn_codebooks", lambda *a: real(*a, owner_vectors=50))
    found = codes.encode_vectors(table, parts=2, entries=16, rounds=3).collect()
    whole = np.floor(np.concatenate([vectors[:1], vectors]) * 1024).astype(np.int64)
    code, error, books = by_all_distances(whole, 2, 16, 3)
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in found) == sorted(zip([0, *range(300)], code, error))
    text = ",".join(str(x) for book in books for x in book.ravel())
    assert {r["codebooks_sha256"] for r in found} == {hashlib.sha256(text.encode()).hexdigest()}


def test_large_components_are_exact():
    book = np.array([[2**30, 0], [2**30 + 1, 0]])
    entry, distance = codes.nearest(np.array([[2**30 + 1, -2**30]]), book)
    assert entry.tolist() == [1] and distance.tolist() == [2**60]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert codes.encode_vectors(empty).count() == 0
    assert codes.encode_vectors(spark.createDataFrame([(1, None, 2)], empty.schema)).count() == 0
