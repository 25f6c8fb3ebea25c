import numpy as np

from mensis.llm import near_duplicates as near


def groups_by_all_pairs(marks: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in marks}
    for _ in marks:
        for i, a in marks.items():
            for j, b in marks.items():
                if bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_sliced_comparison_finds_all_close_pairs():
    random = np.random.default_rng(0)
    values = np.repeat(random.integers(0, 1 << 63, 20, dtype=np.uint64), 10)
    for _ in range(4):
        values ^= np.uint64(1) << random.integers(0, 64, len(values)).astype(np.uint64)
    bucket = np.sort(random.integers(0, 3, len(values)))
    for max_bits in (1, 3, 5):
        found = {pair for i, j in near.close_pairs(values, bucket, max_bits) for pair in zip(i.tolist(), j.tolist())}
        assert found == {
            (i, j) for i in range(200) for j in range(i + 1, 200)
            if bucket[i] == bucket[j] and np.bitwise_count(values[i] ^ values[j]) <= max_bits
        }


def test_groups_match_all_pairs_also_when_buckets_are_cut(spark, odd_docs, no_docs, monkeypatch):
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join([*base[:k * 5], "changed", *base[k * 5 + 1:]]) for k in range(30)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    monkeypatch.setattr(near, "BUCKET_ROWS", 4)
    rows = near.near_duplicate_groups(docs).collect()
    want = groups_by_all_pairs({row["doc_id"]: row["fingerprint"] for row in rows}, near.MAX_BITS)
    assert len(rows) == docs.count()
    assert {row["doc_id"]: row["component_id"] for row in rows} == want
    assert near.near_duplicate_groups(no_docs).count() == 0
    assert near.one_per_group(odd_docs).columns == odd_docs.columns
