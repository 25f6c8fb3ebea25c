from mensis.llm import decontamination, near_duplicates, toxicity
from tests.conftest import data_dir

# Invented texts: two different ones, a copy, and a passage of a benchmark.
CLEAN = "The baker opened early and sold warm bread to everyone who came by before the rain began"
OTHER = "Seven boats left the harbour at noon with nets and ropes and did not return until Friday"
PASSAGE = "Which of the following rivers flows through the largest number of capital cities in Europe"


def test_documents_without_an_id_are_told_apart_by_their_texts(spark):
    rows = [(None, CLEAN), (None, CLEAN), (None, OTHER), (None, PASSAGE), (None, None), (7, OTHER)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def left(found):
        return sorted(map(tuple, found.collect()), key=repr)

    kept = left(near_duplicates.one_per_group(docs))
    assert kept == sorted([(None, CLEAN), (None, PASSAGE), (None, None), (7, OTHER)], key=repr)
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(groups) == 6 and len({row["component_id"] for row in groups}) == 4
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    clean = left(decontamination.without_contaminated(docs, benchmark))
    assert clean == sorted((row for row in rows if row[1] != PASSAGE), key=repr)


def test_toxic_documents_without_an_id_are_dropped(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet") for name in ("documents", "labels"))
    toxic = docs.join(labels.where("toxic = 1"), "doc_id").selectExpr("bigint(null) as doc_id", "text").distinct()
    both = docs.select("doc_id", "text").union(toxic)
    assert toxicity.without_toxic(both, labels).where("doc_id is null").count() <= 0.2 * toxic.count()
