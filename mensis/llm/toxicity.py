"""Toxicity scores from gradient-boosted trees over a few dense text features.

Features are the density of words that labelled toxic documents use more
than others, how close such words stand to a second-person pronoun, and the
rates of capitals, of exclamation and question marks, and of words written
with symbols among their letters. Boosted trees are fitted on most of a
bounded sample of labelled documents, and isotonic regression on the rest
turns their margin into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.llm.document_ids import document_number
from mensis.llm.samples import lowest_hashes
from mensis.sources.tables import cut_lineage, table

# Labelled documents used for fitting, those with the lowest hashes.
TRAINING_DOCUMENTS = 10_000
LEXICON_STEMS = 50
# Words are known by their first letters, which joins inflected and compound forms.
STEM_LETTERS = 5
# Toxic documents use a lexicon stem after at least this many different words, and this many times as often as others.
MIN_TOXIC_USES = 8
MIN_LIFT = 8.0
NEAR_WORDS = 4
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch usted ustedes ti tus".split())
FEATURES = ("lexicon_rate", "lexicon_hits", "near_person_rate", "capital_rate", "shout_rate", "mark_rate", "disguised_rate", "log_words")

NOT_WORD = re.compile(r"[^\w'*@$]+")
DISGUISED = re.compile(r"[A-Za-z][*@$0-9]+[A-Za-z]")
CAPITALS = bytes(range(65, 91))


def words_of(text: str | None) -> list[str]:
    return NOT_WORD.sub(" ", (text or "").lower()).split()


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The values named in ``FEATURES``; all 0 for a text without words."""
    words = words_of(text)
    if not words:
        return [0.0] * len(FEATURES)
    raw, n = text.encode(), len(words)
    hits = [i for i, w in enumerate(words) if w[:STEM_LETTERS] in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    return [
        len(hits) / n,
        float(min(len(hits), 20)),
        near / n,
        (len(raw) - len(raw.translate(None, CAPITALS))) / len(raw),
        raw.count(b"!") / n,
        raw.count(b"?") / n,
        len(DISGUISED.findall(text)) / n,
        math.log(n),
    ]


def with_features(docs: DataFrame, lexicon: frozenset[str], *kept: str) -> DataFrame:
    """``kept`` columns and the array column ``features`` of each row's whole text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py(), lexicon) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(rows, pa.list_(pa.float64()))], [*kept, "features"]
            )

    docs = docs.select(*kept, "text")
    schema = ", ".join(f"{name} {kind}" for name, kind in docs.dtypes if name != "text")
    return docs.mapInArrow(scan, f"{schema}, features array<double>")


def toxic_lexicon(sample: DataFrame) -> frozenset[str]:
    """The word stems that labelled toxic documents use most beyond their share.

    A stem counts once for each different word before it, so that copies of
    a document add nothing.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}'*@$_]+", " ")), " ")
    uses = (
        sample.select("label", words.alias("words"))
        .select("label", F.explode(F.arrays_zip("words", F.concat(F.array(F.lit("")), "words").alias("before"))).alias("use"))
        .select("label", F.substring("use.words", 1, STEM_LETTERS).alias("stem"), "use.before")
        .where("stem != ''")
        .distinct()
    )
    counts = cut_lineage(uses.groupBy("stem").agg(F.sum("label").alias("toxic"), F.count("*").alias("seen")))
    toxic, seen = counts.agg(F.sum("toxic"), F.sum("seen")).first()
    if not toxic:
        return frozenset()
    share = (F.col("toxic") + 0.5) / (toxic + 1)
    other = (F.col("seen") - F.col("toxic") + 0.5) / (seen - toxic + 1)
    found = (
        counts.where((F.col("toxic") >= MIN_TOXIC_USES) & (share / other >= MIN_LIFT))
        .orderBy((F.col("toxic") * F.log(share / other)).desc(), "stem")
        .limit(LEXICON_STEMS)
    )
    return frozenset(row["stem"] for row in found.collect())


class ToxicityModel:
    """A fitted lexicon, tree ensemble and calibration.

    Without labelled documents of both kinds every score is the share of
    toxic ones, 0 if there are none at all.
    """

    def __init__(self, labelled: DataFrame):
        """``labelled`` has ``doc_id``, ``text`` and ``toxic``; rows without a label are left out."""
        sample = cut_lineage(
            labelled.where("toxic is not null")
            .select("doc_id", "text", F.col("toxic").cast("double").alias("label"))
        )
        self.lexicon = toxic_lexicon(sample)
        kinds = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
        self.constant = kinds.get(1.0, 0) / max(1, sum(kinds.values())) if len(kinds) < 2 else None
        if self.constant is not None:
            return
        rows = cut_lineage(
            with_features(sample, self.lexicon, "doc_id", "label")
            .select("label", array_to_vector("features").alias("features"), F.pmod(F.xxhash64("doc_id"), F.lit(4)).alias("part"))
            .coalesce(4)
        )
        trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1, maxBins=64, featuresCol="features", labelCol="label")
        self.trees = trees.fit(rows.where("part > 0"))
        margins = self._margin(rows.where("part = 0")).withColumn("weight", F.lit(1.0))
        self.calibration = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight").fit(margins)

    def _margin(self, rows: DataFrame) -> DataFrame:
        scored = self.trees.transform(rows).withColumn("margin", F.get(vector_to_array("rawPrediction"), F.lit(1)))
        return scored.drop("rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score``, the probability that each whole text is toxic.

        One row out per row in; null and empty texts are scored from zero features.
        """
        if self.constant is not None:
            return docs.select("doc_id", F.lit(self.constant).alias("score"))
        rows = with_features(docs, self.lexicon, "doc_id").withColumn("features", array_to_vector("features"))
        scored = self.calibration.setPredictionCol("score").transform(self._margin(rows))
        return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the id as text, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from a bounded sample of labelled documents outside the held-out fifth."""
    labelled = (
        labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
        .select("doc_id", "toxic")
    )
    chosen = lowest_hashes(labelled, TRAINING_DOCUMENTS, "toxic")
    return ToxicityModel(docs.select("doc_id", "text").join(chosen, "doc_id"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model fitted on these labels does not call toxic, all columns kept.

    A row without a ``doc_id`` is judged by its own text.
    """
    scored = fit_toxicity(docs, labels).score(docs.withColumn("doc_id", document_number()))
    toxic = scored.where("score >= 0.5").select(F.col("doc_id").alias("number")).distinct()
    return docs.join(toxic, document_number() == toxic["number"], "left_anti").select(docs.columns)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = table(spark, tables_dir, "documents")
    scored = fit_toxicity(docs, table(spark, tables_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
