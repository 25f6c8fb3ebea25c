"""Secret scans: known credential forms, and random-looking strings found by Markov models.

Three patterns find assignments, access keys and long hexadecimal strings.
Other secrets follow no fixed form but look random, so two models of
character transitions are trained, one on secrets and one on ordinary
strings, and a token is a secret where the first explains it better. How much
better is learned for each length, as chance weighs more in short tokens. The
training strings are labelled by the patterns themselves.

Texts stay in DataFrame expressions. The positions of matches come from the
lengths of the pieces between them.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.llm.document_ids import document_number
from mensis.llm.samples import hashed_sample
from mensis.sources.tables import cut_lineage, table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Parts of lower-cased text without which ASSIGN cannot match.
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# A secret has this many characters at least.
MIN_CHARS = 8
# An equals sign only fills up the end of a token; elsewhere it parts a name from its value.
TOKEN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_CHARS},}}={{0,2}}"
# Documents whose strings train the models, those with the lowest hashes.
TRAINING_DOCUMENTS = 5_000
# Pseudo-counts given to every transition: any character may follow in a random string.
RANDOM_PRIOR = 5.0
ORDINARY_PRIOR = 0.5
# Mean log-likelihood ratio per transition from which a token counts as random, where no labelled strings tell.
MIN_RATIO = 0.7
# Tokens of this length and longer ones share a limit.
LONG_CHARS = 32
# How many times the share of ordinary strings taken for secrets outweighs the share of secrets missed.
ORDINARY_WEIGHT = 100
RATIO_STEP = 0.05
MASK = "<secret>"

SPANS = "array<struct<start:int,stop:int,value:string>>"
# Matches are gathered in groups of this many, as adding to an array copies it.
GROUP = 256


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _in_groups(
    items: Column,
    reach: Callable[[Column], Column],
    join: Callable[[Column, Column], Column],
    build: Callable[[Column, Column], Column],
) -> Column:
    """An array with the result of ``build`` for each group of items.

    ``build`` gets a group and the position reached before it: the ``reach``
    of all earlier groups, joined. The work grows in proportion to the items.
    """

    def of_groups(groups: Column) -> Column:
        before = F.aggregate(
            groups, F.array(F.lit(0)), lambda done, group: F.concat(done, F.array(join(F.element_at(done, -1), reach(group)).cast("int")))
        )
        return F.zip_with(groups, F.slice(before, F.lit(1), F.size(groups)), build)

    def of_items(every: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(GROUP))
        return _bound(F.transform(starts, lambda i: F.slice(every, i, F.lit(GROUP))), of_groups)

    return _bound(items, of_items)


def _located(text: Column, pattern: str, group: int = 0, among: Column | None = None) -> Column:
    """Matches of a pattern in order: first character from 0, end, and the value of a group.

    All of them, or those whose value is ``among`` an array.
    """
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    state = f"struct<at:int,spans:{SPANS}>"

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        stop = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), stop.alias("stop"), part["value"].alias("value")))
        spans = F.concat(done["spans"], span)
        if among is not None:
            spans = F.when(F.array_contains(among, part["value"]), spans).otherwise(done["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans")).cast(state)

    def located(group: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")).cast(state)
        return F.aggregate(group, start, step, lambda done: done["spans"])

    def length(group: Column) -> Column:
        return F.aggregate(group, F.lit(0), lambda n, part: n + F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0)))

    spans = F.flatten(_in_groups(parts, length, lambda before, here: before + here, located))
    return F.filter(spans, lambda s: s["value"].isNotNull())


def _apart(tokens: Column, known: Column) -> Column:
    """The tokens, which do not overlap each other, that touch no known span."""
    state = f"struct<at:int,spans:{SPANS}>"

    def marked(spans: Column, is_token: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value"), F.lit(is_token).alias("token")))

    def reach(group: Column) -> Column:
        return F.aggregate(group, F.lit(0), lambda stop, s: F.when(s["token"], stop).otherwise(F.greatest(stop, s["stop"])))

    def free(group: Column, at: Column) -> Column:
        def step(done: Column, s: Column) -> Column:
            alone = s["token"] & (s["start"] >= done["at"]) & (F.coalesce(s["next"], s["stop"]) >= s["stop"])
            span = F.array(F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value")))
            return F.struct(
                F.when(s["token"], done["at"]).otherwise(F.greatest(done["at"], s["stop"])).alias("at"),
                F.when(alone, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
            ).cast(state)

        start = F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")).cast(state)
        return F.aggregate(group, start, step, lambda done: done["spans"])

    # A known span that starts inside a token is the next one in order.
    ordered = _bound(
        F.array_sort(F.concat(marked(tokens, True), marked(known, False))),
        lambda spans: F.transform(spans, lambda s, i: F.struct(
            s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value"), s["token"].alias("token"),
            F.get(spans, i + 1)["start"].alias("next"),
        )),
    )
    return F.flatten(_in_groups(ordered, reach, F.greatest, free))


def _where(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(SPANS))


def with_known_forms(docs: DataFrame) -> DataFrame:
    """Adds the array columns ``assign``, ``access`` and ``hex`` to a table with a ``text``.

    Matches of one pattern do not overlap. The value of an assignment is what
    is assigned, and one of under 8 characters is no secret.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.lower(text)
    named = F.lit(False)
    for word in ASSIGN_WORDS:
        named = named | lower.contains(word)
    long_value = F.filter(_located(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= MIN_CHARS)
    return docs.withColumns({
        "assign": _where(named, long_value),
        "access": _where(text.contains("AKIA"), _located(text, ACCESS)),
        "hex": _where(text.rlike(HEX), _located(text, HEX)),
    })


def _tokens(text: Column) -> Column:
    """The different tokens of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``value`` and ``random``: what the known forms find is random, other tokens are ordinary.

    At most ``TRAINING_DOCUMENTS`` documents are used. Every string is listed
    once, however many documents repeat it.
    """
    sample = hashed_sample(docs.select(document_number().alias("doc_id"), "text"), TRAINING_DOCUMENTS)
    secrets = F.transform(F.concat(*KINDS[:3]), lambda s: s["value"])
    ordinary = _tokens(F.regexp_replace(F.coalesce("text", F.lit("")), f"{HEX}|{ACCESS}|{ASSIGN}", " "))

    def labelled(values: Column, random: bool) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(random).alias("random"), v.alias("value")))

    strings = F.concat(labelled(secrets, True), labelled(ordinary, False))
    return with_known_forms(sample).select(F.explode(strings).alias("s")).select("s.*").distinct()


def transition_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio, random string over ordinary one, of each pair of ASCII characters.

    Some ordinary strings are secrets of no known form. They must not vouch for
    themselves, so one use of each pair in ordinary strings is left out. Only
    the table of transition counts, bounded by the alphabet, is brought back.
    """
    pairs = strings.where(F.length("value") > 1).select(
        "random", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i")
    ).groupBy("random", F.expr("substring(value, i, 2)").alias("pair")).count()
    counts = {(row["random"], row["pair"]): row["count"] for row in pairs.collect()}
    counts = {(random, pair): n if random else n - 1 for (random, pair), n in counts.items()}
    ratios = [0.0] * (128 * 128)
    for first in ALPHABET:
        for random, prior, sign in ((True, RANDOM_PRIOR, 1), (False, ORDINARY_PRIOR, -1)):
            row = [counts.get((random, first + second), 0) + prior for second in ALPHABET]
            for second, n in zip(ALPHABET, row):
                ratios[128 * ord(first) + ord(second)] += sign * math.log(n / sum(row))
    return ratios


def _mean_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the transitions of an ASCII string."""
    known = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    state = "struct<last:int,total:double>"
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total")).cast(state)

    def step(done: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.struct(code.alias("last"), (done["total"] + F.get(known, done["last"] * 128 + code)).alias("total"))

    return F.aggregate(F.split(value, ""), start, step, lambda done: done["total"]) / (F.length(value) - 1)


def best_limit(random: dict[int, int], ordinary: dict[int, int]) -> float:
    """The lowest ratio that parts two histograms, in steps of ``RATIO_STEP``, with the least weighted mistakes."""
    steps = range(min([*random, *ordinary]), max([*random, *ordinary]) + 2)
    missed, taken, costs = 0, sum(ordinary.values()), []
    for step in steps:
        costs.append(missed / sum(random.values()) + ORDINARY_WEIGHT * taken / sum(ordinary.values()))
        missed, taken = missed + random.get(step, 0), taken - ordinary.get(step, 0)
    return next(step for step, cost in zip(steps, costs) if cost <= min(costs) + 1e-9) * RATIO_STEP


def ratio_limits(strings: DataFrame, ratios: list[float]) -> list[float]:
    """The least mean ratio of a random token for each length up to ``LONG_CHARS``.

    A piece of a random string is random too, so labelled secrets are cut into
    pieces of every length. Long ordinary strings are rare and some are secrets
    of no known form, so ordinary strings count for every length from their own
    up. A length without labelled secrets has the limit of the next shorter one.
    """
    size = F.least(F.length("value"), F.lit(LONG_CHARS))
    sizes = F.when(F.col("random"), F.sequence(F.lit(MIN_CHARS), size)).otherwise(F.array(size))
    pieces = strings.where(F.length("value") >= MIN_CHARS).select("random", "value", F.explode(sizes).alias("size"))
    piece = F.when(F.col("random"), F.expr("substring(value, 1, size)")).otherwise(F.col("value"))
    step = F.floor(_mean_ratio(piece, ratios) / RATIO_STEP).cast("int").alias("step")
    found: dict[tuple[int, bool], Counter[int]] = defaultdict(Counter)
    for row in pieces.select("size", "random", step).groupBy("size", "random", "step").count().collect():
        found[row["size"], row["random"]][row["step"]] = row["count"]
    limits, ordinary = [MIN_RATIO] * (LONG_CHARS + 1), Counter()
    for chars in range(MIN_CHARS, LONG_CHARS + 1):
        ordinary += found[chars, False]
        secrets = found[chars, True]
        limits[chars] = best_limit(secrets, ordinary) if secrets and ordinary else limits[chars - 1]
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: every secret as start, kind's place in ``KINDS``, end and kind, in that order.

    Positions count characters from 0, ends excluded. Spans of different
    patterns may overlap; a random token is reported only where no pattern
    matches. One row out per row in; a null or empty text has no spans.
    Columns of ``docs`` named ``spans`` or like a kind are left out.
    """
    strings = cut_lineage(labelled_strings(docs))
    ratios = transition_ratios(strings)
    limits = F.array(*map(F.lit, ratio_limits(strings, ratios)))
    known = with_known_forms(docs.select(*(F.col(c) for c in docs.columns if c not in (*KINDS, "spans"))))

    def random(token: Column) -> Column:
        return _mean_ratio(token, ratios) >= F.get(limits, F.least(F.length(token), F.lit(LONG_CHARS)))

    text = F.coalesce("text", F.lit(""))
    found = known.withColumn("random", F.filter(_tokens(text), random)).withColumn(
        "random", _where(F.size("random") > 0, _apart(_located(text, TOKEN, among=F.col("random")), F.concat(*KINDS[:3])))
    )

    def labelled(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["stop"].alias("stop"), F.lit(kind).alias("kind")
        ))

    return found.withColumn("spans", F.array_sort(F.concat(*map(labelled, KINDS)))).drop(*KINDS)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The same table with every secret in ``text`` replaced by ``MASK``; overlapping spans become one.

    All other columns stay as they are, whatever their names.
    """
    state = "struct<at:int,text:string>"

    def masked(group: Column, at: Column) -> Column:
        def of_portion(portion: Column) -> Column:
            def step(done: Column, span: Column) -> Column:
                between = F.substring(portion, done["at"] - at + 1, span["start"] - done["at"])
                added = F.when(span["start"] >= done["at"], F.concat(done["text"], between, F.lit(MASK))).otherwise(done["text"])
                return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), added.alias("text")).cast(state)

            start = F.struct(at.alias("at"), F.lit("").alias("text")).cast(state)
            return F.aggregate(group, start, step, lambda done: done["text"])

        # Spark finds a position by counting from the start, so a group looks only at its own portion of the text.
        return _bound(F.substring("text", at + 1, furthest(group) - at), of_portion)

    def furthest(group: Column) -> Column:
        return F.aggregate(group, F.lit(0), lambda stop, span: F.greatest(stop, span["stop"]))

    end = F.aggregate("spans", F.lit(0), lambda stop, span: F.greatest(stop, span["stop"]))
    text = F.concat(F.array_join(_in_groups(F.col("spans"), furthest, F.greatest, masked), ""), F.substring("text", end + 1, F.length("text")))
    others = [c for c in docs.columns if c != "text"]
    found = find_secrets(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    return found.select(*(
        F.when(F.size("spans") > 0, text).otherwise(F.col("text")).alias(c) if c == "text" else F.col("others")[c].alias(c)
        for c in docs.columns
    ))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
