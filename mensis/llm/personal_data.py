"""Personal data: fixed patterns, and a skip-chain conditional random field for what they miss.

The patterns find complete e-mail and network addresses, card numbers and
phone numbers. The field labels every token that holds a digit or an at
sign. Neighbouring tokens share potentials, and so do tokens of a document
that repeat the same digits or address however far apart they stand, so a
number written out once is also recognised where only part of it is given.
Neighbouring groups of digits count as one number, and every repeat is linked
to one occurrence, if possible one that a pattern matched. Loopy message
passing settles the labels. The field is trained on a bounded
sample of documents, with the patterns' own matches as labels.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.llm.samples import hashed_sample
from mensis.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
TOKEN = re.compile(r"[^\s,;:\"'<>|]*[0-9@][^\s,;:\"'<>|]*")

# Documents with a digit or an at sign that train the field, those with the lowest hashes.
TRAINING_DOCUMENTS = 2_000
TRAINING_STEPS = 300
# Documents of this length at most are used for training.
TRAINING_CHARS = 20_000
# Messages have settled once none changes by more than this. Half of each change is made at first, and after every
# so many rounds half as much, so that messages that swing settle too.
SETTLED = 1e-3
DAMPED_ROUNDS = 100
# Repeated digits are linked if there are this many; fewer are if a card or phone number ends in them.
LINK_DIGITS = 6
END_DIGITS = 4
NUMBER_DIGITS = 19
MIN_PROBABILITY = 0.5
TOKEN_FEATURES = 15
SPAN_TYPE = "array<struct<start:int,kind:int,stop:int,known:boolean>>"


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every pattern match that passes its check, in order."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append((start, 0, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


class TokenGraph:
    """Tokens of some texts with a digit or an at sign, their features, and the edges between them."""

    def __init__(self, texts: list[str], known: list[list[tuple[int, int, int]]]):
        """``known`` has the pattern matches of each text."""
        self.owner, self.starts, self.stops, features = [], [], [], []
        chain, keys, runs = [], [], []
        for owner, text in enumerate(texts):
            for m in TOKEN.finditer(text):
                node, token = len(self.owner), m[0]
                digits = NOT_DIGIT.sub("", token)
                beside = node > 0 and self.owner[-1] == owner and m.start() - self.stops[-1] <= 1
                if beside:
                    chain.append((node - 1, node))
                plain = "@" not in token and not any(map(str.isalpha, token))
                if not (beside and plain and runs[-1][1]):
                    runs.append(([], plain))
                runs[-1][0].append(node)
                keys.append(token.lower().strip(".()") if "@" in token else digits)
                self.owner.append(owner)
                self.starts.append(m.start())
                self.stops.append(m.end())
                features.append(self._features(token, digits, beside))
        self.features = np.array(features, float).reshape(len(features), TOKEN_FEATURES)
        self.fixed = self.labels(known)
        runs = [run for run, _ in runs]
        self.edges = [np.array(edges, int).reshape(-1, 2) for edges in (chain, self._repeats(keys, runs))]
        self.parts = np.array(self._parts(keys, runs, texts, known), int).reshape(-1, 2)

    def _repeats(self, keys: list[str], runs: list[list[int]]) -> list[tuple[int, int]]:
        """Links from one occurrence of each repeated token or run of digit groups to all others."""
        places: dict[tuple[int, str], dict[int, int]] = {}
        for number, run in enumerate(runs):
            listed = [(keys[node], node) for node in run]
            if len(run) > 1:
                joined = "".join(keys[node] for node in run)
                listed += [(joined, node) for node in run]
            for key, node in listed:
                if "@" in key or len(key) >= LINK_DIGITS:
                    places.setdefault((self.owner[node], key), {})[node] = number
        links = set()
        for nodes in places.values():
            hub = next((node for node in nodes if self.fixed[node]), next(iter(nodes)))
            links.update((hub, node) for node, number in nodes.items() if number != nodes[hub] or keys[node] == keys[hub] and node != hub)
        return sorted(links)

    def _parts(
        self, keys: list[str], runs: list[list[int]], texts: list[str], known: list[list[tuple[int, int, int]]]
    ) -> list[tuple[int, int]]:
        """Links from card and phone numbers to digit groups that, joined, are a part of them."""
        parts: dict[tuple[int, str], int] = {}
        for owner, text in enumerate(texts):
            for start, kind, stop in known[owner]:
                if KINDS[kind] in ("card", "phone"):
                    digits = NOT_DIGIT.sub("", text[start:stop])
                    first, last = bisect_left(self.owner, owner), bisect_left(self.owner, owner + 1)
                    node, n = bisect_right(self.stops, start, first, last), len(digits)
                    for i in range(n):
                        for j in range(i + LINK_DIGITS, n + 1):
                            parts.setdefault((owner, digits[i:j]), node)
                    for i in range(n - LINK_DIGITS, n - END_DIGITS + 1):
                        parts.setdefault((owner, digits[i:]), node)
        links = set()
        for run in runs if parts else ():
            for first in range(len(run)):
                joined = ""
                for last in range(first, len(run)):
                    joined += keys[run[last]]
                    if len(joined) > NUMBER_DIGITS:
                        break
                    whole = parts.get((self.owner[run[first]], joined))
                    if whole is not None:
                        links.update((whole, node) for node in run[first:last + 1] if not self.fixed[node])
        return sorted(links)

    @staticmethod
    def _features(token: str, digits: str, beside: bool) -> list[bool]:
        n = len(digits)
        return [
            True, beside, "@" in token, token.count(".") == 3, token.startswith("+"), token.startswith("("),
            "-" in token, any(map(str.isalpha, token)), n <= 2, n == 3, n == 4, 5 <= n <= 8, 9 <= n <= 11, 12 <= n <= 19, n > 19,
        ]

    def labels(self, known: list[list[tuple[int, int, int]]]) -> np.ndarray:
        """For each token 0, or 1 more than the kind of a known span that overlaps it."""
        found, current, at, reached = np.zeros(len(self.owner), int), -1, 0, []
        for node, (owner, start, stop) in enumerate(zip(self.owner, self.starts, self.stops)):
            if owner != current:
                current, at, reached = owner, 0, []
            spans = known[owner]
            while at < len(spans) and spans[at][0] < stop:
                reached.append(spans[at])
                at += 1
            # Later tokens start further on, so a span that ends before this one is done with.
            reached = [span for span in reached if span[2] > start]
            if reached:
                found[node] = reached[-1][1] + 1
        return found


class SkipChainField:
    """Weights of token features, and potentials of neighbouring and of repeated tokens."""

    def __init__(self, texts: list[str], steps: int = TRAINING_STEPS):
        """Maximises the pseudo-likelihood of the pattern labels: each token given its linked ones."""
        graph = TokenGraph(texts, [known_spans(text) for text in texts])
        answers = np.eye(LABELS)[graph.fixed]
        self.unary = np.zeros((TOKEN_FEATURES, LABELS))
        self.pairs = [np.zeros((LABELS, LABELS)), np.eye(LABELS)]
        for _ in range(steps if len(answers) else 0):
            scores = graph.features @ self.unary
            for potential, edges in zip(self.pairs, graph.edges):
                np.add.at(scores, edges[:, 1], answers[edges[:, 0]] @ potential)
                np.add.at(scores, edges[:, 0], answers[edges[:, 1]] @ potential.T)
            errors = answers - _normal(scores)
            self.unary += 2.0 * (graph.features.T @ errors / len(answers) - 1e-4 * self.unary)
            for potential, edges in zip(self.pairs, graph.edges):
                a, b = edges.T
                potential += 2.0 * ((answers[a].T @ errors[b] + errors[a].T @ answers[b]) / len(answers) - 1e-4 * potential)

    def probabilities(self, graph: TokenGraph) -> np.ndarray:
        """Label probabilities of all tokens; those with a pattern's label keep it.

        Parts of numbers are linked like repeats. Documents whose messages have
        settled take no part in further rounds.
        """
        fixed, edges = graph.fixed, [graph.edges[0], np.concatenate([graph.edges[1], graph.parts])]
        own = graph.features @ self.unary
        own[fixed > 0] = np.where(np.eye(LABELS)[fixed[fixed > 0]] > 0, 0.0, -50.0)
        sources = np.concatenate([e[:, k] for e in edges for k in (0, 1)])
        targets = np.concatenate([e[:, 1 - k] for e in edges for k in (0, 1)])
        potentials = np.exp([p if k == 0 else p.T for p in self.pairs for k in (0, 1)])
        sizes = [len(e) for e in edges for _ in (0, 1)]
        kinds = np.repeat(np.arange(4), sizes)
        starts = np.cumsum([0, *sizes])
        back = np.concatenate([np.arange(sizes[k]) + starts[k ^ 1] for k in range(4)])
        owners = np.array(graph.owner)[sources]
        messages, belief = np.zeros((len(sources), LABELS)), own.copy()
        moving, done = np.arange(len(sources)), 0
        while len(moving):
            step = 0.5 ** (1 + done // DAMPED_ROUNDS)
            done += 1
            source, target = sources[moving], targets[moving]
            belief[target] = own[target]
            np.add.at(belief, target, messages[moving])
            sent = _normal(belief[source] - messages[back[moving]])
            passed = np.empty_like(sent)
            for kind, potential in enumerate(potentials):
                passed[kinds[moving] == kind] = sent[kinds[moving] == kind] @ potential
            passed = (1 - step) * messages[moving] + step * np.log(passed / passed.sum(axis=1, keepdims=True) + 1e-30)
            changed = np.abs(passed - messages[moving]).max(axis=1) > SETTLED
            messages[moving] = passed
            unsettled = np.zeros(len(graph.owner) and graph.owner[-1] + 1, bool)
            unsettled[owners[moving[changed]]] = True
            moving = moving[unsettled[owners[moving]]]
        np.add.at(own, targets, messages)
        return _normal(own)

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int, bool]]]:
        """Start, kind, end and whether a pattern matched, for every span of each text in order."""
        known = [known_spans(text) for text in texts]
        found = [[(*span, True) for span in spans] for spans in known]
        graph = TokenGraph(texts, known)
        if graph.owner:
            shares = self.probabilities(graph)
            for node in np.flatnonzero((graph.fixed == 0) & (shares[:, 1:].max(axis=1) >= MIN_PROBABILITY)):
                start, stop, owner = graph.starts[node], graph.stops[node], graph.owner[node]
                token = texts[owner][start:stop]
                start += len(token) - len(token.lstrip(".-("))
                stop -= len(token) - len(token.rstrip(".-()!?"))
                found[owner].append((start, int(shares[node, 1:].argmax()), stop, False))
        return [sorted(spans) for spans in found]


def _normal(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def fit_field(docs: DataFrame) -> SkipChainField:
    """A field trained on a bounded sample of documents that hold a digit or an at sign."""
    sample = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAINING_CHARS))
    return SkipChainField(sorted(row["text"] for row in hashed_sample(sample, TRAINING_DOCUMENTS).collect()))


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``doc_id`` and ``spans``: start, kind's place in ``KINDS``, end, and whether a pattern matched.

    Positions count characters from 0, ends excluded. Matches of one pattern
    do not overlap; tokens that the field adds touch no match. One row out per
    row in; a null or empty text has no spans.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = re.compile("[0-9@]").search
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("known", pa.bool_())]))
        for batch in batches:
            texts = [text if text and marked(text) else "" for text in batch.column("text").to_pylist()]
            spans = [[dict(zip(("start", "kind", "stop", "known"), s)) for s in found] for found in field.spans(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, f"doc_id bigint, spans {SPAN_TYPE}")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: pattern matches by kind, their digest, and all spans."""
    docs = table(spark, tables_dir, "documents")
    found = find_personal_data(docs, fit_field(docs))

    def count(kind: int) -> Column:
        matches = F.filter("spans", lambda s: s["known"] & (s["kind"] == kind))
        return F.size(matches).cast("bigint").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id", *map(count, range(len(KINDS))),
        F.sha2(_listed(F.filter("spans", lambda s: s["known"])), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
