"""Scores toxic language with a chain of linear classifiers.

Kinds of toxicity go together, so they are predicted one after the other, and each model sees
the probabilities of the earlier kinds beside the words of the text.  While training, those
probabilities come from models that have not seen the row (out of fold), because a model's
answers on its own training rows are more certain than on any later text.

The examples say only whether a text is toxic, so the kinds are derived: the words that go most
strongly with toxic texts of a language mark them, dealt in turn over the kinds.

The models keep few words (their penalty drops the rest), so the fitted chain is a small table
that every worker holds, and scoring reads each text once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.contamination import words
from skyforge.llm.staging import map_arrow, staged, table

#: Derived kinds of toxic texts; each has marker words in every language.
KINDS = ("kind_1", "kind_2", "kind_3")
#: Least likelihood ratio (G) of a marker word: chance alone reaches it about once in 10,000 words.
EVIDENCE = 15.0
#: A later model learns one weight for each of these steps that an earlier probability passes.
STEPS = (0.1, 0.3, 0.5, 0.7, 0.9)
#: Beginnings of words, in bytes, that count as terms too: compounds and endings vary, stems do not.
STEMS = (4, 6, 8)
#: Share of the penalty that grows with the square of a weight: words that go together then share their weight.
SPREAD = 1.0


def terms(text: str | None) -> set[bytes]:
    """Distinct words of a text and their beginnings, which end in ``*``."""
    found = set(words(text))
    return found.union(*({w[:n] + b"*" for w in found if len(w) > n} for n in STEMS))


@dataclass
class Chain:
    """Fitted models in order: their intercepts, and each term's weight in every model."""

    kinds: list[str]
    intercepts: list[float]
    weights: dict[bytes, list[float]]

    def score(self, text: str | None) -> list[float]:
        """The probability of each kind."""
        seen = [self.weights[t] for t in self.weights.keys() & terms(text)]
        chances: list[float] = []
        for k, intercept in enumerate(self.intercepts):
            passed = [self.weights[_step(kind, step)][k] for kind, p in zip(self.kinds, chances)
                      for step in STEPS if p > step and _step(kind, step) in self.weights]
            margin = intercept + math.fsum([*(w[k] for w in seen), *passed])
            chances.append(1 / (1 + math.exp(-margin)) if margin > -700 else 0.0)
        return chances


def _step(kind: str, step: float) -> bytes:
    return f"{kind} > {step}".encode()  # no word has a space


def marker_words(rows: DataFrame, kinds: tuple[str, ...] = KINDS, evidence: float = EVIDENCE) -> DataFrame:
    """The marker words of each kind, as arrays, for each ``language`` of ``rows`` with ``terms`` and ``toxic``.

    Words count by the likelihood ratio of their documents and the label within the language.
    """
    sizes = rows.groupBy("language").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    words_only = rows.select("language", "toxic", F.explode("terms").alias("term")).filter(~F.endswith("term", F.lit("*")))
    counts = words_only.groupBy("language", "term").agg(F.count("*").alias("c"), F.sum("toxic").alias("a")).filter("a >= 3")
    met = counts.withColumnRenamed("language", "l").join(
        F.broadcast(sizes), F.col("l").eqNullSafe(F.col("language"))).drop("l")
    part = lambda seen, expected: F.expr(f"if({seen} > 0, ({seen}) * ln(({seen}) / ({expected})), 0)")
    ratio = 2 * (part("a", "c * t / n") + part("c - a", "c * (n - t) / n")
                 + part("t - a", "(n - c) * t / n") + part("n - t - c + a", "(n - c) * (n - t) / n"))
    telling = met.filter("a * n > c * t").withColumn("ratio", ratio).filter(F.col("ratio") >= evidence)
    ranked = telling.groupBy("language").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("ratio")).alias("rank"), "term"))).alias("ranked"))
    dealt = lambda k: F.transform(F.filter("ranked", lambda _, i: i % len(kinds) == k), lambda x: x["term"])
    return ranked.select("language", *[dealt(k).alias(kind) for k, kind in enumerate(kinds)])


class Columns:
    """A 0/1 table of examples by terms, kept as the rows in which each term occurs."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, size: int):
        order = np.argsort(terms, kind="stable")
        self.rows, self.size = rows[order], size
        self.starts = np.concatenate(([0], np.flatnonzero(np.diff(terms[order])) + 1, [len(rows)]))

    def add(self, rows: np.ndarray) -> None:
        self.rows = np.concatenate((self.rows, rows))
        self.starts = np.append(self.starts, len(self.rows))

    def __getitem__(self, term: int) -> np.ndarray:
        return self.rows[self.starts[term]:self.starts[term + 1]]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each term, the sum of ``values`` over its rows."""
        total = np.concatenate(([0.0], np.cumsum(values[self.rows])))
        return total[self.starts[1:]] - total[self.starts[:-1]]


def _improved(inputs: np.ndarray, target: np.ndarray, weights: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """``weights`` after steps that each solve a quadratic model of the penalised logistic loss, one weight at a time."""
    def loss(margin, weights):
        return np.logaddexp(0, margin).sum() - target @ margin + penalty @ (np.abs(weights) + SPREAD / 2 * weights ** 2)

    margin = inputs @ weights
    now = loss(margin, weights)
    for _ in range(10):
        chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        slope, bend = inputs.T @ (chance - target) + SPREAD * penalty * weights, chance * (1 - chance)
        unsure = bend > 1e-4  # certain rows hardly bend the loss
        part = inputs[unsure] * np.sqrt(bend[unsure])[:, None]
        curve = part.T @ part + np.diag(SPREAD * penalty + 1e-6)
        step, pull = np.zeros(len(weights)), np.zeros(len(weights))
        for _ in range(30):
            largest = 0.0
            for j, bent in enumerate(curve.diagonal()):
                wanted = (weights[j] + step[j]) * bent - slope[j] - pull[j]
                changed = np.sign(wanted) * max(abs(wanted) - penalty[j], 0.0) / bent - weights[j] - step[j]
                if changed:
                    step[j] += changed
                    pull += changed * curve[j]
                    largest = max(largest, changed * changed * bent)
            if largest < 1e-6:
                break
        length = 1.0
        while (then := loss(margin + length * (inputs @ step), weights + length * step)) > now and length > 1e-4:
            length /= 2
        if then > now:
            break
        weights, margin, gain, now = weights + length * step, margin + length * (inputs @ step), now - then, then
        if gain < 1e-4 * max(1.0, now):
            break
    weights[np.abs(weights) < 1e-9] = 0.0
    return weights


def fit_words(columns: Columns, target: np.ndarray, penalty: float, at_once: int = 100) -> tuple[float, dict[int, float]]:
    """Intercept and the few non-zero weights of a logistic model whose weights cost ``penalty`` each unit.

    Only terms that would lower the loss by more than they cost join the model, the most telling first.
    ``target`` is NaN for examples that take no part.
    """
    used = ~np.isnan(target)
    rate = np.clip(target[used].mean(), 1e-6, 1 - 1e-6)
    chosen, inputs, weights = [], np.ones((columns.size, 1)), np.array([math.log(rate / (1 - rate))])
    while True:
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -500, 500)))
        worth = np.abs(columns.sums(np.where(used, chance - np.nan_to_num(target), 0.0))) - penalty
        worth[chosen] = 0.0
        fresh = np.argsort(-worth, kind="stable")[:at_once]
        fresh = fresh[worth[fresh] > 0.01 * penalty]
        if not len(fresh):
            return float(weights[0]), dict(zip(chosen, weights[1:].tolist()))
        more = np.zeros((columns.size, len(fresh)))
        for i, term in enumerate(fresh):
            more[columns[term], i] = 1.0
        inputs, weights = np.hstack([inputs, more]), np.append(weights, np.zeros(len(fresh)))
        before, chosen = set(chosen), [*chosen, *fresh.tolist()]
        costs = np.full(len(weights), penalty)
        costs[0] = 0.0
        weights = _improved(inputs[used], target[used], weights, costs)
        kept = np.flatnonzero(weights[1:])
        inputs, weights = inputs[:, [0, *(kept + 1)]], weights[[0, *(kept + 1)]]
        chosen = [chosen[i] for i in kept]
        if set(chosen) <= before:
            return float(weights[0]), dict(zip(chosen, weights[1:].tolist()))


def learn_chain(columns: Columns, names: list[bytes], fold: np.ndarray, targets: np.ndarray, kinds: list[str],
                penalty: float) -> Chain:
    """The models of all ``kinds`` in order; ``targets`` has a column for each."""
    names, fitted = list(names), []
    for kind, target in zip(kinds, targets.T):
        fitted.append(fit_words(columns, target, penalty))
        if kind == kinds[-1]:
            break
        margin = np.zeros(columns.size)
        for held in np.unique(fold):
            intercept, weights = fit_words(columns, np.where(fold == held, np.nan, target), penalty)
            unseen = np.full(columns.size, intercept)
            for term, weight in weights.items():
                unseen[columns[term]] += weight
            margin = np.where(fold == held, unseen, margin)
        for step in STEPS:
            columns.add(np.flatnonzero(margin > math.log(step / (1 - step))))
            names.append(_step(kind, step))
    used = sorted(set().union(*(weights for _, weights in fitted)))
    return Chain(kinds, [intercept for intercept, _ in fitted],
                 {names[term]: [weights.get(term, 0.0) for _, weights in fitted] for term in used})


def fit_chain(rows: DataFrame, kinds: list[str], folds: int = 2, penalty: float = 0.5) -> Chain:
    """Learn the kinds in order from ``rows`` with ``terms``, ``fold`` (0 to folds - 1) and a 0/1 column for each kind.

    Every term found in three rows takes part.  ``penalty`` is in rows: a term whose evidence is worth fewer gets no
    weight.  It does not grow with the examples, so more of them never hide a rare word.
    The examples are a bounded sample, so one executor task fits all models; only their non-zero weights reach the driver.
    Examples too few to learn from (no term in three of them, or an empty fold) give a chain that always answers 0.
    """
    def learn(batches):
        numbers: dict[str, int] = {}
        found, sizes, columns = [], [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                coded = part.column("terms").flatten().dictionary_encode()
                own = np.array([numbers.setdefault(t, len(numbers)) for t in coded.dictionary.to_pylist()], np.int32)
                found.append(own[coded.indices.to_numpy(zero_copy_only=False)])
                sizes.append(pc.list_value_length(part.column("terms")).to_numpy(zero_copy_only=False))
                columns.append(np.stack([part.column(c).to_numpy(zero_copy_only=False) for c in ("fold", *kinds)], axis=1))
        examples = np.concatenate(columns) if columns else np.zeros((0, 1 + len(kinds)))
        terms = np.concatenate(found) if found else np.zeros(0, np.int32)
        place = np.repeat(np.arange(len(examples), dtype=np.int32), np.concatenate(sizes) if sizes else 0)
        shared = np.bincount(terms, minlength=len(numbers)) >= 3
        if not shared.any() or len(np.unique(examples[:, 0])) < folds:
            return
        kept = shared[terms]
        renumbered = np.cumsum(shared) - 1
        names = [name.encode() for name, number in numbers.items() if shared[number]]
        chain = learn_chain(Columns(place[kept], renumbered[terms[kept]], len(examples)), names, examples[:, 0],
                            examples[:, 1:].astype(float), kinds, penalty)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *chain.weights], pa.binary()),
             pa.array([chain.intercepts, *chain.weights.values()], pa.list_(pa.float64()))], ["term", "weights"])

    weights = {r["term"] and bytes(r["term"]): list(r["weights"])
               for r in map_arrow(rows.select("terms", "fold", *kinds).coalesce(1), learn, "term binary, weights array<double>").collect()}
    return Chain(kinds, weights.pop(None, [-math.inf] * len(kinds)), weights)


def toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
             sample: int = 12_000, threshold: float = 0.5, folds: int = 4, language: str | None = None) -> DataFrame:
    """``key``, a probability for each derived kind and for toxicity as a whole, and ``toxic``, for every row.

    ``language`` names the column whose values have marker words of their own; without it all texts share them.

    The chain is learned from about ``sample`` labelled documents at most, picked by a hash of
    their key; every document is scored.  NULL and empty texts are scored as texts without words.
    Repeated rows and NULL keys keep their rows; other columns are ignored.  Without enough
    labelled documents to learn from, every probability is 0.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["key"])
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    spoken = (F.col(language) if language else F.lit(None)).cast("string").alias("language")
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), spoken).join(
        F.broadcast(chosen), "key")  # no more rows than the sample
    fold = F.pmod(F.xxhash64("key", F.lit("fold")), F.lit(folds)).cast("int").alias("fold")

    def split(batches):
        for batch in batches:
            found = [[t.decode("utf-8", "replace") for t in terms(x.as_py())] for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "language", "toxic")),
                                              pa.array(found, pa.list_(pa.string()))], ["key", "language", "toxic", "terms"])

    kind = docs.schema[key].dataType.simpleString()
    split_rows = map_arrow(labelled, split, f"key {kind}, language string, toxic double, terms array<string>")
    examples = staged(split_rows.select("language", "terms", fold, "toxic"), "toxicity_examples")
    marks = F.broadcast(marker_words(examples).withColumnRenamed("language", "l"))
    has = lambda name: F.coalesce(F.arrays_overlap("terms", marks[name]), F.lit(False)).cast("double")
    rows = staged(examples.join(marks, F.col("language").eqNullSafe(F.col("l")), "left").select(
        "terms", "fold", *[(F.col("toxic") * has(name)).alias(name) for name in KINDS], "toxic"), "toxicity_targets")
    chain = fit_chain(rows, [*KINDS, "toxic"], folds)
    shared = docs.sparkSession.sparkContext.broadcast((chain.kinds, chain.intercepts, chain.weights))
    names = [*(f"p_{k}" for k in KINDS), "toxicity"]

    def score(batches):
        fitted = Chain(*shared.value)
        for batch in batches:
            chances = zip(*(fitted.score(x.as_py()) for x in batch.column("text"))) if batch.num_rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array(c, pa.float64()) for c in chances)],
                                             ["key", *names])

    scored = map_arrow(narrow, score, ", ".join([f"key {kind}", *(f"{n} double" for n in names)]))
    return scored.withColumn("toxic", F.col("toxicity") >= threshold).withColumnRenamed("key", key)


def document_toxicity(spark, base_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labelled ones."""
    return toxicity(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"), language="lang")
