"""Finds and removes benchmark passages in training texts.

The benchmark's items are compiled into one suffix automaton over words: a graph
whose paths are all word sequences that occur in any item.  Reading a training text
through it, one step per word, tells at every word how long a passage ending there
also stands in the benchmark, without looking back.

An automaton holds a bounded number of benchmark words.  A larger benchmark takes
several, and the documents pass through them one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.staging import map_arrow, staged, table

#: Benchmark words in one automaton; it takes about 500 bytes a word in each Python worker.
AUTOMATON_WORDS = 400_000

#: Letters A-Z become lower case; other ASCII characters that are neither letters nor digits become spaces.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lowered."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


class Automaton:
    """Suffix automaton of several word sequences, with the items in which each window occurs."""

    def __init__(self, items: list[list[bytes]], window: int):
        self.window = window
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.word: dict[bytes, int] = {}
        coded = [[self.word.setdefault(w, len(self.word)) for w in item] for item in items]
        for item in coded:
            last = 0
            for w in item:
                last = self._extend(last, w)
        self._mark(coded)

    def _state(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, p: int, w: int) -> int:
        """The state after ``w`` from ``p`` whose longest sequence is one word longer than that of ``p``."""
        q = self.step[p][w]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(dict(self.step[q]), self.link[q], self.length[p] + 1)
        self.link[q] = copy
        while p >= 0 and self.step[p].get(w) == q:
            self.step[p][w] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, w: int) -> int:
        if w in self.step[last]:
            return self._split(last, w)
        new, p = self._state({}, 0, self.length[last] + 1), last
        while p >= 0 and w not in self.step[p]:
            self.step[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, w)
        return new

    def _mark(self, items: list[list[int]]) -> None:
        """Note which items own a window, and where whole items shorter than a window end."""
        order = sorted(range(1, len(self.step)), key=self.length.__getitem__)
        #: per state: the state of its sequences' last ``window`` words, or -1
        self.full = [-1] * len(self.step)
        for v in order:
            if self.length[v] >= self.window:
                parent = self.link[v]
                self.full[v] = self.full[parent] if self.length[parent] >= self.window else v
        self.owners: dict[int, set[int]] = {}
        short: dict[int, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            for v, matched in self._walk(item):
                if matched >= self.window:
                    self.owners.setdefault(self.full[v], set()).add(number)
            if 0 < len(item) < self.window:
                short.setdefault(v, []).append((len(item), number))
        #: per state: whole short items that end every match there, as (words, item)
        self.short: dict[int, list[tuple[int, int]]] = {}
        for v in order:
            found = short.get(v, []) + self.short.get(self.link[v], [])
            if found:
                self.short[v] = found

    def _walk(self, coded) -> Iterator[tuple[int, int]]:
        step, link, length = self.step, self.link, self.length
        v = matched = 0
        for w in coded:
            if w is None:
                v = matched = 0
            else:
                while v and w not in step[v]:
                    v = link[v]
                    matched = length[v]
                v = step[v].get(w, 0)
                matched = matched + 1 if v else 0
            yield v, matched

    def find(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words (start, end) covered by windows, and the numbers of the items they come from."""
        spans: list[tuple[int, int]] = []
        states, items = set(), set()
        least = 1 if self.short else self.window
        for at, (v, matched) in enumerate(self._walk(map(self.word.get, text)), 1):
            if matched < least:
                continue
            longest = 0
            if matched >= self.window:
                states.add(self.full[v])
                longest = matched
            for n, item in self.short.get(v, ()):
                if n <= matched:
                    items.add(item)
                    longest = max(longest, n)
            if longest:
                start = at - longest
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, items.union(*(self.owners[s] for s in states))


def _blocks(benchmark: DataFrame, key: str, text: str, most: int) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Items in blocks of about ``most`` words; the session holds one block at a time."""
    keys, items, size = [], [], 0
    for row in benchmark.select(F.col(key).alias("key"), F.col(text).alias("text")).toLocalIterator():
        item = words(row["text"])
        if item:
            keys.append(row["key"])
            items.append(item)
            size += len(item)
        if size >= most:
            yield keys, items
            keys, items, size = [], [], 0
    if items:
        yield keys, items


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
                   item_text: str = "text", window: int = 13, block_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_words``, ``spans`` and ``items`` of every document.

    ``spans`` lists the stretches of words, as start and end, that lie in some window
    of ``window`` successive item words; an item with fewer words is one window.
    ``items`` lists the keys (as strings, sorted, without repeats or NULLs) of the items
    those windows come from.  NULL and empty texts have no words, and items without
    words never occur.  An empty benchmark gives no spans.
    """
    out = docs.select(F.struct("*").alias("row"), F.lit(0).cast("bigint").alias("n_words"),
                      F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    spark, schema, first = docs.sparkSession, out.schema, True
    for keys, items in _blocks(benchmark, item_key, item_text, block_words):
        shared = spark.sparkContext.broadcast((Automaton(items, window), keys))
        out = map_arrow((out if first else staged(out, "benchmark_hits")), _search(shared, text), schema)
        first = False
    if first:
        out = map_arrow(out, _search(spark.sparkContext.broadcast((Automaton([], window), [])), text), schema)
    return out


def _search(shared, column: str):
    def search(batches):
        automaton, keys = shared.value
        for batch in batches:
            counts, all_spans, all_items = [], [], []
            for value, spans, items in zip(batch.column("row").field(column), batch.column("spans"), batch.column("items")):
                text = words(value.as_py())
                found, numbers = automaton.find(text)
                earlier = [(s["start"], s["end"]) for s in spans.as_py()]
                counts.append(len(text))
                all_spans.append([{"start": a, "end": b} for a, b in _merged(earlier + found)])
                named = {str(keys[n]) for n in numbers if keys[n] is not None}
                all_items.append(sorted(named.union(items.as_py())))
            columns = [batch.column("row"), pa.array(counts, pa.int64()),
                       pa.array(all_spans, batch.column("spans").type), pa.array(all_items, batch.column("items").type)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return search


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def judge(hits: DataFrame, one_in: int = 20) -> DataFrame:
    """Add ``n_hit`` words and ``contaminated``: some are hit, and at least one in ``one_in`` of all words."""
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the given stretches of words; what stands between two removed words goes too."""
    import re

    if not spans:
        return text
    places = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    out, at = [], 0
    for start, end in spans:
        out.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*out, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", one_in: int = 20,
                  longest: int | None = None, window: int = 13) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Documents of which the benchmark covers one in ``one_in`` words or more are dropped.
    From the others, matching spans of more than ``longest`` words are cut out; without
    that limit, every document that stays is untouched.
    """
    clean = judge(benchmark_hits(docs, benchmark, text, window=window), one_in).filter(~F.col("contaminated"))
    if longest is None:
        return clean.select("row.*")
    cut = F.udf(lambda value, spans: remove_spans(value, [(s["start"], s["end"]) for s in spans]), "string")
    value, long_spans = F.col("row").getField(text), F.filter("spans", lambda s: s["end"] - s["start"] > longest)
    cleaned = F.when(F.size(long_spans) > 0, cut(value, long_spans)).otherwise(value)
    return clean.select(F.col("row").withField(text, cleaned).alias("row")).select("row.*")


def document_contamination(spark, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items.

    A document is contaminated if windows of 13 words cover a twentieth of its words or more.
    """
    hits = judge(benchmark_hits(table(spark, base_dir, "documents").select("doc_id", "text"),
                                table(spark, base_dir, "benchmark")))
    return hits.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
