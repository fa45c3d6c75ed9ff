"""Periodic runs: stretches of a text in which the same words come round again and again.

Stuck generators, scraped menus and broken exports repeat a phrase many times in a row.
A suffix automaton of the words links every stretch to its longest shorter endings.  Each
appended word recolours the path from its state up to the root with its own position; the
colours it paints over tell where each ending stood last.  An ending that stood ``p`` words
before and is longer than ``p`` overlaps itself, so the words have period ``p`` there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.staging import map_arrow

#: Words looked at together when words outside any run are set aside.
GRAM = 3


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of every automaton state, and the state of each prefix."""
    length, link, step, prefixes, last = [0], [-1], [{}], [], 0
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        step.append({})
        at = last
        while at >= 0 and word not in step[at]:
            step[at][word] = state
            at = link[at]
        if at >= 0:
            known = step[at][word]
            if length[known] != length[at] + 1:
                split = len(length)
                length.append(length[at] + 1)
                link.append(link[known])
                step.append(dict(step[known]))
                while at >= 0 and step[at].get(word) == known:
                    step[at][word] = split
                    at = link[at]
                link[known] = known = split
            link[state] = known
        prefixes.append(state)
        last = state
    return length, link, prefixes


class Recolouring:
    """Paths of a tree that share a colour, each kept as a splay tree ordered by depth.

    A whole path from a node to the root takes a new colour in logarithmic time on average.
    """

    def __init__(self, parent: list[int]):
        self.up = list(parent)
        self.shallower = [-1] * len(parent)
        self.deeper = [-1] * len(parent)
        self.colour = [-1] * len(parent)  # of a path, kept at the top of its splay tree

    def _rotate(self, node: int, top: int) -> None:
        near, far = (self.shallower, self.deeper) if self.shallower[top] == node else (self.deeper, self.shallower)
        above, moved = self.up[top], far[node]
        near[top] = moved
        if moved >= 0:
            self.up[moved] = top
        far[node] = top
        self.up[top], self.up[node] = node, above
        if above >= 0 and self.shallower[above] == top:
            self.shallower[above] = node
        elif above >= 0 and self.deeper[above] == top:
            self.deeper[above] = node
        else:
            self.colour[node] = self.colour[top]

    def _splay(self, node: int) -> None:
        up, shallower, deeper = self.up, self.shallower, self.deeper
        while (top := up[node]) >= 0 and (shallower[top] == node or deeper[top] == node):
            above = up[top]
            if above >= 0 and (shallower[above] == top or deeper[above] == top):
                straight = (shallower[above] == top) == (shallower[top] == node)
                self._rotate(*((top, above) if straight else (node, top)))
                self._rotate(node, above if not straight else top)
            else:
                self._rotate(node, top)

    def paint(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``node`` to the root; the old colours on it, each with its deepest node."""
        old, at, below = [], node, -1
        while at >= 0:
            self._splay(at)
            if self.colour[at] >= 0:
                old.append((self.colour[at], at))
            if self.deeper[at] >= 0:
                self.colour[self.deeper[at]] = self.colour[at]
            self.deeper[at] = below
            below, at = at, self.up[at]
        self._splay(node)
        self.colour[node] = colour
        return old


def _runs(words: list[int], exponent: int, shortest: int) -> dict[tuple[int, int], int]:
    """``(start, period) -> end`` of every run of ``words``."""
    length, link, prefixes = suffix_links(words)
    paths, found = Recolouring(link), {}
    for end, state in enumerate(prefixes):
        for last, node in paths.paint(state, end):
            period = end - last
            repeated = length[node] + period  # the longest ending of this period: no word before it keeps it
            if repeated >= max(shortest, exponent * period):
                found[end - repeated + 1, period] = end + 1
    return found


def _stretches(codes: np.ndarray, exponent: int, shortest: int) -> Iterator[tuple[int, int]]:
    """Parts of the text, as (start, end), outside which no word can belong to a run.

    Any three words in a row that lie in a run stand in it at least ``exponent - 1`` times.
    Counting them by a hash can only keep a part too much.
    """
    need = min(exponent - 1, shortest - GRAM + 1)
    waiting = [(0, len(codes))]
    while waiting:
        start, end = waiting.pop()
        if end - start < shortest:
            continue
        part = codes[start:end].astype(np.uint64)
        hashed = (part[:-2] * np.uint64(0x9E3779B97F4A7C15) + part[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + part[2:]
        hashed = (hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - (len(part) * 8).bit_length())
        slots = hashed.astype(np.int64)
        often = np.bincount(slots)[slots] >= need
        if often.all():
            yield start, end
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([False], often, [False])).astype(np.int8)))
        waiting += [(start + a, start + b + GRAM - 1) for a, b in edges.reshape(-1, 2).tolist()]


def runs_of(words: list, exponent: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words``, by start, then period.

    A run is a stretch with smallest period ``p`` (words ``p`` apart are equal) of at least
    ``shortest`` words and ``exponent`` periods, which no neighbouring word extends.
    """
    if exponent < 3 or shortest <= GRAM:
        raise ValueError(f"runs need an exponent of 3 or more and more than {GRAM} words")
    numbers: dict = {}
    codes = [numbers.setdefault(w, len(numbers)) for w in words]
    found = []
    for start, end in _stretches(np.array(codes, np.int64), exponent, shortest):
        found += [(start + a, b - a, period) for (a, period), b in _runs(codes[start:end], exponent, shortest).items()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that only repeat: each run keeps its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", exponent: int = 4,
                  shortest: int = 6) -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    Rows: ``key``, ``runs`` (array of start, length, period, counted in words from 0) and
    ``collapsed`` (the kept words, one space apart).  Words are what ASCII white space separates.
    NULL, empty and blank texts have no runs and an empty ``collapsed``.  Repeated rows and NULL
    keys keep their rows; other columns are ignored.  A task holds one text at a time, and about
    half a kilobyte for each word of its longest repetitive part.
    """
    schema = "key {}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    found_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches):
        for batch in batches:
            found, kept = [], []
            for value in batch.column(1):
                words = (value.as_py() or "").encode().split()
                runs = runs_of(words, exponent, shortest)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                kept.append(b" ".join(collapsed(words, runs)).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, found_type), pa.array(kept, pa.string())],
                                             ["key", "runs", "collapsed"])

    narrow = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    out = map_arrow(narrow, find, schema.format(narrow.schema["key"].dataType.simpleString()))
    return out.withColumnRenamed("key", key)


def run_report(found: DataFrame) -> DataFrame:
    """How repetitive each text of :func:`periodic_runs` is: the number of runs, the strongest one, and digests.

    The strongest run has the most periods, compared exactly; then the first wins.  Without runs its
    four columns are NULL.  The digests cover all runs and the collapsed text, to compare two versions
    of a corpus without storing them.
    """
    stronger = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(stronger(b, a), b).otherwise(a))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    listed = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    rest = [c for c in found.columns if c not in ("runs", "collapsed")]
    return found.select(*[F.col(f"`{c}`") for c in rest], F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        *[F.col(f"`{c}`") for c in rest], "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
