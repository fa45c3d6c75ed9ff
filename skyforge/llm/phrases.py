"""Phrase collocation mining: word sequences that occur together far more often than apart.

A phrase grows from its prefix, and the counts of its parts bound its score from above before the
phrase itself is counted.  So the search is best first: for each language, expand the phrases whose
bound reaches a score, and go lower only while fewer than the wanted number of results reach it.
Most three-word sequences of a corpus are therefore never counted or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyforge.llm.staging import map_arrow, staged, table

#: Characters that end a piece; phrases do not cross them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Bytes of text taken apart together.
SLICE_BYTES = 4 << 20
#: Bits of the filters sent to all tasks: 8 MB each, at any size of the corpus.
FILTER_BITS = 26
#: Scores are whole millionths; the search goes down by eighths of a power of two.
TOP_SCORE = 1_000_000
STEPS = 8
#: Places by which the hash of each further word is shifted before all are combined.
SHIFT = 20

_PLAIN = bytes.maketrans(PIECE_ENDS + b"\t" + bytes(range(65, 91)), b"\n" * len(PIECE_ENDS) + b" " + bytes(range(97, 123)))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language at a time, some megabytes each."""
    by_language: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for language, text in zip(*batch.columns):
        language, text = language.as_py(), text.as_py().encode()
        by_language.setdefault(language, []).append(text)
        sizes[language] = sizes.get(language, 0) + len(text)
        if sizes[language] >= SLICE_BYTES:
            yield language, by_language.pop(language)
            del sizes[language]
    yield from by_language.items()


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in turn, and the piece it stands in."""
    pieces = pc.split_pattern(pa.array([b"\n".join(texts).translate(_PLAIN)], pa.large_string()), "\n").flatten()
    split = pc.split_pattern(pieces, " ")
    words, of = split.flatten(), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), of.filter(real).to_numpy()


def _hashes(language: str, words: pa.Array) -> np.ndarray:
    """Spark's ``xxhash64(lang, word)`` of each word."""
    seed = xxhash.xxh64_intdigest(language, 42)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def _mixed(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of words, from the hashes of its words."""
    mixed = hashes[0]
    for i, more in enumerate(hashes[1:], 1):
        mixed = mixed ^ (more >> np.uint64(SHIFT * i))
    return mixed


class Filter:
    """A fixed number of bits that says of most word sequences whether their hash is in a table.

    One that is not may pass now and then, which costs work but never changes a count.
    """

    def __init__(self, hashes: DataFrame):
        bit = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
        # Spark numbers bits from 1 and keeps 32,768 of them in each part, also numbered from 1
        parts = hashes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
        whole = bytearray((1 << FILTER_BITS) // 8)
        for part in parts:
            whole[(part["part"] - 1) << 12: part["part"] << 12] = part["bits"]
        self.bits = hashes.sparkSession.sparkContext.broadcast(bytes(whole))

    def has(self, *hashes: np.ndarray) -> np.ndarray:
        place = (_mixed(hashes) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
        bits = np.frombuffer(self.bits.value, np.uint8)
        return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def _pair_filter(pairs: DataFrame) -> Filter:
    return Filter(pairs.select(F.xxhash64("lang", "w1").bitwiseXOR(F.shiftrightunsigned(F.xxhash64("lang", "w2"), SHIFT))))


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, w1, n`` of every word of ``texts`` (lang, text)."""

    def count(batches):
        for batch in batches:
            for language, texts in _slices(batch):
                words, codes, _ = _words(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(words)), words.cast(pa.string()),
                     pa.array(np.bincount(codes, minlength=len(words)), pa.int64())], ["lang", "w1", "n"])

    return map_arrow(texts, count, "lang string, w1 string, n bigint").groupBy("lang", "w1").agg(F.sum("n").alias("n"))


def phrase_counts(texts: DataFrame, length: int, wanted, least: int) -> DataFrame:
    """``lang, w1, .., n`` of the phrases of 2 or 3 words that occur ``least`` times, where ``wanted`` is true.

    ``wanted`` takes the hashes of each word.  Most sequences are rare, so they are first counted by hash
    alone; only those that may be frequent are then written out and counted exactly.
    """
    names = [f"w{i + 1}" for i in range(length)]

    def places(batch, wanted):
        for language, own in _slices(batch):
            words, codes, pieces = _words(own)
            hashes = _hashes(language, words)
            last = max(len(codes) - length + 1, 0)
            at = np.flatnonzero(pieces[:last] == pieces[length - 1:])
            parts = [hashes[codes[at + i]] for i in range(length)]
            kept = wanted(*parts)
            yield language, words, codes, at[kept], [part[kept] for part in parts]

    def count_hashes(batches):
        for batch in batches:
            for *_, parts in places(batch, wanted):
                hashed, n = np.unique(_mixed(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashed.view(np.int64)), pa.array(n, pa.int64())], ["hash", "n"])

    hashed = map_arrow(texts, count_hashes, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    frequent = Filter(hashed.filter(F.col("n") >= least).select("hash"))

    def count(batches):
        for batch in batches:
            for language, words, codes, at, _ in places(batch, lambda *parts: wanted(*parts) & frequent.has(*parts)):
                key = codes[at]
                for i in range(1, length):
                    if i > 1:
                        key = np.unique(key, return_inverse=True)[1]
                    key = key * len(words) + codes[at + i]
                _, first, n = np.unique(key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(n), pa.string())]
                    + [words.take(pa.array(codes[at[first] + i])).cast(pa.string()) for i in range(length)]
                    + [pa.array(n, pa.int64())], ["lang", *names, "n"])

    fields = ", ".join(f"{name} string" for name in names)
    counted = map_arrow(texts, count, f"lang string, {fields}, n bigint").groupBy("lang", *names).agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= least)


def score(together: str, first: str, rest: str) -> Column:
    """``together`` squared over the product of both parts, in whole millionths; exact below 10^15 occurrences."""
    a, b, c = (f"cast({name} as decimal(15))" for name in (together, first, rest))
    return F.expr(f"(cast({TOP_SCORE} as decimal(7)) * {a} * {a}) div ({b} * {c})")


def _scored_pairs(words: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Phrases of two frequent words with the counts of both, and their score."""
    frequent = Filter(words.select(F.xxhash64("lang", "w1")))
    counted = phrase_counts(texts, 2, lambda x, y: frequent.has(x) & frequent.has(y), least)
    first = words.select("lang", "w1", F.col("n").alias("n1"))
    second = words.select("lang", F.col("w1").alias("w2"), F.col("n").alias("n2"))
    joined = counted.join(first, ["lang", "w1"]).join(second, ["lang", "w2"])
    return joined.withColumn("score", score("n", "n1", "n2"))


def _phrases_reaching(texts: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """All phrases with a score of ``floor`` or more (a column of ``pairs``), without those that longer ones absorb.

    A phrase of three words scores at most n(first two) / n(first), and at most n(last two) / n(last).
    """
    bound = lambda one: F.expr(f"{TOP_SCORE} * n div {one}")
    grows = _pair_filter(pairs.filter(bound("n1") >= F.col("floor")))
    ends = _pair_filter(pairs.filter(bound("n2") >= F.col("floor")))
    reaching = pairs.filter("score >= floor")
    judged = _pair_filter(reaching)  # whether these survive depends on the phrases around them
    triples = phrase_counts(
        texts, 3, lambda x, y, z: grows.has(x, y) & ends.has(y, z) | judged.has(x, y) | judged.has(y, z), least)
    head = pairs.select("lang", "w1", "w2", F.col("n").alias("n12"), "n1", "floor")
    tail = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23"), F.col("n2").alias("n3"))
    triples = staged(triples.join(head, ["lang", "w1", "w2"]).join(tail, ["lang", "w2", "w3"]),
                     "phrases_of_three")
    around = triples.select("lang", "w1", "w2", "n").unionByName(
        triples.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n")).groupBy("lang", "w1", "w2").agg(
        F.max("n").alias("longer"))
    two = reaching.join(around, ["lang", "w1", "w2"], "left").filter("longer is null or 100 * longer < 50 * n").select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"),
        F.col("n2").alias("r"), "score")
    early, late = score("n", "n1", "n23"), score("n", "n12", "n3")
    three = triples.select("*", early.alias("early"), late.alias("late")).select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("n").alias("a"),
        F.when(F.col("early") <= F.col("late"), F.col("n1")).otherwise(F.col("n12")).alias("l"),
        F.when(F.col("early") <= F.col("late"), F.col("n23")).otherwise(F.col("n3")).alias("r"),
        F.least("early", "late").alias("score"), "floor").filter("score >= floor").drop("floor")
    return two.unionByName(three)


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of two or three words of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language.  The score is a²/(l·r) in whole millionths.  A phrase needs ``least`` occurrences; one of two
    words goes if a longer one accounts for at least half of them.  Ties go to the more frequent
    phrase, then to the first in byte order.  Words are lower-cased (A-Z), phrases do not cross punctuation or
    line ends.  A NULL language is ``und``; NULL, empty and repeated texts count as they are; other columns
    are ignored; a language without such phrases has no rows.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    counted = staged(word_counts(texts), "phrase_words")
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    pairs = staged(_scored_pairs(counted.filter(F.col("n") >= least), texts, least), "phrase_pairs")

    # how many pairs reach each score, so that the search starts where enough results are likely
    step = F.floor(STEPS * F.log2(F.col("score") + 1)).cast("int")
    steps: dict[str, dict[int, int]] = {}
    for row in pairs.groupBy("lang", step.alias("step")).agg(F.count("*").alias("pairs")).collect():
        steps.setdefault(row["lang"], {})[row["step"]] = row["pairs"]
    spark, settled, hoped = docs.sparkSession, [], 4 * top
    while steps:
        floors = []
        for language, held in steps.items():
            reached, floor = 0, 0
            for at in sorted(held, reverse=True):
                reached += held[at]
                if reached >= hoped:
                    floor = int(2 ** (at / STEPS)) - 1  # at or below the scores of this step
                    break
            floors.append((language, max(floor, 0)))
        chosen = spark.createDataFrame(floors, "lang string, floor bigint")
        found = staged(_phrases_reaching(texts, pairs.join(chosen, "lang"), least), "phrases_found")
        enough = {r["lang"]: r["n"] for r in found.groupBy("lang").agg(F.count("*").alias("n")).collect()}
        done = [language for language, floor in floors if floor == 0 or enough.get(language, 0) >= top]
        settled.append(found.filter(F.col("lang").isin(done)))
        steps = {language: held for language, held in steps.items() if language not in done}
        hoped *= 8
    result = settled[0] if settled else _phrases_reaching(texts, pairs.withColumn("floor", F.lit(0)), least)
    for more in settled[1:]:
        result = result.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = result.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, base_dir: str) -> DataFrame:
    """Set phrases of each language of ``documents``: the 2,000 strongest, to build phrase vocabularies and spot boilerplate."""
    return collocations(table(spark, base_dir, "documents"))
