"""Periodic runs, source mixing and phrase mining against plain computations on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from skyforge.llm import mixing, periodic, phrases


def plain_runs(words, exponent=4, shortest=6):
    """Every run, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if end > start and length >= max(shortest, exponent * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_those_found_by_trying_every_period(letters):
    dice = random.Random(letters)
    for _ in range(400):
        words = [dice.randrange(letters) for _ in range(dice.randint(0, 50))]
        if words and dice.random() < 0.6:
            start, period = dice.randrange(len(words)), dice.randint(1, 8)
            words[start:] = [words[min(start + i % period, len(words) - 1)] for i in range(len(words) - start)]
        assert periodic.runs_of(words) == plain_runs(words)


def test_very_long_repetition_is_one_run():
    assert periodic.runs_of([i % 700 for i in range(30_000)]) == [(0, 30_000, 700)]


def test_repetition_is_reported_and_cut_to_its_first_period(spark):
    rows = [(1, "say\tah ah ah\nah ah ah ah now"), (1, "say\tah ah ah\nah ah ah ah now"), (2, None), (None, " \n"),
            (3, "one two " * 4 + "one three")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'x' as runs", "1 as collapsed")
    found = periodic.periodic_runs(docs)
    texts = sorted((r["doc_id"] or 0, r["collapsed"]) for r in found.collect())
    assert texts == [(0, ""), (1, "say ah now"), (1, "say ah now"), (2, ""), (3, "one two three")]
    report = {r["doc_id"]: r for r in periodic.run_report(found).collect()}
    assert report[1][1:6] == (1, 1, 7, 1, 7000) and report[3][1:6] == (1, 0, 9, 2, 4500)
    assert report[1]["runs_sha256"] == hashlib.sha256(b"1,7,1\n").hexdigest()
    assert report[3]["collapsed_sha256"] == hashlib.sha256(b"one two three").hexdigest()
    assert report[2][1:6] == (0, None, None, None, None) and report[2]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic.run_report(periodic.periodic_runs(docs.limit(0))).count() == 0


def mixed(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").selectExpr("*", "7 as size", "'x' as taken")
    return mixing.mixture(docs, mixing.n_words(), **{"weights": (3, 1, 2)} | settings).collect()


def test_mix_meets_its_targets_and_repeats(spark):
    dice = random.Random(5)
    sources = ["big"] * 600 + ["a", "b", "ü", None] * 50
    rows = [(i, s, "word " * dice.choice([0, 1, 5, 80])) for i, s in enumerate(sources)]
    result = mixed(spark, rows)
    assert set(map(tuple, result)) == set(map(tuple, mixed(spark, rows[::-1])))
    by_source = {}
    for r in result:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_source.setdefault((r["source"], r["source_size"], r["target"]), []).append(r["taken"])
    assert all(abs(sum(taken) - target) <= 1 for (_, _, target), taken in by_source.items())
    sizes = {s: n for s, n, _ in by_source}
    assert sum(t for _, _, t in by_source) == pytest.approx(1.5 * sum(sizes.values()))
    # weights in text order, NULL last; what a source at twice its size leaves goes to the others by weight
    weights, left, target = dict(zip(["a", "b", "big", "ü", None], (3, 1, 2, 3, 1))), 1.5 * sum(sizes.values()), {}
    while any(s not in target and weights[s] * left / sum(weights[o] for o in sizes if o not in target) > 2 * sizes[s] for s in sizes):
        over = [s for s in sizes if s not in target
                and weights[s] * left / sum(weights[o] for o in sizes if o not in target) > 2 * sizes[s]]
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
    open_weight = sum(weights[s] for s in sizes if s not in target)
    target |= {s: weights[s] * left / open_weight for s in sizes if s not in target}
    assert {s: t for s, _, t in by_source} == pytest.approx(target)


def test_mix_takes_more_of_what_a_smaller_budget_took(spark):
    rows = [(i, "one", "word " * (1 + i % 7)) for i in range(300)]
    small, large = ({r["doc_id"]: r["taken"] for r in mixed(spark, rows, share=share)} for share in (0.3, 0.6))
    assert all(large[i] >= n for i, n in small.items()) and sum(small.values()) * 2 == pytest.approx(sum(large.values()), abs=2)


def test_mix_of_copies_empty_texts_and_no_rows(spark):
    assert {r["taken"] for r in mixed(spark, [(1, "a", None), (2, None, " ")])} == {0}
    assert mixed(spark, []) == []
    copies = mixed(spark, [(1, "a", "one two three four")] * 4)
    assert [r["taken"] for r in copies] == [6] * 4


def plain_phrases(rows, top, least):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    result = []
    for lang, own in counts.items():
        found = {}
        for phrase, a in own.items():
            if len(phrase) > 1 and a >= least:
                cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
                l, r = min(cuts, key=lambda cut: 1_000_000 * a * a // (cut[0] * cut[1]))
                found[phrase] = (1_000_000 * a * a // (l * r), a, l, r)
        absorbed = {part for phrase, (_, a, _, _) in found.items() if len(phrase) == 3
                    for part in (phrase[:2], phrase[1:]) if part in found and 100 * a >= 50 * found[part][1]}
        order = sorted((-s, -a, " ".join(p).encode(), l, r) for p, (s, a, l, r) in found.items() if p not in absorbed)
        result += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(order[:top], 1)]
    return result


@pytest.mark.parametrize("top", [1, 4, 15, 2000])
def test_phrases_equal_a_full_count(spark, top):
    dice = random.Random(top)
    words = [f"w{i}" for i in range(30)] + ["Éa", "ÀB", "ab"]
    weights = [1 / (i + 1) for i in range(len(words))]
    sayings = ["ab Éa w29", "w28 w27", "w3 w4 w5 w26"]
    text = lambda: " ".join(dice.choice(sayings) if dice.random() < 0.15 else dice.choices(words, weights)[0] + dice.choice(["", "", "", ".", "\t", ",x", "\r\n"])
                            for _ in range(60))
    rows = [(dice.choice(["en", "en", "fr", None]), text()) for _ in range(80)] + [("en", None), ("xx", "alone"), ("fr", "")]
    docs = spark.createDataFrame(rows * 2, "lang string, text string").selectExpr("*", "1 as n", "2 as score", "'p' as phrase")
    result = phrases.collocations(docs, top=top, least=10).collect()
    assert sorted(map(tuple, result)) == sorted(plain_phrases(rows * 2, top, 10))


def test_phrases_of_empty_and_unrepeated_texts(spark):
    docs = spark.createDataFrame([("en", "one two three"), (None, None)], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    n = 3_000_000_000_001
    row = spark.createDataFrame([(n, n + 2, n + 5)], "a bigint, l bigint, r bigint").select(phrases.score("a", "l", "r")).first()
    assert row[0] == 1_000_000 * n * n // ((n + 2) * (n + 5))
