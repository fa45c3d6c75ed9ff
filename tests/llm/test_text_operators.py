"""Token counts, fingerprints, contamination, packing, archives and shards against plain calculations."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import struct
import zlib

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyforge.llm import archives, contamination, graph, packing, sharding, simhash, tokens

# made-up texts with repeats, blanks, odd white space, special strings and long runs
ODD = [None, "", " ", "\n\n", "a", "Hello  world", "tab\tand\nline ", " lead", "x y  z", "It's 12,5 %",
       "<|endoftext|> a<|startoftext|>b <|endoftext|>", "é ́x İSTANBUL ΑΣ \U0001f600\U0001f600",
       "un\x1cit\x85s \x1c!", "word " * 3000, "é" * 5000, "The THE the\r\nend", "!\x1c! ok", "ends\n", "a \nb  c\n d"]


def frame(spark, rows, schema="doc_id long, text string, key string, row string, fingerprint int"):
    extra = len(schema.split(",")) - 2
    return spark.createDataFrame([(*r, *[None] * extra) for r in rows], schema)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = ["of", "the", "Straße", "naïve", "x1", "(see", "end.", "中文", "it's", "a--b", "3.14"]
    made = [rng.choice([" ", "\n", " ", "  "]).join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(80)]
    return ODD + made


def test_token_counts_equal_the_library(spark, texts):
    path = tokens.tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in tokens.token_counts(frame(spark, enumerate(texts)), path, limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(plain.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 100)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY", 3)
    text = "one two three " * 50
    pieces = list(tokens._pieces(text, 40))
    assert len(pieces) > 10 and "".join(pieces) == text
    counter = tokens.WordCounter(tokens.tokenizer_file("word_bpe_49k.json"))
    assert sum(counter.counts(pieces)) == counter.counts([text])[0] == 150


def test_white_space_keeping_tokenizers_are_refused():
    with pytest.raises(ValueError):
        tokens.WordCounter(tokens.tokenizer_file("byte_bpe_50k.json"))


def test_byte_encoder_gives_the_library_ids(texts):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    plain, encoder = Tokenizer.from_file(path), tokens.ByteEncoder(path)
    for text in filter(None, texts):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints):
    """Smallest id reachable over fingerprints that differ in at most four bits."""
    names = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and names[a] != names[b]:
                names[a] = names[b] = min(names[a], names[b])
                changed = True
    return names


def near_texts(rng):
    base = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(150)) for _ in range(6)]
    out = list(ODD)
    for text in base:
        for _ in range(10):
            words = text.split(" ")
            words[rng.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    return out + [base[0]] * 5


def test_near_duplicates_match_all_pairs(spark):
    docs = near_texts(random.Random(3))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(docs)}
    want = plain_components(prints)
    assert len(set(want.values())) < len(set(prints.values()))
    got = simhash.near_duplicates(frame(spark, enumerate(docs))).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_crowded_cells_connect_the_same_fingerprints(spark, distance):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    values = {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 6))}) for _ in range(60)}
    values |= {rng.getrandbits(64) for _ in range(20)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")

    def groups(crowd):
        found = {r["fingerprint"]: r["root"] for r in simhash.components(prints, distance, crowd).collect()}
        return {frozenset(k for k in found if found[k] == root) for root in found.values()}

    links = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= distance]
    names = {v: v for v in signed}
    for _ in signed:
        for a, b in links:
            names[a] = names[b] = min(names[a], names[b])
    want = {frozenset(k for k in names if names[k] == n) for n in names.values()}
    assert groups(2000) == groups(3) == {g for g in want if len(g) > 1}


def test_cells_of_all_fingerprints_are_never_sent_to_every_machine(spark, scratch):
    spark.range(100).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{scratch}/prints")
    pairs = simhash.close_pairs(spark.read.parquet(f"{scratch}/prints"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"SortMergeJoin.*\bInner\b", plan)) == 2
    assert not re.search(r"BroadcastHashJoin.*\bInner\b", plan)


def test_one_document_per_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text), (2, text), (2, text), (None, text), (9, "other words entirely here"), (None, "lonely text"),
            (None, "lonely text")]
    kept = simhash.keep_one_per_group(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "key", "row", "fingerprint"]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(2, text), (9, "other words entirely here"), (None, "lonely text")], key=str)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    found = {r["node"]: r["root"] for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def plain_hits(text, items, window=13):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for name, item in items:
        item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        size = min(window, len(item))
        for i, j in itertools.product(range(len(item) - size + 1), range(len(words) - size + 1) if size else ()):
            if item[i:i + size] == words[j:j + size]:
                hit.update(range(j, j + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [10**6, 30])
def test_benchmark_hits_match_a_window_search(spark, block_words):
    rng = random.Random(5)
    pick = lambda n: " ".join(rng.choices("ab cd ef Gh é1".split(), k=n))
    items = [(i, pick(rng.choice([0, 2, 4, 7, 13, 14, 30]))) for i in range(25)] + [(99, None), (30, "solo")]
    docs = [(i, pick(rng.randint(0, 90))) for i in range(40)] + [(100 + i, t) for i, t in enumerate(ODD)]
    docs += [(200 + i, "New - " + (t or "") + "! solo") for i, t in items]
    hits = contamination.judge(contamination.benchmark_hits(
        frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"), block_words=block_words))
    for r in hits.collect():
        text = r["row"]["text"]
        n, hit, found = plain_hits(text, items)
        assert (r["n_words"], r["n_hit"], r["items"]) == (n, hit, found)
        assert r["contaminated"] == (hit > 0 and 20 * hit >= n)


def test_decontamination_drops_and_cuts(spark):
    item = " ".join(f"q{i}" for i in range(20))
    filler = " ".join(f"f{i}" for i in range(900))
    docs = frame(spark, [(1, item), (2, filler), (3, f"{filler}. {item}; end"), (4, None)])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = contamination.decontaminate(docs, bench)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4}
    cut = {r["doc_id"]: r["text"] for r in contamination.decontaminate(docs, bench, longest=15).collect()}
    assert cut == {2: filler, 3: f"{filler}. ; end", 4: None}
    empty = contamination.decontaminate(docs, bench.limit(0))
    assert empty.count() == 4


def check_packing(rows, originals, limits, skips):
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for doc, want in originals.items():
        pieces = sorted(by_doc[doc], key=lambda r: r["start"])
        assert b"".join(bytes(p["ids"]) for p in pieces) == want
        assert [p["start"] for p in pieces] == [0, *itertools.accumulate(p["length"] for p in pieces)][:-1]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [p["offset"] for p in pieces] == [0, *itertools.accumulate(p["length"] for p in pieces)][:-1]
        assert sum(p["length"] for p in pieces) <= limits.tokens and len(pieces) <= limits.segments
        loss = sum(max(0, p["start"] + p["length"] - max(p["start"], skips.get(p["doc_id"], 0))) for p in pieces)
        assert loss <= limits.loss_tokens
    return len(by_sequence)


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(100, 4, 100), packing.Limits(64, 50, 20)])
def test_packing_keeps_every_token_within_limits(spark, texts, limits):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    originals = {i: struct.pack(f"<{len(x) + 1}I", *x, 0) for i, x in enumerate(
        plain.encode(t or "", add_special_tokens=False).ids for t in texts)}
    skips = {i: i % 7 * 10 for i in originals}
    docs = spark.createDataFrame([(i, t, skips[i]) for i, t in enumerate(texts)], "doc_id long, text string, p long")
    rows = packing.pack(docs.coalesce(1), path, limits, loss_from="p").collect()
    sequences = check_packing(rows, originals, limits, skips)
    if limits == packing.Limits():
        assert sequences <= sum(map(len, originals.values())) / 4096 + 1.5


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/é x", "same"), (2, None, "same"), (3, "u\r\nv", None), (4, "u", ""), (7, "u", "ün\r\n\r\nique"),
             (None, "u", "same"), (None, "u", "lost"), (None, "u", "lost")] + [(i, "u", "x" * 300_000) for i in range(10, 18)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = archives.write_archives(df, scratch)
    found = archives.read_archives(index, scratch).collect()
    assert len(found) == len(pages)
    best = {}
    for key, _, html in pages:
        best[html or ""] = max(best.get(html or "", -1), -1 if key is None else key)
    want = []
    for key, _, html in pages:
        data, top = (html or "").encode(), best[html or ""]
        revisit = top >= 0 and key != top
        want.append((key, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if revisit else "response", top if revisit else None, None if revisit else data))
    assert sorted(map(str, want)) == sorted(str((*r[:5], None if r[5] is None else bytes(r[5]))) for r in found)
    one = archives.read_archives(index.filter("page_id = 7"), scratch).collect()
    assert bytes(one[0]["payload"]).decode() == "ün\r\n\r\nique"


def test_bundles_decompress_as_plain_zstandard(scratch):
    writer = archives.BundleWriter(scratch)
    records = [archives.write_record(i, "u", bytes([65 + i]) * 400_000, None, "2020-01-01T00:00:00Z") for i in range(6)]
    places = [writer.add(r) for r in records]
    writer.close()
    assert len(writer.frames) == 3
    with open(f"{scratch}/{writer.name}", "rb") as file:
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read() == b"".join(records)
    reader = archives.BundleReader(scratch, writer.name)
    assert [reader.record(*p[1:]) for p in places] == records


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        points = sorted(itertools.product(range(1 << bits), repeat=dimensions),
                        key=lambda p: sharding.hilbert_index(p, bits))
        assert sorted(sharding.hilbert_index(p, bits) for p in points) == list(range(len(points)))
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in itertools.pairwise(points))


def test_shards_are_equal_and_gapless(spark, scratch):
    rng = random.Random(1)
    rows = [(i % 150, f"t{i}", rng.choice(["en", "en", "fr", None]), rng.choice([None, 1, 5, 1000]), i)
            for i in range(203)] + [(7, "same", "en", 5, 0)] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, shard int")
    out = sharding.write_shards(docs, f"{scratch}/s", ["lang", "n"], 16).collect()
    assert sorted(map(str, rows)) == sorted(str(tuple(r["row"])) for r in out)
    for shard in range(16):
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (15, 16)
    none = sharding.write_shards(docs.limit(0), f"{scratch}/e", ["lang", "n"], 16)
    assert none.count() == 0


def test_documents_are_digested_whole(spark, small):
    shards = sharding.sharded_documents(spark, small).toPandas()
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").toPandas()
    want = {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in zip(docs["doc_id"], docs["text"])}
    assert want == {r.doc_id: (r.size, r.text_crc32) for r in shards.itertuples()}
    packed = packing.packed_documents(spark, small).toPandas()
    assert packed.groupby("doc_id")["length"].sum().sum() == packed.drop_duplicates("doc_id")["doc_tokens"].sum()
