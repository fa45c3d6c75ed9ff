"""Landed files merged into a lasting catalogue, classified, matched on the sky and repaired."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from skyforge import catalog
from skyforge.operators import ingest, metrics, sky
from skyforge.plans import ingest as ingest_jobs
from skyforge.plans import landed
from skyforge.sources import tables, versions

LINE = "{};7;{};{};1;2;3;4;5;6;0.5;1;{};9;{}"


def write_lines(spark, folder, files: dict[str, list[str]]) -> str:
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{folder}/catalog_lines.parquet")
    return folder


def write_stored(spark, folder, rows) -> None:
    """Stored rows given as (obj_id, ra, dec, mjd, type, loaded_at)."""
    frame = spark.createDataFrame(rows, "obj_id bigint, ra double, dec double, mjd int, type string, loaded int")
    same = {"field_id": "7L", "u": "1d", "g": "2d", "r": "3d", "i": "4d", "z": "5d", "r_petro": "6d", "redshift": "0.5d",
            "plate": "1", "fiber_id": "9", "loaded_at": "timestamp_seconds(loaded)"}
    frame.selectExpr("*", *[f"{v} as {k}" for k, v in same.items()]).drop("loaded").write.parquet(f"{folder}/sky_objects.parquet")


def objects(frame):
    return sorted((r["obj_id"], r["mjd"], r["type"], r["source_file"]) for r in frame.collect())


def test_merging_files_in_any_order_and_again_gives_one_catalogue(spark, scratch):
    files = {"a": [LINE.format(1, 1, 1, 50, "new"), LINE.format(2, 1, 1, 10, "old"), "broken", LINE.format("", 1, 1, 99, "none")],
             "b": [LINE.format(1, 1, 1, 50, "newer"), LINE.format(3, 1, 1, "", "x")],
             "ä": [LINE.format(3, 1, 1, "", "first"), LINE.format(3, 1, 1, "", "last"), LINE.format(2, 1, 1, 20, "tie")]}
    stored = [(1, 1.0, 1.0, 40, "s", 1), (2, 1.0, 1.0, 20, "s", 1), (2, 1.0, 1.0, 20, "t", 2), (4, 1.0, 1.0, None, "s", 1)]
    expected = [(1, 50, "newer", "b"), (2, 20, "tie", "ä"), (3, None, "last", "ä"), (4, None, "s", None)]
    for case, runs in enumerate([[["a", "b", "ä"]], [["ä"], ["b", "a"], ["a"]]]):
        for i, names in enumerate(runs):
            base = f"{scratch}/in{case}_{i}"
            write_lines(spark, base, {name: files[name] for name in names})
            write_stored(spark, base, stored)
            result = landed.merge_landed_catalog(spark, base, f"{scratch}/out{case}")
        assert objects(result) == expected
        folder = versions.Versions(spark, f"{scratch}/out{case}/catalogue").current()
        assert [tuple(r)[1:] for r in spark.read.parquet(f"{folder}/quarantine").collect()] == [(3, "broken", "field_count")]


def test_a_failed_run_leaves_the_earlier_version(spark, scratch):
    store = versions.Versions(spark, f"{scratch}/table")
    assert store.current() is None
    first = store.replace(lambda folder: tables.write_table(spark.range(3), f"{folder}/rows"))

    def fail(folder):
        tables.write_table(spark.range(9), f"{folder}/rows")
        raise OSError("lost the connection")

    with pytest.raises(OSError):
        store.replace(fail)
    assert store.current() == first and spark.read.parquet(f"{first}/rows").count() == 3
    with pytest.raises(RuntimeError):  # another run finishes first
        store.replace(lambda folder: versions.Versions(spark, store.path).replace(lambda other: None))
    assert store.current() not in (first, None)


def test_merged_catalogue_of_stored_tables(spark, small):
    result = landed.merge_landed_catalog(spark, small)
    assert result.columns == [*ingest.TYPED_COLUMNS, "source_file"]
    accepted = ingest_jobs.ingest_catalog_files(spark, small).filter("obj_id is not null")
    ids = tables.read_table(spark, small, "sky_objects").select("obj_id").union(accepted.select("obj_id")).distinct()
    assert result.count() == ids.count() == result.select("obj_id").distinct().count()


def test_landed_objects_are_scored_as_the_training_data_was(spark, medium, scratch):
    result = landed.classify_landed_catalog(spark, medium, output_dir=scratch).cache()
    typed = ingest_jobs.ingest_catalog_files(spark, medium)
    usable = F.lit(True)
    for name in catalog.FEATURES:
        usable = usable & F.coalesce(~F.isnan(name) & (F.col(name) != -999), F.lit(False))
    joined = typed.withColumn("usable", usable).join(result.drop("obj_id"), ["file_name", "line_no"])
    assert joined.count() == typed.count() == result.count()
    assert joined.filter("usable != (score is not null) or usable != (prediction is not null)").count() == 0
    assert joined.filter("prediction != cast(score > 0.5 as double)").count() == 0
    judged = joined.filter("usable and type is not null").withColumn("label", F.when(F.col("type") == "galaxy", 0.0).otherwise(1.0))
    assert metrics.auc(judged).first()["auc"] >= 0.80
    # other lines change no score, and an existing model is used as it is
    path = f"{scratch}/models/rf_t20"
    some = typed.filter("line_no % 3 = 0")
    alone = landed.score_measures(some, path, "rf").select("file_name", "line_no", F.col("score").alias("again"))
    assert alone.join(result, ["file_name", "line_no"]).filter("not (again <=> score)").count() == 0
    with pytest.raises(ValueError):
        landed.classify_landed_catalog(spark, medium, path, "tree")


def plain_angle(a, b):
    (ra1, dec1), (ra2, dec2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((dec1 - dec2) / 2) ** 2 + math.cos(dec1) * math.cos(dec2) * math.sin((ra1 - ra2) / 2) ** 2
    return math.degrees(2 * math.asin(min(1.0, math.sqrt(h)))) * 3600


def test_nearest_objects_equal_those_of_a_full_search(spark, scratch):
    dice = random.Random(8)
    place = lambda: dice.choice([
        (dice.uniform(0, 360), dice.uniform(-90, 90)), (dice.uniform(50, 50.1), dice.uniform(20, 20.1)),
        (dice.choice([0.0, 360.0, 359.99, 0.01]), dice.choice([0.0, 0.5])), (dice.uniform(0, 360), dice.choice([90.0, -90.0, 89.99]))])
    stored = [(i, *place(), 1, "s", 1) for i in range(400)]
    new = [place() for _ in range(200)]
    write_stored(spark, scratch, stored + stored[:50] + [(900, math.nan, 1.0, 1, "s", 1), (901, -999.0, -999.0, 1, "s", 1)])
    lines = [LINE.format(i, ra, dec, 1, "x") for i, (ra, dec) in enumerate(new)]
    write_lines(spark, scratch, {"f": [*lines, lines[0], LINE.format(1, "", 5, 1, "x"), LINE.format(1, 10, -999, 1, "x")]})
    result = {r["line_no"]: r for r in landed.crossmatch_landed_catalog(spark, scratch).collect()}
    assert len(result) == 203 and result[202][3:] == result[203][3:] == (None, None)
    for i, at in enumerate([*new, new[0]], 1):
        angles = [(plain_angle(at, row[1:3]), row[0]) for row in stored]
        least = min(angles)[0]
        assert result[i]["separation_arcsec"] == pytest.approx(least, abs=1e-6)
        assert result[i]["match_obj_id"] == min(id for angle, id in angles if angle <= least + 1e-9)


@pytest.mark.parametrize("crowd", [3, 2000])
def test_positions_among_known_objects_are_not_searched_for_from_above(spark, monkeypatch, crowd):
    dice = random.Random(9)
    known = [(i, dice.uniform(0, 360), math.degrees(math.asin(dice.uniform(-1, 1)))) for i in range(3000)]
    places = [(dice.uniform(0, 360), math.degrees(math.asin(dice.uniform(-1, 1)))) for _ in range(100)]
    from_above, asked = sky._searched_from_above, []
    monkeypatch.setattr(sky, "_searched_from_above", lambda queries, objects: asked.append(1) or from_above(queries, objects))
    found = sky.nearest(spark.createDataFrame(places, "ra double, dec double"),
                        spark.createDataFrame(known, "id long, ra double, dec double"), "id", crowd)
    assert {(r["ra"], r["dec"]): r["match_id"] for r in found.collect()} == {
        at: min((plain_angle(at, row[1:]), row[0]) for row in known)[1] for at in places}
    assert len(asked) == (crowd == 3)  # crowded surroundings take the other way, to the same objects


def test_no_known_position_means_no_match(spark, scratch):
    write_stored(spark, scratch, [(1, math.nan, 1.0, 1, "s", 1)])
    write_lines(spark, scratch, {"f": [LINE.format(5, 1, 1, 1, "x")]})
    assert [tuple(r) for r in landed.crossmatch_landed_catalog(spark, scratch).collect()] == [("f", 1, 5, None, None)]


def test_repairs(spark, scratch):
    good = LINE.format(1, 1, 1, 1, "a,b n/a")
    lines = [good, good.replace(";2;", ";2,5;") + "\r", good + ";more;", good.replace(";3;", "; N/A ;").replace(";2;", ";-2,5e1;") + ";x",
             good.replace(";2;", ";1,234.5;"), "1;2;3", good.replace(";9;", ";9,0;"), LINE.format("n/a", 1, 1, 1, "n/a")]
    write_lines(spark, scratch, {"f": lines})
    for _ in range(2):
        result = {r["line_no"]: r for r in landed.repair_quarantined_lines(spark, scratch, f"{scratch}/out").collect()}
        assert {i: r["repairs"] for i, r in result.items()} == {
            2: ["decimal_comma"], 3: ["extra_fields"], 4: ["extra_fields", "missing_mark", "decimal_comma"], 8: ["missing_mark"]}
        assert (result[2]["g"], result[4]["g"], result[4]["r"], result[8]["obj_id"]) == (2.5, -25.0, None, None)
        assert result[2]["type"] == "a,b n/a" and result[8]["type"] == "n/a"
        folder = versions.Versions(spark, f"{scratch}/out/catalogue").current()
        assert spark.read.parquet(f"{folder}/typed").count() == 5
        held = {r["line_no"]: r["reason"] for r in spark.read.parquet(f"{folder}/quarantine").collect()}
        assert held == {5: "bad_number", 6: "field_count", 7: "bad_integer"}
