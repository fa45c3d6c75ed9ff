"""What happens to landed catalogue files after parsing: merged, classified, matched on the sky, repaired.

Each job parses the lines itself, keeps rejected lines in quarantine, and works on any number of files.
With an ``output_dir`` of an earlier run it goes on from that run's tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge import catalog
from skyforge.functions.columns import equals_sentinel, missing, strip_unicode
from skyforge.operators import ingest, models, sky, state
from skyforge.plans import training
from skyforge.sources import tables, versions, workspace


def _parsed(spark: SparkSession, base_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    return ingest.ingest(tables.read_table(spark, base_dir, "catalog_lines"), f"{out}/lines")


# ----------------------------------------------------------------------------
# One lasting catalogue

CURRENT_COLUMNS = [*ingest.TYPED_COLUMNS, "source_file", "line_no", "loaded_at"]


def _rank() -> Column:
    """What makes a row current: the latest night, then landed before stored, by file and line, then the load time."""
    return F.struct("mjd", "source_file", "line_no", "loaded_at")


def first_catalogue(sky_objects: DataFrame) -> DataFrame:
    """One row per object of the stored table: its latest night, then its latest arrival."""
    rows = sky_objects.select(*ingest.TYPED_COLUMNS, F.lit(None).cast("string").alias("source_file"),
                              F.lit(None).cast("int").alias("line_no"), "loaded_at")
    return state.latest_per_key(rows, "obj_id", [_rank()]).select(*CURRENT_COLUMNS)


def merge_into_catalogue(current: DataFrame, landed: DataFrame, stage: str) -> DataFrame:
    """``current`` with the rows of ``landed`` that beat theirs; the same in any order and any number of times.

    The winners are written to ``stage`` first.  When a few files meet a large catalogue, they are small enough for
    Spark to send them to all tasks, and the catalogue is filtered where it lies, not shuffled.
    """
    best = state.latest_per_key(landed.filter("obj_id is not null").select(*CURRENT_COLUMNS), "obj_id", [_rank()])
    known = current.select("obj_id", _rank().alias("known"))
    better = best.join(known, "obj_id", "left").filter(F.col("known").isNull() | (_rank() > F.col("known")))
    tables.write_table(better.select(*CURRENT_COLUMNS), stage)
    winners = current.sparkSession.read.parquet(stage)
    return current.join(winners.select("obj_id"), "obj_id", "left_anti").select(*CURRENT_COLUMNS).unionByName(winners)


def merge_landed_catalog(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Landed files merged, run after run, into one catalogue with a single current row per object.

    The first run starts the catalogue from ``sky_objects``.  Catalogue and quarantine change together,
    once everything is written; until then, and after a failed run, readers see the earlier version.
    """
    out = output_dir or workspace.run_dir(spark, "merge_landed_catalog")
    store = versions.Versions(spark, f"{out}/catalogue")
    before = store.current()

    def write(folder: str) -> None:
        accepted, rejected = _parsed(spark, base_dir, folder)
        landed = accepted.withColumn("source_file", F.col("file_name")).withColumn("loaded_at", F.lit(None))
        if before:
            current, held = (spark.read.parquet(f"{before}/{name}") for name in ("objects", "quarantine"))
            files = tables.read_table(spark, base_dir, "catalog_lines").select("file_name").distinct()
            rejected = held.join(files, "file_name", "left_anti").unionByName(rejected)
        else:
            tables.write_table(first_catalogue(tables.read_table(spark, base_dir, "sky_objects")), f"{folder}/stored")
            current = spark.read.parquet(f"{folder}/stored")
        landed = landed.withColumn("loaded_at", F.col("loaded_at").cast(current.schema["loaded_at"].dataType))
        tables.write_table(merge_into_catalogue(current, landed, f"{folder}/changed"), f"{folder}/objects")
        tables.write_table(rejected, f"{folder}/quarantine")

    return spark.read.parquet(f"{store.replace(write)}/objects").drop("line_no", "loaded_at")


# ----------------------------------------------------------------------------
# Scores for new objects


def score_measures(rows: DataFrame, model_path: str, algo: str) -> DataFrame:
    """Add ``score`` and ``prediction`` to raw catalogue rows, prepared as the training data of the model was.

    Both are NULL where any of the nine measures is NULL, NaN or -999, also one the model does not use.
    """
    spark = rows.sparkSession
    model, preparation = models.load_model(model_path, algo), models.load_preparation(spark, model_path)
    unusable = F.lit(False)
    for name in catalog.FEATURES:
        unusable = unusable | missing(rows, name) | equals_sentinel(name, catalog.SENTINEL)
    prepared = preparation.apply(rows).withColumn("unusable", unusable).withColumn("features", F.when(
        F.col("unusable"), F.array_repeat(F.lit(0.0), len(preparation.names))).otherwise(F.col("features")))
    scored = models.positive_score(models.predict(model, prepared))
    return scored.select(*rows.columns, *[F.when(~F.col("unusable"), F.col(c)).alias(c) for c in ("score", "prediction")])


def classify_landed_catalog(spark: SparkSession, base_dir: str, model_path: str | None = None, algo: str = "rf",
                            output_dir: str | None = None) -> DataFrame:
    """Classify newly landed objects with the model saved at ``model_path`` by ``algo``, without retraining.

    Without a path, the 20-tree forest of ``train_holdout_rf`` is trained on ``sky_objects`` and saved first.
    """
    models.check_algorithm(algo)
    out = output_dir or workspace.run_dir(spark, "classify_landed_catalog")
    if model_path is None:
        config = training.Config(algo)
        split = training.prepared_split(spark, base_dir, out)
        training.train_holdout(split, config, f"{out}/models", f"{out}/reports", log_path=f"{out}/training_log")
        model_path = f"{out}/models/{config.tag}"
    accepted, _ = _parsed(spark, base_dir, out)
    scored = score_measures(accepted, model_path, algo).select("file_name", "line_no", "obj_id", "score", "prediction")
    tables.write_table(scored, f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


# ----------------------------------------------------------------------------
# Objects that return under a new id


def crossmatch_landed_catalog(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The nearest known object on the sky for each landed one, however far away, and the angle between them."""
    out = output_dir or workspace.run_dir(spark, "crossmatch_landed_catalog")
    accepted, _ = _parsed(spark, base_dir, out)
    found = sky.nearest(accepted, tables.read_table(spark, base_dir, "sky_objects"), "obj_id")
    return accepted.join(found, ["ra", "dec"], "left").select(
        "file_name", "line_no", "obj_id", "match_obj_id", "separation_arcsec")


# ----------------------------------------------------------------------------
# Rejected lines that can be read after all

REPAIRS = ("extra_fields", "missing_mark", "decimal_comma")


def repaired_lines(rejected: DataFrame) -> DataFrame:
    """Add to each rejected line its ``repaired`` text and the names of the ``repairs`` that changed it.

    In this order: fields beyond the fifteenth go, ``n/a`` outside the class becomes empty, and a comma in a
    measure becomes a point.
    """
    text = F.regexp_replace(F.regexp_replace("line", r"\r\z", ""), "^\\x{FEFF}", "")
    position = {name: i for i, name in enumerate(catalog.FILE_FIELDS)}
    is_type = lambda i: i == F.lit(position["type"])
    is_measure = lambda i: i.isin(*[position[name] for name in ingest.NUMBER_FIELDS])
    steps = [F.split(text, ";", -1)]
    changes = [
        lambda fields: F.slice(fields, 1, len(position)),
        lambda fields: F.transform(fields, lambda x, i: F.when(
            ~is_type(i) & (F.lower(strip_unicode(x)) == "n/a"), F.lit("")).otherwise(x)),
        lambda fields: F.transform(fields, lambda x, i: F.when(is_measure(i), F.replace(x, F.lit(","), F.lit("."))).otherwise(x)),
    ]
    out = rejected.withColumn("fields0", steps[0])
    for i, change in enumerate(changes):
        out = out.withColumn(f"fields{i + 1}", change(F.col(f"fields{i}")))
    made = [F.when(F.col(f"fields{i}") != F.col(f"fields{i + 1}"), F.lit(name)) for i, name in enumerate(REPAIRS)]
    return out.select(*rejected.columns, F.array_join(f"fields{len(REPAIRS)}", ";").alias("repaired"),
                      F.array_compact(F.array(*made)).alias("repairs"))


def repair_quarantined_lines(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rejected lines that pass every rule after a simple repair, as typed rows with the repairs made.

    They join the accepted rows in the typed table; all other rejected lines stay in quarantine with their
    reason.  Both tables are replaced together, so a second run adds nothing twice.
    """
    out = output_dir or workspace.run_dir(spark, "repair_quarantined_lines")
    store = versions.Versions(spark, f"{out}/catalogue")

    def write(folder: str) -> None:
        accepted, rejected = _parsed(spark, base_dir, folder)
        # parsing removes one mark at each end, as it did before the repair
        marked = F.concat(F.lit("\ufeff"), "repaired", F.lit("\r"))
        again = ingest.classify_lines(repaired_lines(rejected).drop("reason").withColumn("repaired", marked), line="repaired")
        fixed = again.filter("kind = 'accepted'").select("file_name", "line_no", *ingest.TYPED_COLUMNS, "repairs")
        tables.write_table(fixed, f"{folder}/repaired")
        fixed = spark.read.parquet(f"{folder}/repaired")
        tables.write_table(accepted.unionByName(fixed.drop("repairs")), f"{folder}/typed")
        tables.write_table(rejected.join(fixed, ["file_name", "line_no"], "left_anti"), f"{folder}/quarantine")

    return spark.read.parquet(f"{store.replace(write)}/repaired")
