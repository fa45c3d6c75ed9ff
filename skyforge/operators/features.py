"""Feature preparation: assembly, standardisation and train/test splits.

Features travel as ``array<double>`` columns built with plain SQL expressions,
which stay in generated code; they become MLlib vectors only at the model's
door (:func:`skyforge.operators.models.as_vector`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyforge.functions.columns import col, keyed_bucket


def assemble(df: DataFrame, cols: list[str], output: str = "features", keep=()) -> DataFrame:
    """Pack ``cols`` as doubles, in order, into one array column next to ``keep`` columns.

    Every feature must be numeric: a text column is rejected up front with its
    name rather than failing inside a task.
    """
    bad = [c for c in cols if not isinstance(df.schema[c].dataType, T.NumericType)]
    if bad:
        raise TypeError(f"non-numeric feature columns: {bad}")
    arr = F.array(*[col(c).cast("double") for c in cols]).alias(output)
    rest = [col(c) for c in df.columns if c in keep and c not in cols]
    return df.select(*rest, arr, *[col(c) for c in df.columns if c not in keep and c not in cols])


def ensure_features(df: DataFrame, label: str = "label", keep=(), output: str = "features") -> DataFrame:
    """Use an existing ``features`` column as is; otherwise assemble every other column.

    Without a ``features`` column, all columns except the label and the
    pass-through ``keep`` columns become features, unscaled, in schema order;
    one that is not numeric is an error that names it.
    """
    if output in df.columns:
        return df
    cols = [c for c in df.columns if c not in (label, *keep)]
    return assemble(df, cols, output=output, keep=(*keep, label)).select(
        *[col(c) for c in keep], output, col(label))


@dataclass(frozen=True)
class Standardizer:
    """Fitted per-position means and sample standard deviations of a feature array.

    Kept on the driver (its size is the number of features), so the same scaling
    can be applied to any later table with :meth:`transform`.
    """

    means: tuple
    stddevs: tuple
    n: int

    def transform(self, df: DataFrame, input: str = "features", output: str = "features") -> DataFrame:
        """(x - mean) / stddev per position; a position with stddev 0 (or undefined) gives 0.0."""
        src = F.col(input)
        parts = []
        for i, (m, s) in enumerate(zip(self.means, self.stddevs)):
            if s is None or s == 0.0 or m is None:
                parts.append(F.when(src.isNotNull(), F.lit(0.0)))
            else:
                parts.append((src[i] - F.lit(float(m))) / F.lit(float(s)))
        scaled = F.when(src.isNotNull(), F.array(*parts)) if parts else src
        return df.withColumn(output, scaled)

    def as_metadata(self) -> dict:
        """The statistics as text, which keeps every digit, and infinities too."""
        return {"means": [repr(m) for m in self.means], "stddevs": [repr(s) for s in self.stddevs], "n": self.n}

    def as_rows(self, names: list[str] | None = None) -> list[tuple]:
        names = names or [f"f{i}" for i in range(len(self.means))]
        return [(n, i + 1, m, s) for i, (n, m, s) in enumerate(zip(names, self.means, self.stddevs))]

    def to_frame(self, spark, names: list[str] | None = None) -> DataFrame:
        """The fitted statistics as a small table (feature, position, mean, stddev)."""
        schema = "feature string, position int, mean double, stddev double"
        return spark.createDataFrame(self.as_rows(names), schema)


def fit_standardizer(df: DataFrame, input: str = "features", where: Column | None = None,
                     width: int | None = None) -> Standardizer:
    """Fit means and sample (n-1) deviations per array position in one aggregate.

    ``where`` restricts the rows used for fitting (for example training rows
    only) without filtering the table the scaler is later applied to.
    ``width`` is the array length when the caller knows it; otherwise it is
    read from the first row.
    """
    if width is None:
        first = df.select(F.size(input).alias("d")).filter(F.col("d").isNotNull()).limit(1).collect()
        width = first[0]["d"] if first else 0
    d = width
    src = df if where is None else df.filter(where)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(d):
        x = F.col(input)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = src.agg(*aggs).collect()[0]
    return Standardizer(tuple(row[f"m{i}"] for i in range(d)), tuple(row[f"s{i}"] for i in range(d)), row["n"])


@dataclass(frozen=True)
class Preparation:
    """How raw measures became features: which ones, in which order, and their scaling."""

    names: tuple
    scaling: Standardizer

    @classmethod
    def of(cls, feature_table: DataFrame) -> Preparation | None:
        """The preparation recorded with a feature table; None if it has none."""
        meta = feature_table.schema["features"].metadata
        if "means" not in meta:
            return None
        read = lambda values: tuple(None if v == "None" else float(v) for v in values)
        return cls(tuple(meta["feature_names"]), Standardizer(read(meta["means"]), read(meta["stddevs"]), meta["n"]))

    def apply(self, raw: DataFrame, output: str = "features") -> DataFrame:
        """Add the feature array of each row of ``raw``, from its columns of measures."""
        values = F.array(*[col(n).cast("double") for n in self.names])
        return self.scaling.transform(raw.withColumn(output, values), output, output)


def standardize(df: DataFrame, input: str = "features", output: str = "features",
                where: Column | None = None, width: int | None = None) -> tuple[DataFrame, Standardizer]:
    """Fit a :class:`Standardizer` (optionally on the rows matching ``where``) and apply it."""
    model = fit_standardizer(df, input, where, width)
    return model.transform(df, input, output), model


def with_keyed_split(df: DataFrame, id_col: str = "obj_id", seed: int = 33, test_from: int = 8000,
                     buckets: int = 10000) -> DataFrame:
    """Add ``bucket`` and ``is_test``: a stable md5 bucket of the id, test when >= ``test_from``.

    The flag is a pure function of the id, so repeated rows of one object always
    land on the same side and no shuffle is needed to decide.
    """
    return (df.withColumn("bucket", keyed_bucket(col(id_col), seed, buckets))
              .withColumn("is_test", F.col("bucket") >= F.lit(test_from)))


def keyed_split(df: DataFrame, id_col: str = "obj_id", seed: int = 33, test_from: int = 8000):
    """(train, test) frames of the keyed split."""
    flagged = with_keyed_split(df, id_col, seed, test_from)
    return (flagged.filter(~F.col("is_test")).drop("bucket", "is_test"),
            flagged.filter(F.col("is_test")).drop("bucket", "is_test"))


def with_random_split(df: DataFrame, test_weight: float = 0.2, seed: int = 33) -> DataFrame:
    """Add ``is_test`` from one seeded uniform draw per row.

    The draw is computed once per row, so each row is in exactly one side; as
    with ``randomSplit`` the assignment depends on the input partitioning.
    """
    return df.withColumn("is_test", F.rand(seed) >= F.lit(1.0 - test_weight))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 33):
    """(train, test) frames with the given weights, from a single draw per row."""
    total = float(sum(weights))
    flagged = with_random_split(df, weights[1] / total, seed)
    return (flagged.filter(~F.col("is_test")).drop("is_test"),
            flagged.filter(F.col("is_test")).drop("is_test"))


def split(df: DataFrame, weights=(0.8, 0.2), seed: int = 33, key: str | None = None):
    """(train, test) frames: by a stable hash of ``key`` when given, else by one seeded draw per row.

    With a key, an id's bucket (md5 of '<seed>:<id>', modulo 10,000) decides its
    side, so every row of an object lands together and the split is the same
    on every run; the test share is ``weights[1] / sum(weights)``.
    """
    total = float(sum(weights))
    if key is None:
        return random_split(df, weights, seed)
    test_from = int(round(10000 * (1.0 - weights[1] / total)))
    return keyed_split(df, key, seed, test_from)
