"""Finds and redacts personal data in texts.

E-mail addresses, IP addresses, payment cards and international phone numbers have formats
that can be checked, so whatever passes is redacted, and so do international bank account
numbers.  For everything else - access keys, national phone numbers, passwords - generous
patterns propose spans, and gradient-boosted trees judge each by its format and the words
before it, in four languages.  Per kind, the threshold is the lowest score that keeps the
wanted precision on sentences the trees have not seen.

The trees are learned from generated sentences, so no real personal data is needed, and are
then written as column expressions: texts are judged where they are read, without a shuffle.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge.llm.matching import all_spans, apart, between, given, in_blocks, walk
from skyforge.llm.pii_sentences import NAMED_SENTENCES, SENTENCES, SYMBOLS
from skyforge.llm.staging import table

SPAN = "struct<kind: string, start: bigint, end: bigint>"
_digits = lambda found: F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether 16 to 19 digits carry a valid check digit."""
    def total(backwards: Column) -> Column:
        digit = lambda i: F.substr(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0),
                           lambda s, i: s + digit(i) - F.when(digit(i) > 9, 9).otherwise(0))

    n = F.length(_digits(found))
    return F.when(n.between(16, 19), given(F.reverse(_digits(found)), total) % 10 == 0).otherwise(False)


#: Kind, a string every match contains (or nothing), expression, check.  Repetitions never give characters back, and a
#: match starts where its first run of characters starts; both keep the search linear and change no result.
CHECKED = (
    ("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
     lambda found: F.lit(True)),
    ("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
     lambda found: found.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")),
    ("card", "", r"[0-9](?:[ -]?[0-9])++", _luhn),
    ("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", lambda found: F.length(_digits(found)).between(8, 15)),
)
#: Kinds that the trees decide on, and patterns that propose them.
PROPOSED = (
    ("secret", r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+"),
    ("number", r"(?<![0-9.,-])[(0-9](?:[ ().-]{0,2}[0-9]){6,}+"),
)
#: International bank account numbers: country, two check digits, then groups of four of which all but the bank's have digits.
IBAN = (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}"
        r"(?: ?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Words before a span that speak for (or, last, against) personal data, in English, German, French and Spanish.
CONTEXT = (
    r"token|secret|password|passwd|api.?key|access.?key|credential|bearer|passwort|kennwort|mot de passe|contraseña|clave",
    r"phone|\btel\b|call|mobile|fax|whatsapp|telefon|handy|mobil|\bruf|téléphone|appel|portable|teléfono|móvil|llám",
    r"account|iban|passport|ssn|social security|tax id|card|konto|reisepass|ausweis|steuernummer|compte|passeport|"
    r"numéro fiscal|cuenta|pasaporte|\bdni\b|\bnif\b",
    r"commit|sha|md5|version|isbn|order|total|page|build|date|bestell|summe|seite|datum|commande|somme|pedido|suma|página|fecha")
CONTEXT_CHARS = 24
#: How a span may look besides its characters: a national phone number, a date, a number in groups of thousands, a
#: decimal fraction, or an access key that begins as its issuer's keys do.
LOOKS = (r"^\(?0[1-9]",
         r"^(?:[0-3]?[0-9]([./-])[01]?[0-9]\1(?:19|20)?[0-9]{2}|(?:19|20)[0-9]{2}([./-]?)[01][0-9]\2[0-3][0-9])$",
         r"^[1-9][0-9]{0,2}(?:[. ][0-9]{3})+$", r"^[0-9]+\.[0-9]+$",
         r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-|eyJ)")
#: Any value of six or more characters directly after a word that names it: passwords and document numbers have no format.
_named = lambda words: (rf"""(?iu)(?<=[\s:="'])(?=[^\s"'<>]{{6}})(?<=(?:{words})(?:\s(?:number|no\.|nummer|nr\.))?"""
                        r"""(?:["']?\s?[:=]\s?["']?|\s(?:(?:is|ist|lautet|est|es)\s)?))"""
                        r"""(?![:="'])[^\s"'<>]{5,}[^\s"'<>.,;:?)\]}]""")
NAMED = (("credential", _named(CONTEXT[0])), ("document", _named(f"(?<![a-z])(?:{CONTEXT[2]}|kontonummer)")))


def _valid_iban(found: Column) -> Column:
    """Whether the check digits are right: the number, its first four characters last, leaves 1 when divided by 97."""
    def rest(text: Column) -> Column:
        code = lambda i: F.ascii(F.substr(text, i, F.lit(1)))
        return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), lambda r, i: F.when(
            code(i) < 65, r * 10 + code(i) - 48).otherwise(r * 100 + code(i) - 55) % 97)

    plain = F.replace(found, F.lit(" "), F.lit(""))
    return given(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), rest) == 1


def _features(before: Column, found: Column) -> Column:
    """Format of a span and words in the text before it, as numbers."""
    size = F.length(found)
    of = lambda pattern: size - F.length(F.regexp_replace(found, pattern, ""))
    flags = [before.rlike(f"(?iu){words}").cast("int") for words in CONTEXT] + [found.rlike(look).cast("int") for look in LOOKS]
    return F.array(*[x.cast("double") for x in (
        size, of("[0-9]"), of("[a-z]"), of("[A-Z]"), of("[^0-9A-Za-z]"), found.rlike("^[0-9a-f]+$").cast("int"),
        before.rlike("[=:]\\s?[\"']?$").cast("int"), *flags)])


def examples(spark: SparkSession, copies: int = 5, named: bool = False) -> DataFrame:
    """Generated sentences' spans: ``kind, before, found, label``, ``copies`` of each pattern with random characters.

    ``named`` asks for values after a word that names them, otherwise for spans with a format.
    """
    groups = F.array(*[F.struct(F.lit(kind).alias("kind"), F.array(*map(F.lit, before)).alias("before"),
                                F.array(*map(F.lit, shapes)).alias("shape"), F.lit(float(label)).alias("label"))
                       for kind, before, shapes, label in (NAMED_SENTENCES if named else SENTENCES)])
    one = spark.range(1).select(F.explode(groups).alias("x")).select("x.kind", F.explode("x.before").alias("before"), "x.shape", "x.label")
    all_shapes = one.select("kind", "before", F.explode("shape").alias("shape"), "label")
    rows = all_shapes.select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))

    def character(symbol: Column, i: Column) -> Column:
        choices = reduce(lambda rest, x: F.when(symbol == x[0], x[1]).otherwise(rest), SYMBOLS.items(), symbol)
        at = F.pmod(F.xxhash64("before", "shape", "copy", i), F.length(choices))
        return F.substr(choices, (at + 1).cast("int"), F.lit(1))

    found = F.array_join(F.transform(F.split("shape", ""), character), "")
    return rows.select("kind", "before", found.alias("found"), "label")


def _branches(lines: list[str]) -> tuple | float:
    """A tree as (feature, limit, at most, above) from the description that Spark prints."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return float(line.removeprefix("Predict:"))
    feature, limit = re.match(r"If \(feature (\d+) <= (.+)\)", line).groups()
    low = _branches(lines)
    lines.pop(0)  # the Else line
    return int(feature), float(limit), low, _branches(lines)


def _as_column(tree: tuple | float, features: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, limit, low, high = tree
    return F.when(features[feature] <= limit, _as_column(low, features)).otherwise(_as_column(high, features))


_fitted: dict[str, tuple[list, dict[str, float]]] = {}


def fitted_trees(spark: SparkSession, copies: int = 5, precision: float = 0.98,
                 named: bool = False) -> tuple[list, dict[str, float]]:
    """Weighted trees and each kind's threshold, learned once per application from generated examples.

    The thresholds are set on sentences whose beginnings the trees have not seen.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    name = f"{spark.sparkContext.applicationId}/{copies}/{precision}/{named}"
    if name not in _fitted:
        data = examples(spark, copies, named).select("before", "kind", "label", _features(F.col("before"), F.col("found")).alias("x"))
        data = data.withColumn("features", array_to_vector("x")).coalesce(1).cache()
        held = F.pmod(F.xxhash64("before"), F.lit(3)) == 0
        model = GBTClassifier(maxIter=16, maxDepth=4, seed=7).fit(data.filter(~held))
        trees = [(weight, _branches(tree.toDebugString.split("\n")[1:]))
                 for weight, tree in zip(model.treeWeights, model.trees)]
        scored = data.filter(held).select("kind", "label", F.round(_margin(trees, F.col("x")), 6).alias("score"))
        counts = scored.groupBy("kind", "score").agg(F.sum("label").alias("hits"), F.count("label").alias("n")).collect()
        limits = {}
        for kind in {r["kind"] for r in counts}:
            hits = n = 0
            for r in sorted((r for r in counts if r["kind"] == kind), key=lambda r: -r["score"]):
                hits, n = hits + r["hits"], n + r["n"]
                if hits >= precision * n:
                    limits[kind] = r["score"] - 1e-6
        data.unpersist()
        _fitted[name] = trees, limits
    return _fitted[name]


def _margin(trees: list, features: Column) -> Column:
    return reduce(Column.__add__, [F.lit(weight) * _as_column(tree, features) for weight, tree in trees])


def personal_data(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``carry``, or all), ``checked`` and ``judged`` spans for each row of ``docs``.

    Spans have ``kind, start, end`` in characters, the end exclusive.  ``checked`` holds all that
    passes a format check, by kind in the order of ``CHECKED``, then by place; different kinds may overlap.
    ``judged`` touches no checked span.  It holds bank account numbers with right check digits, then what the trees
    accept; values that only the word before them names come last and touch no other span.  NULL texts have none.
    Repeated rows stay, and columns of ``docs`` may have any names.
    """
    by_format, by_name = fitted_trees(docs.sparkSession), fitted_trees(docs.sparkSession, named=True)
    row = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.struct("*")
    nothing = F.expr(f"cast(array() as array<{SPAN}>)")
    span = lambda kind, s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    value = F.col("text")

    def checked(kind: str, hint: str, pattern: str, valid) -> Column:
        spans = F.transform(F.filter(all_spans(value, F.lit(pattern)), lambda s: valid(s["found"])), lambda s: span(kind, s))
        return F.when(F.contains(value, F.lit(hint)), spans).otherwise(nothing)

    def judged(kind: str, pattern: str, fitted: tuple[list, dict[str, float]]) -> Column:
        trees, limits = fitted

        def accepted(s: Column) -> Column:
            first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
            before = between(F.col("blocks"), first, s["start"])
            return given(_features(before, s["found"]), lambda x: _margin(trees, x) >= limits.get(kind, float("inf")))

        return F.transform(F.filter(all_spans(value, F.lit(pattern)), accepted), lambda s: span(kind, s))

    ibans = F.transform(F.filter(all_spans(value, F.lit(IBAN)), lambda s: _valid_iban(s["found"])), lambda s: span("iban", s))
    hinted = value.rlike("[0-9]") | F.contains(value, F.lit("@"))  # without either there is nothing to find
    introduced = value.rlike(f"(?iu){CONTEXT[0]}|{CONTEXT[2]}")
    texts = docs.select(row.alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "row", "text", F.when(hinted | introduced, in_blocks(value)).alias("blocks"))
    found = texts.select("row", "text", F.when(hinted, F.concat(*[checked(*c) for c in CHECKED])).otherwise(
        nothing).alias("checked"), F.when(hinted, F.concat(*[judged(*c, by_format) for c in PROPOSED])).otherwise(
        nothing).alias("proposed"), F.when(value.rlike(IBAN), ibans).otherwise(nothing).alias("ibans"), F.when(introduced, F.concat(*[judged(*c, by_name) for c in NAMED])).otherwise(
        nothing).alias("named"))
    clear = lambda spans, others: apart(F.col(spans), F.col(others), SPAN)
    safe = found.select("row", "checked", "named", "proposed", clear("ibans", "checked").alias("ibans")).withColumn(
        "sure", F.concat("checked", "ibans"))
    kept = safe.select("row", "checked", clear("named", "sure").alias("named"), F.concat(
        "ibans", clear("proposed", "sure")).alias("judged"))
    return kept.select("row", "checked", F.concat("judged", clear("named", "judged")).alias("judged"))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets, such as ``[EMAIL]``; other columns stay."""
    found = personal_data(docs, text).select("row", F.sort_array(F.transform(
        F.concat("checked", "judged"), lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("below"),
                                                          s["kind"].alias("kind")))).alias("spans"))
    value = F.col("row").getField(text)

    def add(blocks: Column, at: Column, s: Column) -> Column:
        gap = between(blocks, at, s["start"])
        beyond = -s["below"] > at
        return F.struct(F.when(beyond, -s["below"]).otherwise(at).alias("at"),
                        F.when(beyond, F.concat(gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("item"))

    rest = lambda walked: F.concat(F.array_join(walked["items"], ""), F.substr(value, (walked["at"] + 1).cast("int")))
    clean = F.when(F.size("spans") > 0, given(
        given(in_blocks(value), lambda blocks: walk(F.col("spans"), F.lit(0).cast("bigint"), lambda at, s: add(blocks, at, s), "bigint", "string")),
        rest)).otherwise(value)
    return found.select(F.col("row").withField(text, clean).alias("row")).select("row.*")


def document_personal_data(spark, base_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts of each checked kind and the places of everything found."""
    found = personal_data(table(spark, base_dir, "documents"), carry=["doc_id"])
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("row.doc_id", *[count(c[0]) for c in CHECKED], F.sha2(listed("checked"), 256).alias("base_sha256"),
                        listed(F.concat("checked", "judged")).alias("spans"))
