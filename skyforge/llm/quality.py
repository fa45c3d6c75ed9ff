"""Quality rules whose limits adapt to each language and source.

Every text is measured (symbols, repeated lines, repeated phrases, word length).  Each
measure is summarised by a quantile sketch per language and source; sketches merge, so
the limits of a group lean on those of its language, and these on those of the whole
corpus, the more the fewer documents it has.  A document fails if it lies far outside the usual spread of its group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyforge.llm.matching import given
from skyforge.llm.staging import staged, table


@dataclass(frozen=True)
class Rule:
    """A measure may leave its group's median by ``spreads`` quartile distances, and by ``slack`` in any case."""

    measure: str
    slack: float
    spreads: float = 6.0
    both_sides: bool = False


RULES = (
    Rule("symbol_share", 0.05),
    Rule("repeated_line_share", 0.4),
    Rule("repeated_word_share", 0.4),
    Rule("mean_word_length", 2.5, both_sides=True),
)
#: Documents of a group that weigh as much as all others of its language.
PRIOR_ROWS = 25
#: White space besides the space itself.
BLANKS = "\t\n\x0b\x0c\r"


def measured(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``carry``, or all) and the counts behind the measures, for each row of ``docs``.

    ``n_words``; ``word_chars`` in them; ``n_symbols`` of ``#*$%&|<>``; ``n_lines`` with a word and
    ``n_dup_lines`` equal to an earlier one; ``n_repeat_words``: words in phrases of three that occur
    more than once in the text.  NULL texts have no words.  Phrases are compared by 64-bit hashes.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.struct("*")
    value = F.coalesce(F.col(text), F.lit(""))
    spaced = reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), BLANKS, F.col("text"))
    base = docs.select(row.alias("row"), value.alias("text")).select(
        "row", F.length("text").alias("n_chars"), F.split(spaced, " ").alias("pieces"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"))
    base = base.select("*", F.array_remove("pieces", "").alias("words"))
    return base.select(
        "row", F.size("words").cast("bigint").alias("n_words"),
        (F.col("n_chars") - F.size("pieces") + 1).cast("bigint").alias("word_chars"), "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _phrases(F.col("words")).alias("phrases")).select("*", _repeated_words("phrases").alias("n_repeat_words")).drop(
        "phrases")


def _phrases(words: Column) -> Column:
    """A hash of each three successive words."""
    def joined(hashes: Column) -> Column:
        n = F.size(hashes)
        at = F.when(n > 2, F.sequence(F.lit(0), n - 3)).otherwise(F.expr("cast(array() as array<int>)"))
        return F.transform(at, lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)))

    return given(F.transform(words, lambda word: F.xxhash64(word)), joined)


def _repeated_words(phrases: str) -> Column:
    """Words covered by phrases that occur more than once; equal phrases meet by sorting."""
    placed = F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def covered(ordered: Column) -> Column:
        equal = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.expr("cast(array() as array<int>)")))
        starts = F.array_distinct(F.flatten(equal))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))))

    return F.when(F.size(phrases) == F.size(F.array_distinct(phrases)), F.lit(0)).otherwise(
        given(placed, covered)).cast("bigint")


def _with_measures(counts: DataFrame) -> DataFrame:
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole)).cast("double")
    return counts.select("*", share("n_symbols", "word_chars").alias("symbol_share"),
                         share("n_dup_lines", "n_lines").alias("repeated_line_share"),
                         share("n_repeat_words", "n_words").alias("repeated_word_share"),
                         share("word_chars", "n_words").alias("mean_word_length"))


def adaptive_limits(measures: DataFrame, by: tuple[str, str], rules: tuple[Rule, ...] = RULES,
                    prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """``lowest_<measure>`` and ``highest_<measure>`` for each pair of ``by`` values (language, source).

    Limits from the pair's own n documents weigh n / (n + ``prior_rows``), those of its language the rest; the
    language's own are blended with those of all documents alike.
    Documents without words do not count.  NULL languages and sources form groups like any other.
    """
    names = [r.measure for r in rules]
    outer, inner = by
    groups = measures.groupBy(outer, inner).agg(
        F.count("mean_word_length").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names])
    merged = lambda df: df.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names])
    level = lambda df, name: df.select(*[c for c in df.columns if c in by], F.struct("n", *names).alias(name))
    wide = (level(groups, "narrow").withColumnRenamed(outer, "o").withColumnRenamed(inner, "i")
            .join(level(merged(groups.groupBy(outer)), "wider"), F.col("o").eqNullSafe(F.col(outer))).drop(outer)
            .join(level(merged(groups), "all"), F.lit(True)))
    def limits(level: str, rule: Rule) -> tuple[Column, Column]:
        q = [F.kll_sketch_get_quantile_double(F.col(level)[rule.measure], F.lit(x)) for x in (0.25, 0.5, 0.75)]
        reach = F.greatest(F.lit(rule.slack), F.lit(rule.spreads) * (q[2] - q[0]))
        return q[1] - reach if rule.both_sides else F.lit(float("-inf")), q[1] + reach

    def blended(rule: Rule) -> list[Column]:
        ends = limits("all", rule)
        for level in ("wider", "narrow"):
            n = F.col(level)["n"]
            own = n / (n + F.lit(prior_rows))
            ends = [F.when(n > 0, own * mine + (1 - own) * others).otherwise(others)
                    for mine, others in zip(limits(level, rule), ends)]
        return [ends[0].alias(f"lowest_{rule.measure}"), ends[1].alias(f"highest_{rule.measure}")]

    return wide.filter(F.col("all")["n"] > 0).select("o", "i", *[c for rule in rules for c in blended(rule)])


def judged(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
           carry: list[str] | None = None, rules: tuple[Rule, ...] = RULES, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """The counts of :func:`measured` with ``base_failed`` and ``kept`` for each row of ``docs``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated phrases.
    Other documents are kept unless a measure lies outside the limits of their group.
    """
    grouped = docs.select("*", F.struct(F.col(language).alias("o"), F.col(source).alias("i")).alias("__group"))
    columns = [*(carry or docs.columns), "__group"]
    counts = measured(grouped, text, columns)
    measures = staged(_with_measures(counts), "text_measures")
    keyed = measures.select("*", F.col("row.__group.o").alias("language"), F.col("row.__group.i").alias("source"))
    # as a written table its size is known: Spark broadcasts it if it is small, and else splits crowded groups
    limits = staged(adaptive_limits(keyed, ("language", "source"), rules, prior_rows), "quality_limits")
    inside = F.lit(True)
    for rule in rules:
        inside = inside & F.coalesce(F.col(rule.measure).between(
            F.col(f"lowest_{rule.measure}"), F.col(f"highest_{rule.measure}")), F.lit(True))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    met = keyed.join(limits, F.col("language").eqNullSafe(F.col("o")) & F.col("source").eqNullSafe(F.col("i")), "left")
    return met.select(F.col("row").dropFields("__group").alias("row"), *counts.columns[1:],
                      failed.alias("base_failed"), (~failed & inside).alias("kept"))


def good_documents(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with all their columns."""
    return judged(docs, text, language, source).filter("kept").select("row.*")


def document_quality(spark, base_dir: str) -> DataFrame:
    """Quality counts and the verdict for all ``documents``, with limits by language and source."""
    return judged(table(spark, base_dir, "documents"), carry=["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
