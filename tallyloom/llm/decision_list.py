"""Quality rules that are learned from labelled documents and applied as Spark conditions.

A decision list is an ordered list of rules; the first that holds decides. Sequential
covering learns one rule at a time: it grows a conjunction of thresholds over text
statistics that picks out poor documents, prunes it on documents held back for that, and
then sets the documents that it covers aside. A rule has to be right about the held-back
documents often enough to be kept, so clean documents stay.

Spark reduces the labelled documents to counts per combination of feature intervals. There
are at most ``(CUTS + 1) ** len(FEATURES)`` combinations for each class and part, however many
documents there are, and the search for rules only reads those counts. The rules then run as
``CASE WHEN`` expressions. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import stored, words_of

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "dup_lines": "n_dup_lines / n_words",
    "repeat_share": "n_repeat_words / n_words",
}
# Close together at both ends, where rare kinds of poor text stand out.
QUANTILES = [0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.5, 0.8, 0.85, 0.9, 0.95, 0.98, 0.99, 0.995, 0.998, 0.999]
CUTS = len(QUANTILES)
BLANK_CHARS = " \t\n\x0b\f\r"


def with_text_statistics(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the columns of ``STATISTICS`` for the text column named, all long; a null text counts as empty.

    ``n_words``: words. ``word_chars``: their code points. ``n_symbols``: characters of
    ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier one.
    ``n_repeat_words``: words that lie in a run of three words found twice or more.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    full_lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike("[^ \\t-\\r]"))
    at = F.sequence(F.lit(0), F.size("_words") - 3)
    runs = F.when(F.size("_words") >= 3, F.transform(
        at, lambda i: F.xxhash64(F.col("_words")[i], F.col("_words")[i + 1], F.col("_words")[i + 2])))
    sorted_runs = F.array_sort(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    again = F.filter("_sorted", lambda x, k: (
        ((k > 0) & (F.get("_sorted", k - 1)["run"] == x["run"])) | F.coalesce(F.get("_sorted", k + 1)["run"] == x["run"], F.lit(False))))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    repeats = F.size("_runs") > F.size(F.array_distinct("_runs"))
    values = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate(body, BLANK_CHARS, "")),
        "n_symbols": F.length(body) - F.length(F.translate(body, SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.col("_sorted").isNull(), 0).otherwise(F.size(covered)),
    }
    parts = (docs.withColumn("_words", words_of(text)).withColumn("_lines", full_lines).withColumn("_runs", runs)
             .withColumn("_sorted", F.when(repeats, sorted_runs)))
    # A filter over the statistics can't move below the generator, where it would compute them anew.
    found = F.explode(F.array(F.struct(*[v.cast("long").alias(k) for k, v in values.items()]))).alias("_found")
    return parts.select(*docs.columns, found).select(*docs.columns, "_found.*")


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` if not ``above``. ``cut`` is the threshold's number."""

    feature: str
    cut: int
    above: bool
    threshold: float

    def column(self) -> Column:
        value = _feature(self.feature)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _feature(name: str) -> Column:
    top, _, bottom = FEATURES[name].partition(" / ")
    return F.coalesce(F.try_divide(F.col(top), F.col(bottom)), F.lit(0.0)) if bottom else F.col(top).cast("double")


def _covers(rule: Rule, cell: tuple[int, ...], places: dict[str, int]) -> bool:
    return all((cell[places[c.feature]] > c.cut) == c.above for c in rule)


def labelled_counts(rows: DataFrame) -> tuple[dict[str, list[float]], list[tuple]]:
    """Thresholds of each feature, and ``(intervals, held_back, poor, documents)`` for each combination that occurs.

    ``rows`` has the statistics, ``id`` and ``good`` (boolean).
    """
    asked = [F.percentile_approx(_feature(f), QUANTILES, 10_000).alias(f) for f in FEATURES]
    found = rows.agg(*asked).first()
    cuts = {f: sorted(set(found[f] or [])) for f in FEATURES}
    interval = [sum((F.when(_feature(f) > F.lit(t), 1).otherwise(0) for t in cuts[f]), F.lit(0)).alias(f) for f in FEATURES]
    held_back = (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).alias("held_back")
    counted = rows.select(*interval, held_back, (~F.col("good")).alias("poor")).groupBy(*FEATURES, "held_back", "poor").count()
    return cuts, [(tuple(r[:len(FEATURES)]), r["held_back"], r["poor"], r["count"]) for r in counted.collect()]


def learn_rules(rows: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.9) -> list[Rule]:
    """Rules that mark poor documents, in order. Without poor documents there are none."""
    cuts, cells = labelled_counts(rows)
    places = {f: i for i, f in enumerate(FEATURES)}
    # An interval's number is the count of thresholds below the value, so "above threshold i" is "number > i".
    candidates = [Condition(f, i, above, t) for f in FEATURES for i, t in enumerate(cuts[f]) for above in (True, False)]

    def tally(rule: Rule, held_back: bool, among: list[tuple]) -> tuple[int, int]:
        own = [(poor, n) for cell, held, poor, n in among if held == held_back and _covers(rule, cell, places)]
        return sum(n for poor, n in own if poor), sum(n for poor, n in own if not poor)

    def worth(rule: Rule, among: list[tuple]) -> float:
        poor, good = tally(rule, True, among)
        return (poor - good) / (poor + good) if poor + good else -1.0

    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule: Rule = ()
        poor, good = tally(rule, False, cells)
        while poor and good and len(rule) < max_conditions:
            def gain(c: Condition, rule: Rule = rule, poor: int = poor, good: int = good) -> float:
                p, g = tally((*rule, c), False, cells)
                return p * (log2(p / (p + g)) - log2(poor / (poor + good))) if p else 0.0

            best = max(candidates, key=gain)
            if gain(best) <= 0:
                break
            rule = (*rule, best)
            poor, good = tally(rule, False, cells)
        while len(rule) > 1 and worth(rule[:-1], cells) >= worth(rule, cells):
            rule = rule[:-1]
        caught, lost = tally(rule, True, cells)
        if not rule or not caught or caught < min_precision * (caught + lost):
            break
        rules.append(rule)
        cells = [x for x in cells if not _covers(rule, x[0], places)]
    return rules


def keep(rules: list[Rule]) -> Column:
    """Condition over the statistics: false for documents that a rule marks as poor."""
    verdict = None
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def base_failed() -> Column:
    """Condition over the statistics: fewer than 50 words, or over half of them in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, list[Rule]]:
    """Statistics and verdict of every document, and the rules learned from ``labels``.

    ``labels`` has the id column and ``good`` (boolean). Documents without a label, or with a
    null one, are judged but not learned from; of several labels, one good one decides.
    """
    body = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(with_text_statistics(body, "text").drop("text"), "text-statistics")
    known = stored(labels.where(F.col(id_col).isNotNull() & F.col("good").isNotNull()).groupBy(F.col(id_col).alias("id"))
                   .agg(F.bool_or("good").alias("good")), "labels")
    rules = learn_rules(stored(rows.join(known, "id"), "labelled-statistics"))
    verdict = rows.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & keep(rules))
    return verdict.withColumnRenamed("id", id_col), rules


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that :func:`judge` rejects. The conditions run where the texts are read, without a shuffle."""
    _, rules = judge(docs, labels, id_col, text_col)
    whole = docs.select(F.struct(*[docs[f"`{c}`"].alias(c) for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"))
    return with_text_statistics(whole, "text").where(~base_failed() & keep(rules)).select("doc.*")
