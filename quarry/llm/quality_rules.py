"""Quality rules whose cutoffs keep false rejection limited, chosen on labelled documents.

Each rule rejects a text when a ratio (such as symbols per word) is above a cutoff. For every
language the cutoffs of all rules are lowered together along one chain, a step of one rule at a
time, so that the rejected texts only grow. Labelled documents tell how many good ones all rules
together reject at each place of the chain. A place is allowed only if the exact binomial test
rules out a false-rejection rate above the limit. Since rejections only grow, trying many places
costs nothing, and only the languages share the error probability. Among the allowed places, the
one with the largest surplus of bad over good documents is taken, and none if there is no surplus.

The test holds only if the chain does not know the good documents that it is tested on. Each step
is therefore chosen by the language's bad documents and by those of other languages or without a
label: it takes the most bad ones for all that it rejects.

Texts are measured and judged by DataFrame code. The chains are worked out from a table of counts,
whose size depends on the number of languages and steps and not on the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored

LIMIT = 0.05
ERROR = 0.05
WINDOW = 5
STEPS = [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0]
#: Ratio of each rule; mean word length is divided by 10 to share the steps.
RULES = {
    "symbols": "n_symbols / n_words",
    "marks": "n_marks / n_words",
    "dup_lines": "n_dup_lines / n_lines",
    "word_length": "word_chars / n_words / 10",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks"]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of five that occur twice or more, from the hash of every word."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    )
    return F.when(F.size(hashes) >= WINDOW, windows).otherwise(F.array().cast("array<bigint>"))


def measured(docs: DataFrame) -> DataFrame:
    """`docs` with the columns of MEASURES (long) and base_failed; those of `docs` with such names are replaced.

    Words are runs without ASCII white space. A NULL or empty text has none and fails.
    n_dup_lines counts lines with a word that equal an earlier line, n_repeat_words the words in
    five-word windows that the text holds more than once. base_failed: fewer than 10 words, or
    over a fifth of them in such windows.
    """
    new = [*MEASURES, "base_failed"]
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name not in new]).alias("row")
    text = F.coalesce(F.col("text"), F.lit(""))
    worded = docs.select(
        row,
        text.alias("text"),
        F.filter(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), lambda word: word != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = worded.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("[!?]")).cast("long").alias("n_marks"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    windowed = hashed.withColumn("windows", _repeated_words(F.col("hashes"))).drop("hashes")
    # Sorted by hash, equal windows are neighbours; texts without any need no sorting.
    placed = F.array_sort(F.transform("windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    found = windowed.withColumn("placed", F.when(repeats, placed)).drop("windows")
    twice = F.filter(
        "placed",
        lambda w, j: F.coalesce(w["x"] == F.get("placed", j - 1)["x"], F.lit(False))
        | F.coalesce(w["x"] == F.get("placed", j + 1)["x"], F.lit(False)),
    )
    found = found.withColumn("starts", F.array_sort(F.transform(twice, lambda w: w["i"]))).drop("placed")
    covered = F.transform(
        "starts", lambda start, j: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - start, F.lit(WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    found = found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("row.*", *MEASURES, failed.alias("base_failed"))


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series from 20 on (error under 1e-14)."""
    x = F.greatest(n, F.lit(20)).cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n < 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(x: Column, n: Column, rate: float) -> Column:
    """Probability of at most x hits among n when each has probability `rate`; 1 for x at or above the mean."""
    first = F.exp(
        _log_factorial(n) - _log_factorial(x) - _log_factorial(n - x) + x * math.log(rate) + (n - x) * math.log1p(-rate)
    )
    start = F.struct(first.alias("term"), F.lit(0.0).alias("sum"))

    def add(acc: Column, k: Column) -> Column:
        onward = acc["term"] * k * (1 - rate) / ((n - k + 1) * rate)
        return F.struct(onward.alias("term"), (acc["sum"] + acc["term"]).alias("sum"))

    summed = F.aggregate(F.sequence(x, F.lit(0).cast("long"), F.lit(-1).cast("long")), start, add, lambda acc: acc["sum"])
    return F.when(x < n * rate, summed).otherwise(1.0)


def chain(above: np.ndarray, bad: np.ndarray, guide: np.ndarray) -> Iterator[np.ndarray]:
    """Places of a chain of ever lower cutoffs, each as the number of the step of every rule (len(STEPS): no cutoff).

    Row i of `above` has the number of steps below each ratio; `bad` and `guide` count the bad
    documents and all that may guide the choice with these ratios.
    """
    at = np.full(above.shape[1], len(STEPS))
    left = np.ones(len(above), bool)
    while True:
        best = None
        for rule in range(len(at)):
            for step in range(at[rule]):
                taken = left & (above[:, rule] > step)
                gain, cost = int(bad[taken].sum()), int(guide[taken].sum())
                if gain and (best is None or (gain / cost, -cost, step) > best[0]):
                    best = (gain / cost, -cost, step), rule, taken
        if best is None:
            return
        (_, _, step), rule, taken = best
        at[rule] = step
        left &= ~taken
        yield at.copy()


def cutoffs(labelled: DataFrame, limit: float = LIMIT, error: float = ERROR) -> DataFrame:
    """One row per language with at least one cutoff: lang and a map from rule to cutoff.

    `labelled` has lang, quality (1 good, 0 bad, else unknown) and the columns of `measured`. With
    probability 1 - `error`, no language has more than `limit` of its good documents rejected.
    """
    spark = labelled.sparkSession
    steps = F.array(*[F.lit(step) for step in STEPS])
    ratios = labelled.where("NOT base_failed").select("lang", "quality", *[F.expr(ratio).alias(name) for name, ratio in RULES.items()])
    above = [F.size(F.filter(steps, lambda step: step < F.col(name))).alias(name) for name in RULES]
    counts = ratios.select("lang", "quality", *above).groupBy("lang", *RULES)
    # at most (len(STEPS) + 1) ** len(RULES) rows per language
    rows = counts.agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"), F.count(F.lit(1)).alias("n")
    ).collect()
    cells = np.array([[row[name] for name in RULES] for row in rows], np.int64).reshape(len(rows), len(RULES))
    good, bad, every = (np.array([row[name] for row in rows], np.int64) for name in ("good", "bad", "n"))
    cells, cell = np.unique(cells, axis=0, return_inverse=True)
    cell = cell.reshape(-1)
    total = np.bincount(cell, every, len(cells))

    places = []
    languages = {row["lang"] for i, row in enumerate(rows) if good[i] + bad[i]}
    for lang in languages:
        own = np.array([row["lang"] == lang for row in rows])
        own_good, own_bad = (np.bincount(cell[own], n[own], len(cells)) for n in (good, bad))
        for place in chain(cells, own_bad, total - own_good):
            hit = (cells > place).any(axis=1)
            chosen = {name: STEPS[step] for name, step in zip(RULES, place) if step < len(STEPS)}
            places.append((lang, int(own_good.sum()), int(own_good[hit].sum()), int(own_bad[hit].sum()), chosen))
    tests = spark.createDataFrame(places, "lang string, n_good long, good long, bad long, cutoffs map<string, double>")
    chance = binomial_tail(F.col("good"), F.col("n_good"), limit)
    allowed = tests.where((chance <= error / max(1, len(languages))) & (F.col("bad") > F.col("good")))
    surplus = F.struct(F.col("bad") - F.col("good"), -F.col("good"))
    return allowed.groupBy("lang").agg(F.max_by("cutoffs", surplus).alias("cutoffs"))


def judged(measures: DataFrame, chosen: DataFrame) -> DataFrame:
    """`measures` with failed_rules (names) and kept; a language without cutoffs fails by the base rules alone."""
    chosen = chosen.select(F.col("lang").alias("_lang"), F.col("cutoffs").alias("_cutoffs"))
    joined = measures.join(chosen, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    failed = F.array_compact(
        F.array(*[F.when(F.expr(ratio) > F.try_element_at("_cutoffs", F.lit(name)), name) for name, ratio in RULES.items()])
    )
    failed = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(failed)
    return (
        joined.withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_lang", "_cutoffs")
    )


def fit_cutoffs(measures: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Cutoffs from `measures` (doc_id, lang and the columns of `measured`) and `labels` (doc_id, quality), stored.

    Documents without a label help to choose the order in which cutoffs are lowered.
    """
    labels = labels.select("doc_id", "quality").where("quality IS NOT NULL").distinct()
    return stored(cutoffs(measures.join(labels, "doc_id", "left"), **settings), "cutoffs")


def quality_verdicts(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """One row per row of `docs`: doc_id, the measures, base_failed, failed_rules and kept."""
    measures = stored(measured(docs.select("doc_id", "lang", "text")).drop("text"), "measures")
    return judged(measures, fit_cutoffs(measures, labels, **settings)).drop("lang")


def passing(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The rows of `docs`, with its columns, that the rules keep.

    The verdict depends on text and language alone, so rows are matched with it by a hash of both.
    """
    key = F.xxhash64("text", "lang").alias("row_key")
    measures = stored(measured(docs.select("doc_id", "lang", "text", key)).drop("text"), "measures")
    verdicts = judged(measures, fit_cutoffs(measures, labels, **settings))
    kept = stored(verdicts.where("kept").select("row_key").distinct(), "kept-keys")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), key)
    return rows.join(kept, "row_key", "left_semi").select("row.*")
