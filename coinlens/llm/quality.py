"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per text. Policies pick rules afterwards, by
bit masks over the stored failures, so a new policy or an ablation never reads
a text again. All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

#: Rule names by bit, each with the condition that fails a text, over the
#: measurements. Bits never change their meaning; new rules get new bits.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "exclamations": "2 * n_exclamations > n_words",
    "long_words": "word_chars > 15 * n_words",
    "short_words": "word_chars < 2 * n_words",
}

#: Versioned policies: the rules whose failure rejects a text.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: tuple(RULES),
}
BASE_POLICY, LATEST_POLICY = 1, 2

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def measure(text: Column) -> dict[str, Column]:
    """The measurements of a text, by name. A null text has no words."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, _SPACE)) > 0)
    counts = _bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    words = _bind(F.btrim(text, F.lit(_SPACE)), lambda x: F.when(
        x == "", F.array().cast("array<string>")).otherwise(F.split(x, r"[ \t-\r]+")))
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    repeats = _bind(hashes, lambda x: F.struct(
        F.size(x).cast("long").alias("n_words"), _repeated(x).alias("n_repeat_words")))
    return {
        "word_chars": F.length(_without(text, _SPACE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, _SYMBOLS))).cast("long"),
        "n_exclamations": (F.length(text) - F.length(_without(text, "!"))).cast("long"),
        "lines": counts,
        "words": repeats,
    }


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once.

    Windows are compared by hash. Only a text with an equal pair has its
    windows sorted, which puts equal ones side by side with their positions.
    """
    windows = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))))

    def positions(x: Column) -> Column:
        ordered = F.sort_array(F.transform(x, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bind(ordered, lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda row, j: (row.h == F.get(rows, j + 1).h)
                     | ((j > 0) & (row.h == F.get(rows, j - 1).h))),
            lambda row: row.i)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda i, j: F.least(
            F.lit(3), F.coalesce(F.get(at, j + 1) - i, F.lit(3))).cast("long"))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return _bind(windows, lambda x: F.when(
        F.size(F.array_distinct(x)) < F.size(x), _bind(positions(x), covered))
        .otherwise(F.lit(0).cast("long")))


def ledger(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Evaluate every rule on every row.

    Returns the columns ``keep`` (all but the text by default) with
    ``quality``, a struct of the measurements and ``failures``, a long whose
    bit n is set if rule n of ``RULES`` fails. The struct replaces a column of
    that name. A null or empty text has no words and fails ``few_words``;
    repeated rows stay repeated.
    """
    keep = [c for c in docs.columns if c != text_col] if keep is None else keep
    kept = [F.col(f"`{c}`") for c in keep if c != "quality"]
    found = measure(F.col(f"`{text_col}`"))
    rows = docs.select(*kept, F.struct(*(c.alias(n) for n, c in found.items())).alias("quality"))
    # A generator keeps later filters from copying the measurements' expressions.
    rows = rows.select(*kept, F.explode(F.array("quality")).alias("quality"))
    values = {n: f"quality.{part}{n}" for n, part in {
        "n_words": "words.", "word_chars": "", "n_symbols": "", "n_exclamations": "",
        "n_lines": "lines.", "n_dup_lines": "lines.", "n_repeat_words": "words."}.items()}
    measured = F.struct(*(F.col(c).alias(n) for n, c in values.items()))
    failures = sum((F.when(_condition(rule, values), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
                    for bit, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return rows.select(*kept, F.struct(measured.alias("measured"), failures.alias("failures"))
                       .alias("quality"))


def _condition(rule: str, values: dict[str, str]) -> Column:
    return F.expr(" ".join(values.get(part, part) for part in rule.split(" ")))


def policy_mask(version: int) -> int:
    """The bits of the rules in a policy."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def passes(version: int, failures: Column | None = None) -> Column:
    """Whether a row of a ledger passes a policy."""
    failures = F.col("quality.failures") if failures is None else failures
    return failures.bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def ablations(rows: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does, from a ledger: ``rule``, ``fails`` (rows
    that fail it), ``rejects_alone`` (rows that only it rejects) and
    ``kept_without`` (rows that the policy keeps if the rule is left out).

    Rows are first counted by their failure bits, of which there are few
    combinations whatever the input. An empty ledger gives zeros.
    """
    mask = policy_mask(version)
    failed = F.col("quality.failures").bitwiseAND(F.lit(mask).cast("long"))
    counts = rows.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    names = list(RULES)
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long")
                               .alias("bit")) for rule in POLICIES[version]))
    each = rows.sparkSession.range(1).select(F.inline(rules))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    bits, bit = F.col("bits"), F.col("bit")
    totals = counts.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
        total(bits.bitwiseAND(bit) != 0).alias("fails"),
        total(bits == bit).alias("rejects_alone"),
        total(bits.bitwiseAND(F.bitwise_not(bit)) == 0).alias("kept_without"))
    return each.select("rule").join(totals, "rule", "left").na.fill(0)


def quality_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its measurements, whether the two base rules reject
    it and whether the latest policy keeps it, with the failure bits."""
    rows = ledger(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    measured = F.col("quality.measured")
    return rows.select(
        "doc_id", *(measured[c].alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~passes(BASE_POLICY)).alias("base_failed"), passes(LATEST_POLICY).alias("kept"),
        F.col("quality.failures").alias("failures"))
