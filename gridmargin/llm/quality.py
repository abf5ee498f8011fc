"""Quality rules, applied as a short-circuit cascade of built-in expressions.

A text is rejected if any rule rejects it, so rule order affects the cost but not the result. Each
rule's runtime and rejection count are measured on a sample. The rules then run in descending order
of rejections per second within one CASE expression, which stops at the first rejection.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.llm import text_measures as measures
from gridmargin.llm.corpus import select_texts, sanitize_text
from gridmargin.llm.grouping import store
from gridmargin.operators.frames import with_columns_evaluated_once

SAMPLE_DOCUMENTS = 2_000

# Shorter timings are noise, and a zero-cost rule would cause division by zero in the ranking.
_MIN_SECONDS = 0.005

Measure = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """Rejects a text if `rejects(count, n_words)` is true, where `measure` computes the count."""

    name: str
    measure: Measure
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on a sample and its rejection rate among texts that pass earlier rules."""

    rule: Rule
    seconds: float
    selectivity: float


BASE_RULES = (
    Rule("too_short", measures.n_words, lambda n, _: n < 10),
    Rule(
        "repeated_passages",
        measures.n_repeat_words,
        lambda n, words: 100 * n > 20 * words,
    ),
)

# None of these rules uses a word list, so they work for any language with space-delimited words.
RULES = (
    *BASE_RULES,
    Rule(
        "word_length",
        measures.word_chars,
        lambda n, words: ~n.between(2 * words, 20 * words),
    ),
    Rule("symbols", measures.n_symbols, lambda n, words: 4 * n > words),
    Rule("few_letters", measures.n_lettered_words, lambda n, words: 2 * n < words),
    Rule("capitals", measures.n_capitalised_runs, lambda n, words: 2 * n > words),
    Rule("outbursts", measures.n_outbursts, lambda n, words: 4 * n > words),
    Rule("garbled", measures.n_garbled_chars, lambda n, words: 10 * n > words),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, the measures in `report`, `kept` and `rejected_by` for each row.

    Reported measures are computed for every text, in columns named after their functions. Other
    measures are only computed for texts that reach their rule. `rejected_by` is the first rule that
    rejected the text, so unlike `kept` it can vary with the timings. Null and empty texts have no
    words and are rejected as too short. Rows are evaluated independently, so null and duplicate ids
    are preserved.
    """
    texts = select_texts(docs)
    ordered_rules = [
        step.rule for step in plan_cascade(texts, rules, report, sample_documents)
    ]
    evaluated = _with_rejected_by(_with_measures(texts, report), ordered_rules).drop(
        "text"
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, unchanged and without a shuffle."""
    ordered_rules = [
        step.rule for step in plan_cascade(docs, rules, (), sample_documents)
    ]
    df = docs.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
    evaluated = _with_rejected_by(_with_measures(df, ()), ordered_rules)
    return evaluated.filter(F.col("rejected_by").isNull()).select("row.*")


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> list[RuleEstimate]:
    """Profile the rules on about `sample_documents` texts and return them in evaluation order."""
    fraction = min(1.0, sample_documents / max(1, docs.count()))
    sample = store(_with_measures(select_texts(docs).sample(fraction, seed=0), report))

    def time_expr(expr: Column) -> float:
        start_time = time.perf_counter()
        sample.select(F.octet_length("text"), expr).write.format("noop").mode(
            "append"
        ).save()
        return time.perf_counter() - start_time

    conditions = [_rejection_condition(sample, rule) for rule in rules]
    patterns = sample.groupBy(F.array(*conditions)).count().collect()
    overhead = min(time_expr(F.lit(False)) for _ in range(2))
    costs = [
        max(time_expr(condition) - overhead, _MIN_SECONDS) for condition in conditions
    ]
    return order_rules(rules, costs, patterns)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    patterns: Sequence[tuple[Sequence[bool], int]],
) -> list[RuleEstimate]:
    """Greedily order the rules by rejections per unit cost among the remaining texts.

    `patterns` holds each combination of rejection flags with its text count. Counting only the
    remaining texts lowers a rule's priority when an earlier rule rejects the same texts.
    """
    pending, ordered = list(range(len(rules))), []
    while pending:
        n_rejected = {
            i: sum(n for rejects, n in patterns if rejects[i]) for i in pending
        }
        best = max(pending, key=lambda i: (n_rejected[i] / costs[i], -costs[i]))
        n_remaining = max(1, sum(n for _, n in patterns))
        ordered.append(
            RuleEstimate(rules[best], costs[best], n_rejected[best] / n_remaining)
        )
        patterns = [(rejects, n) for rejects, n in patterns if not rejects[best]]
        pending.remove(best)
    return ordered


def fails_any_rule(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Return a condition that is true if any of `rules` rejects the row.

    `df` must be an `evaluate_quality` result that reports the measures of those rules.
    """
    return reduce(
        lambda acc, rule: acc | _rejection_condition(df, rule), rules, F.lit(False)
    )


def _with_measures(texts: DataFrame, report: Sequence[Measure]) -> DataFrame:
    all_measures = (measures.n_words, *report)
    return with_columns_evaluated_once(
        texts,
        {
            measure.__name__: measure(F.col("text")).cast("long")
            for measure in all_measures
        },
    )


def _rejection_condition(df: DataFrame, rule: Rule) -> Column:
    name = rule.measure.__name__
    count = (
        F.col(name) if name in df.columns else rule.measure(F.col("text")).cast("long")
    )
    # Bind the count to a lambda argument so it is evaluated once, however often the rule uses it.
    return F.exists(F.array(count), lambda n: rule.rejects(n, F.col("n_words")))


def _with_rejected_by(df: DataFrame, ordered_rules: Sequence[Rule]) -> DataFrame:
    cascade = F.when(F.lit(False), "")
    for rule in ordered_rules:
        cascade = cascade.when(_rejection_condition(df, rule), rule.name)
    return with_columns_evaluated_once(df, {"rejected_by": cascade})
