"""Tests for quality rules and the filter cascade. The low-quality texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmargin.llm import queries, text_measures
from gridmargin.llm.quality import (
    RULES,
    Rule,
    drop_low_quality,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from gridmargin.llm.statements import QUALITY_VERDICTS_SQL
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_by_doc_id,
    generate_prose,
    run_sql,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

CLEAN_TEXT = generate_prose(1, 40)
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(1, 9),
    "repeated_passages": f"{generate_prose(2, 5)} {generate_prose(3, 39)} {generate_prose(2, 5)}",
    "word_length": " ".join("abcdefghijklm"),
    "symbols": CLEAN_TEXT.replace(" ", "### "),
    "few_letters": " ".join(map(str, range(100, 140))),
    "capitals": CLEAN_TEXT.upper(),
    "outbursts": CLEAN_TEXT.replace(" ", "!! "),
    "garbled": CLEAN_TEXT.replace("é", "\ufffd"),
}


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = {
        n: "".join(rng.choices("ab#  \n", k=rng.randrange(300))) for n in range(20, 120)
    }
    texts = EDGE_CASE_TEXTS | random_texts
    metrics = [getattr(text_measures, name) for name in STATISTIC_COLUMNS]
    actual = collect_by_doc_id(
        evaluate_quality(create_docs_df(spark, texts), RULES[:1], metrics),
        *STATISTIC_COLUMNS,
    )
    assert actual == {
        doc_id: brute_force.compute_text_statistics(text)
        for doc_id, text in texts.items()
    }


def test_rules_reject_low_quality_texts_and_accept_boundary_cases(spark):
    boundary_texts = [
        generate_prose(1, 10),
        f"{generate_prose(2, 5)} {generate_prose(3, 40)} {generate_prose(2, 5)}",
    ]
    quality_df = evaluate_quality(
        create_docs_df(
            spark, [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, *boundary_texts]
        )
    )
    assert collect_tuples(quality_df, "doc_id", "rejected_by", "kept") == [
        (doc_id, rule, rule is None)
        for doc_id, rule in enumerate([*LOW_QUALITY_TEXTS, None, None, None])
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costly, cheap, redundant, rare = RULES[:4]
    patterns = [
        ((1, 0, 0, 0), 40),
        ((0, 1, 1, 0), 20),
        ((0, 0, 0, 1), 8),
        ((0, 0, 0, 0), 32),
    ]
    cascade = order_rules(
        [costly, cheap, redundant, rare], [10.0, 1.0, 1.5, 1.0], patterns
    )
    assert [step.rule for step in cascade] == [cheap, rare, costly, redundant]
    assert [step.selectivity for step in cascade] == [20 / 100, 8 / 80, 40 / 72, 0]


def test_sample_selectivity_determines_first_rule(spark):
    [first_step, *_] = plan_cascade(
        create_docs_df(spark, [LOW_QUALITY_TEXTS["outbursts"]] * 3 + [CLEAN_TEXT])
    )
    assert (first_step.rule.name, first_step.selectivity) == ("outbursts", 0.75)


def test_cascade_short_circuits_after_rejection(spark):
    def failing_metric(text):
        return F.raise_error(text).cast("int")

    rules = [RULES[0], Rule("never_reached", failing_metric, lambda n, _: n > 0)]
    docs_df = create_docs_df(spark, ["too short"])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("time.perf_counter", lambda: 0.0)
        quality_df = evaluate_quality(docs_df, rules, sample_documents=0)
    assert collect_tuples(quality_df, "rejected_by") == [("too_short",)]


def test_filter_plan_has_no_python_udf_or_shuffle(spark, small_data, capsys):
    drop_low_quality(queries.read_table(spark, small_data)).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert "regexp" not in "".join(re.findall("Condition : .*", plan))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_tuples(filtered_df, "doc_id") == [
        (n,) for n in (None, -(2**62), 4, 4, 5, 6, 11, 2**62)
    ]
    assert evaluate_quality(no_docs).isEmpty()


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_query_matches_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        queries.quality_rules(spark, data_dir), run_sql(data_dir, QUALITY_VERDICTS_SQL)
    )


def test_predictions_match_quality_labels(spark, medium_data):
    predictions = collect_by_doc_id(
        queries.quality_rules(spark, medium_data).where("NOT base_failed"), "kept"
    )
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    matched_labels = [row for row in labels if row["doc_id"] in predictions]
    is_correct = [
        predictions[row["doc_id"]] == row["quality"] for row in matched_labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
