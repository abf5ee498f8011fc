"""Tests for detecting verbatim and re-parameterised benchmark leaks. All questions are synthetic."""

from itertools import product

import pytest

from gridmargin.llm import benchmark_index, canonical, queries
from gridmargin.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from gridmargin.llm.words import TokenizedTexts
from tests.builders import create_df
from tests.comparison import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PASSAGE,
    create_docs_df,
    collect_by_doc_id,
    generate_prose,
    read_texts,
)

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the lake and then meets {b} on the way back home. If {b} has walked "
    "{y} {unit} by then, how much further than those {y2} {unit} has {a2} walked that day?"
)
ORIGINAL_VALUES = {
    "a": "Tom",
    "a2": "Tom",
    "b": "Ann",
    "x": 12,
    "y": 5,
    "y2": 5,
    "unit": "km",
}
VARIANT_VALUES = {
    "a": "Mary Jo",
    "a2": "Mary Jo",
    "b": "Li",
    "x": "1,200.5",
    "y": "twenty-one",
}
VARIANT_VALUES |= {"y2": "twenty-one", "unit": "miles"}
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)
INSTRUCTION = (
    "read the question below with care and then give the one answer that fits it best"
)


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def test_numbers_names_and_units_become_typed_slots():
    texts = [
        "If Mary Jo pays 1,200.50 euros to Li. Tom waits two",
        "days for the hours",
    ]
    kinds = canonical.as_template(TokenizedTexts(texts)).kinds
    assert "".join("w#NU"[kind] for kind in kinds) == "wNw#UwNNw#" + "wwww"


@pytest.mark.usefixtures("size_limits")
def test_detects_leaks_and_ignores_clean_documents(spark):
    leaks = [
        f"{generate_prose(1, 30)} {BENCHMARK_ITEM} {generate_prose(2, 30)}",
        BENCHMARK_ITEM.upper().replace(" ", " |\n"),
        f"{generate_prose(3, 7)}. {QUESTION_TEMPLATE.format(**VARIANT_VALUES)}",
        f"{generate_prose(4, 9)} to the lake and then meets Ann on the way back {generate_prose(5, 9)}",
        "Well, why is the sea so salty, then?",
    ]
    clean = [
        QUESTION_TEMPLATE.format(**VARIANT_VALUES | {"a2": "Omar"}),
        QUESTION_TEMPLATE.format(**VARIANT_VALUES | {"y2": 9}),
        QUESTION_TEMPLATE.format(**VARIANT_VALUES | {"b": "Mary Jo"}),
        f"{generate_prose(6, 9)} the lake and then meets Ann on the {generate_prose(7, 9)}",
        "Sue, 4, Bob, 5, Kim, 6, Joe, 7, Eve, 8",
        "Is it true? Why is the",
        "sea so salty",
    ]
    items = [
        (7, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (2, "Why is the sea so salty?"),
        (3, "Is it true?"),
    ]
    items += [(4, "Al, 1, Bo, 2, Cy, 3, Di, 4, Ed, 5"), (5, None), (None, "")]
    actual = find_leaks(
        create_docs_df(spark, leaks + clean).coalesce(1),
        create_benchmark_df(spark, items),
    )
    assert collect_tuples(actual) == [
        (0, 7, 1.0, 0),
        (1, 7, 1.0, 0),
        (2, 7, 1.0, 10),
        (3, 7, 11 / len(BENCHMARK_ITEM.split()), 0),
        (4, 2, 1.0, 0),
    ]


def test_items_sharing_a_template_are_matched_once(spark):
    slot_values = product(["Tom", "Sue", "Mary Ann"], range(10, 20), range(1, 9))
    items = [
        QUESTION_TEMPLATE.format(
            **ORIGINAL_VALUES | {"a": a, "a2": a, "x": x, "y": y, "y2": y}
        )
        for a, x, y in slot_values
    ]
    # Same wording, but the final name refers to a third person, so this is a separate template.
    items.append(QUESTION_TEMPLATE.format(**ORIGINAL_VALUES | {"a2": "Omar"}))
    new_values = VARIANT_VALUES | {"a": "Zoe", "a2": "Zoe"}
    texts = [
        QUESTION_TEMPLATE.format(**new_values),
        QUESTION_TEMPLATE.format(**new_values | {"a2": "Kim"}),
        items[157],
    ]
    actual = collect_tuples(
        find_leaks(
            create_docs_df(spark, texts),
            create_benchmark_df(spark, [*enumerate(items)]),
        )
    )
    assert [leak for leak in actual if leak[0] < 2] == [
        (0, 0, 1.0, 10),
        (1, 240, 1.0, 10),
    ]
    assert [leak for leak in actual if leak[::2] == (2, 1.0)] == [
        (2, 0, 1.0, 5),
        (2, 157, 1.0, 0),
    ]


@pytest.mark.usefixtures("size_limits")
def test_shared_instruction_is_matched_once_without_missing_leaks(spark, monkeypatch):
    questions = [generate_prose(100 + n, 12 if n == 17 else 20) for n in range(40)]
    items = [
        f"task {n}: {INSTRUCTION} {question}" for n, question in enumerate(questions)
    ]
    benchmark = create_benchmark_df(spark, [*enumerate(items)])
    # One instruction n-gram and one question n-gram reach the leak threshold only when combined.
    ngram_positions = [*range(4, 12), *range(25, 33)]
    texts = [
        f"{generate_prose(1, 9)} {INSTRUCTION} {generate_prose(2, 9)}",
        f"{generate_prose(3, 9)} {items[30]}",
        items[31].replace("31", "77"),
        " ".join(
            word if n in ngram_positions else "x"
            for n, word in enumerate(items[5].split())
        ),
        " ".join(INSTRUCTION.split()[:9]),
    ]
    docs = create_docs_df(spark, texts)
    columns = ("item_id", "coverage", "n_changed_slots", "n_items")
    actual = collect_by_doc_id(flag_contaminated(docs, benchmark), *columns)
    assert actual == {
        0: (17, len(INSTRUCTION.split()) / len(items[17].split()), 0, 1),
        1: (30, 1.0, 0, 2),
        2: (31, 1.0, 1, 2),
        3: (5, len(ngram_positions) / len(items[5].split()), 0, 1),
        4: (None, None, None, 0),
    }

    monkeypatch.setattr(benchmark_index, "MAX_RARE_PLACES", len(items))
    per_item_matches = collect_by_doc_id(
        flag_contaminated(docs, benchmark), *columns[:3]
    )
    assert per_item_matches == {
        doc_id: best_match[:3] for doc_id, best_match in actual.items()
    }


def test_handles_dirty_and_empty_inputs(spark, odd_docs, no_docs):
    benchmark = create_benchmark_df(spark, [(None, PASSAGE), (1, None), (1, None)])
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.dtypes == odd_docs.dtypes
    assert collect_by_doc_id(clean_docs, "text").keys() == EDGE_CASE_TEXTS.keys() - {
        -(2**62),
        4,
        5,
        6,
        2**62,
    }
    assert flag_contaminated(no_docs, benchmark).isEmpty()
    unflagged = flag_contaminated(odd_docs, benchmark.filter("false"))
    assert collect_by_doc_id(unflagged, "contaminated", "n_items") == dict.fromkeys(
        EDGE_CASE_TEXTS, (False, 0)
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_data
):
    items = read_texts(medium_data, "benchmark")
    expected = {
        doc_id: next((item_id for item_id, item in items.items() if item in text), None)
        for doc_id, text in read_texts(medium_data).items()
    }
    assert any(expected.values())
    actual = collect_by_doc_id(
        queries.benchmark_decontamination(spark, medium_data), "contaminated", "item_id"
    )
    assert actual == {
        doc_id: (item is not None, item) for doc_id, item in expected.items()
    }
