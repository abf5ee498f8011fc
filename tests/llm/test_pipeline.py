"""Tests for the corpus pipeline: per-stage filtering and resuming an interrupted run."""

import textwrap

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from gridmargin.storage.results import ResultFolder
from tests.comparison import collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_dirty_docs_df,
    collect_by_doc_id,
    generate_prose,
    replace_words,
)
from tests.llm.test_packing import assert_valid_packing
from tests.stops import stopped_before

BENCHMARK_ITEM = generate_prose(50, 20)
FOOTER = "Subscribe to our newsletter"
ARTICLE = generate_prose(51, 300)

TEXTS = EDGE_CASE_TEXTS | {
    20: f"{ARTICLE}\n{FOOTER}",
    21: f"{generate_prose(52, 40)}\n{FOOTER.upper()}!",
    22: textwrap.fill(f"{ARTICLE} {FOOTER}", 500),
    23: f"{generate_prose(53, 30)} {BENCHMARK_ITEM} {generate_prose(54, 30)}",
    24: generate_prose(55, 40).replace(" ", " | "),
}


def write_inputs(docs_df, input_dir) -> str:
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    docs_df = create_dirty_docs_df(spark, TEXTS)
    input_dir = write_inputs(docs_df, tmp_path)
    output_dir = str(tmp_path / "output")
    with stopped_before("simhash_near_dedup"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    results = ResultFolder(spark, output_dir)
    files_before_resume = results.read("line_dedup").inputFiles()
    pieces = collect_dicts(corpus_pipeline.run(spark, input_dir, output_dir))
    assert results.read("line_dedup").inputFiles() == files_before_resume

    dropped_ids, input_ids = [], {*TEXTS, None}
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        assert results.read(stage_name).dtypes == docs_df.dtypes
        output_ids = {
            doc_id for (doc_id,) in collect_tuples(results.read(stage_name), "doc_id")
        }
        dropped_ids.append(input_ids - output_ids)
        input_ids = output_ids
    assert dropped_ids == [
        {-1, 0, 1, 2, 3, 7, 8, 9, 10, 12, 24},
        {None, 5, 2**62},
        {6, 22},
        {23},
    ]

    clean_docs = collect_by_doc_id(
        results.read("benchmark_decontamination"), "text", "n_chars"
    )
    assert clean_docs[21] == (generate_prose(52, 40), len(generate_prose(52, 40)))
    assert_valid_packing(
        pieces, {doc_id: text for doc_id, (text, _) in clean_docs.items()}, 2048
    )
    assert all(
        brute_force.crc32(piece["ids"]) == piece["ids_crc32"] for piece in pieces
    )


def test_near_duplicate_is_fully_removed_before_packing(spark, tmp_path):
    lines = [generate_prose(seed, 30) for seed in range(200, 230)]
    # A synthetic near-duplicate with up to two words replaced per line.
    edited = [replace_words(line, i, i % 3) for i, line in enumerate(lines)]
    texts = {1: "\n".join(lines), 2: "\n".join(edited)}
    assert brute_force.deduplicate_lines(texts, 0.9) == {1: texts[1], 2: ""}
    pieces = collect_dicts(
        corpus_pipeline.run(spark, write_inputs(create_docs_df(spark, texts), tmp_path))
    )
    assert {piece["doc_id"] for piece in pieces} == {1}
    assert_valid_packing(pieces, {1: texts[1]}, 2048)


def test_handles_empty_input(spark, no_docs, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(no_docs, tmp_path)).isEmpty()
