"""Exact round-trip tests for text encoding and token files."""

import os
import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, normalizers

from gridmargin.llm import queries, tokens
from gridmargin.llm.token_files import TokenFolder, TokenLayout
from gridmargin.llm.tokens import TextEncoder
from tests.comparison import collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_prose,
    read_texts,
)

BYTE_BPE = "byte_bpe_50k.json"


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    batches = [pa.record_batch({"doc_id": [0], "text": [text]}) for text in texts[:50]]
    batches.append(
        pa.record_batch({"doc_id": [0] * len(texts[50:]), "text": texts[50:]})
    )
    return [
        ids
        for _, batch_tokens in encoder.encode(filter(len, batches))
        for ids in batch_tokens.to_pylist()
    ]


@pytest.mark.parametrize("file_name", [BYTE_BPE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, file_name):
    monkeypatch.setattr(tokens, "_MAX_CACHED_WORDS", 20)
    parts = [
        *" " * 6,
        *"\n\t\xa0\u2003\u3000\x85\x1c\u0301Σ中1.",
        "'s",
        "The",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3_000)]
    expected = brute_force.tokenize_texts(dict(enumerate(texts)), file_name, 7)
    assert encode_texts(TextEncoder(spark, file_name, 7), texts) == list(
        expected.values()
    )


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(str(tmp_path / "stripping.json"))
    encoder = TextEncoder(spark, str(tmp_path / "stripping.json"), 2)
    assert encode_texts(encoder, [generate_prose(1, 9)]) == [
        [*tokenizer.encode(generate_prose(1, 9)).ids, 2]
    ]


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    [ids] = encode_texts(
        TextEncoder(spark, BYTE_BPE, 2, specials_as_text=True), ["<|endoftext|>"]
    )
    assert len(ids) > 2


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_shards_are_sorted_encoded_and_indexed(
    spark, medium_data, tmp_path, encoding, stored_as
):
    layout = TokenLayout(encoding, row_group_bytes=200_000)
    docs_df = queries.read_table(spark, medium_data)
    TokenFolder(spark, tmp_path).write(
        docs_df, TextEncoder(spark, BYTE_BPE, 2), layout, n_shards=3
    )

    shards = [
        pq.ParquetFile(path)
        for path in sorted(Path(tmp_path, "tokens").glob("*.parquet"))
    ]
    assert len(shards) == 3
    doc_ids = [
        doc_id
        for shard in shards
        for doc_id in shard.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert doc_ids == sorted(read_texts(medium_data))
    for shard in shards:
        chunks = [
            shard.metadata.row_group(n).column(4) for n in range(shard.num_row_groups)
        ]
        assert len(chunks) > 1
        assert stored_as in "".join(chunks[0].encodings)
        assert all(
            chunk.has_column_index and chunk.has_offset_index for chunk in chunks
        )
        assert max(chunk.total_compressed_size for chunk in chunks) < 250_000


def test_edge_cases_round_trip_by_document_and_token_range(spark, odd_docs, capsys):
    folder = TokenFolder(spark)
    folder.write(odd_docs, TextEncoder(spark, BYTE_BPE, 2), n_shards=4)
    expected = brute_force.tokenize_texts(EDGE_CASE_TEXTS, BYTE_BPE, 2)
    assert collect_by_doc_id(folder.documents(), "ids") == expected

    stream = [token for ids in expected.values() for token in ids]
    for start, end in [(100, 2_000), (len(stream) - 1, len(stream) + 5), (7, 7)]:
        slices = collect_tuples(folder.stretch(start, end), "start", "ids")
        assert [token for _, ids in slices for token in ids] == stream[start:end]

    folder.documents().filter("doc_id = 4").select("start", "n_tokens").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,4)" in plan and "ids:" not in plan


def test_handles_empty_input(spark, no_docs):
    folder = TokenFolder(spark)
    folder.write(no_docs, TextEncoder(spark, BYTE_BPE, 2))
    assert folder.checksums().isEmpty()


def test_query_matches_brute_force(spark, small_data):
    tokens_by_doc = brute_force.tokenize_texts(read_texts(small_data), BYTE_BPE, 2)
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert collect_tuples(queries.token_output(spark, small_data)) == [
        (doc_id, start, len(ids), brute_force.crc32(ids))
        for (doc_id, ids), start in zip(tokens_by_doc.items(), starts)
    ]
