"""Small test corpora. All texts, including the junk content, are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import collect_dicts
from tests.llm.brute_force import Texts

# Names that the operators use for their own intermediate and result columns.
CLASHING_COLUMNS = """
    row count position key start anchor body lone digest fingerprint component line lines kept form
    n_words rejected_by score target votes piece length offset shard ids id values license _computed
""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random words, with no long sequence shared between different seeds."""
    rng = random.Random(seed)
    words = (rng.choices("aeioustrnlmé", k=rng.randint(2, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def add_typo(text: str, seed: int) -> str:
    position = random.Random(seed).randrange(len(text))
    return f"{text[:position]}x{text[position + 1 :]}"


def replace_words(text: str, seed: int, n_words: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_words):
        words[position] = generate_prose(10**6 + 100 * seed + position, 1)
    return " ".join(words)


PASSAGE = generate_prose(0, 60)

EDGE_CASE_TEXTS: Texts = {
    -(2**62): f"{generate_prose(1, 17)} {PASSAGE}\n{generate_prose(2, 30)}",
    -1: None,
    0: "",
    1: " \t\n\x0b\x0c\r\n",
    2: "word",
    3: "Two WORDS",
    4: PASSAGE,
    5: PASSAGE,
    6: PASSAGE.replace(" ", "\t \n"),
    7: f"{generate_prose(3, 50)}\n{generate_prose(4, 9)} {generate_prose(3, 50)}",
    8: "Ünï\xa0côdé \u2003 İΣ 中文 \u3000 😀 e\u0301 \u0301 \x85 \x00 \x1c  <|endoftext|> it 's "
    * 9,
    9: "spam " * 400,
    10: "a" * 3_000,
    11: "\n".join(generate_prose(100 + line, 500) for line in range(60)),
    12: "\n\n---\nSame line.\nSame line.\r\nSAME LINE\n",
    2**62: f"{generate_prose(5, 3)} {add_typo(PASSAGE, 1)}",
}


def create_docs_df(spark: SparkSession, texts: Texts | list[str]) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return create_df(spark, "doc_id long, text string", rows).coalesce(3)


def create_dirty_docs_df(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create documents plus a duplicate row, a duplicate ID, a null ID and conflicting columns."""
    rows = [*texts.items(), (4, texts[4]), (7, None), (None, texts[11][:2000])]
    null_columns = dict.fromkeys(
        ["lang", "source", *CLASHING_COLUMNS], F.lit(None).cast("string")
    )
    docs = create_df(spark, "doc_id long, text string", rows[::-1]).coalesce(3)
    return docs.withColumns(null_columns | {"n_chars": F.lit(None).cast("long")})


def read_texts(data_dir: str, table: str = "documents") -> Texts:
    ids, texts = pq.read_table(f"{data_dir}/{table}.parquet").columns[:2]
    return dict(zip(ids.to_pylist(), texts.to_pylist()))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the value(s) of `columns` into a dict keyed by `doc_id`, which must be unique."""
    rows = collect_dicts(df.select("doc_id", *columns))
    values_by_id = {row["doc_id"]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return {
        doc_id: values if len(columns) > 1 else values[0]
        for doc_id, values in values_by_id.items()
    }


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table().to_pylist()
