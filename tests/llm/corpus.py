"""Test corpus helpers. All languages, insults and low-quality texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from touchline.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILENAME
from touchline.llm.tables import SCHEMAS
from touchline.llm.tokenizer import resolve_tokenizer_path
from touchline.sql_specs import get_sql_spec

SYLLABLES = {
    "no": "th er an re on at en nd ti es or ing ly wh sh st ble ou ea ha".split(),
    "so": "é è eau oi que le re an on ment tion aux eux ier pa vi ç ê ai elle".split(),
    "ea": "sch ung keit lich ver ge be ä ö ü ß pf tz ein ach ie au te zu ber".split(),
    "we": "ко ра ни ло ве ст по ми ду ша че зы бу ли то на ре ва же фи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "12 345 -- ###",
    "\x00 nul\x00 a\x00",
    "İstanbul ΟΔΟΣ Straße é ́x ﬁ 😀😀 日本語のテキスト no break line",
    "it's ~ they'll ~~ <|endoftext|> a<|startoftext|>b 3.14",
    "x" * 5_000,
    "same line\nsame line\n\n \nsame line \r\nsame line",
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _build_lexicon(lang: str) -> tuple[list[str], list[float]]:
    words = [
        "".join(parts)
        for size in (2, 3)
        for parts in product(SYLLABLES[lang], repeat=size)
    ]
    random.Random(lang).shuffle(words)
    return words, list(accumulate(1 / rank for rank in range(8, len(words) + 8)))


def sample_words(rng: random.Random, count: int, lang: str = "no") -> list[str]:
    words, cum_weights = _build_lexicon(lang)
    return rng.choices(words, cum_weights=cum_weights, k=count)


def prose(rng: random.Random, count: int, lang: str = "no") -> str:
    """Generate random sentences totaling ``count`` words."""
    words = sample_words(rng, count, lang)
    sentences = (" ".join(words[i : i + 9]).capitalize() for i in range(0, count, 9))
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_low_quality_text(rng: random.Random, variant: int) -> str:
    words = sample_words(rng, 80)
    return [
        " | ".join(words),
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        "\n".join([" ".join(words[:8])] * 10),
    ][variant % 4]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(partitions)


@cache
def odd_rows() -> list[tuple]:
    """Return edge-case texts (one spans multiple slices) with null, duplicate and extreme IDs."""
    rng = random.Random(0)
    text, other_text = prose(rng, 80), prose(rng, 90)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(rng, 180_000)),
        (21, text),
        (21, text),
    ]
    return [
        *rows,
        (21, other_text),
        (None, other_text),
        (None, None),
        (-(2**63), "a b"),
        (2**63 - 1, "A  b"),
    ]


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add the named columns, plus a map column and one with special characters in its name."""
    extra_columns = {name: lit("extra") for name in [*column_names.split(), "a.b c"]}
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


@cache
def library_ids(text: str | None, vocabulary: str = TOKENIZER_FILENAME) -> bytes:
    """Encode the full text with ``tokenizers`` and return its IDs plus EOS as uint32 bytes."""
    token_ids = _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, EOS_TOKEN_ID], "<u4").tobytes()


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(vocabulary))


def write_corpus(corpus_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write corpus tables as Parquet. Rows fill the leading columns; omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def fetch_sql_rows(corpus_dir: str, query_name: str) -> list[tuple]:
    """Run the named SQL spec against a corpus directory in DuckDB and return its rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection.execute(get_sql_spec(query_name)).fetchall()
