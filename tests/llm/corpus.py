"""Helpers for building small synthetic test corpora."""

import hashlib
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

Row = tuple[int | None, str | None]

# Extra columns that collide with the operators' output or intermediate columns, or need quoting.
CONFLICTING_COLUMNS = (
    "_0 a.b bucket clean_text component_id contaminated fingerprint hit_spans item_ids kept key "
    "n_tokens n_words personal_spans predicted record redacted_text root row score secret_spans "
    "shard size slot token_ids"
).split()


def prose(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra té vo ül dan pri sto".split()

    def generate_word() -> str:
        rank = int(2000 ** rng.random())
        word = "".join(syllables[rank // 12**i % 12] for i in range(len(str(rank))))
        return word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(num_words)).strip()


def edge_case_rows() -> list[Row]:
    """Return rows with null, empty, blank, duplicate or very long text and null or duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r "),
        (903, "one"),
        (904, prose(40, 904)),
        (904, prose(40, 904)),
        (904, prose(30, 905)),
        (None, prose(25, 906)),
        (None, None),
        (-7, "İ ß    😀😀 é́ \x00 \x1c \x85 中文 " * 3),
        (907, prose(250_000, 907)),
        (908, "z" * 30_000),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return make_df(spark, "doc_id BIGINT, text STRING", rows)


def write_corpus(
    output_dir: Path,
    doc_rows: Iterable[Row] = (),
    labels: Iterable[tuple] = (),
    benchmark: Iterable[Row] = (),
    pages: Iterable[Row] = (),
) -> str:
    """Write the input tables, each with ``CONFLICTING_COLUMNS`` added, and return the directory."""

    def write_table(
        name: str, fields: dict[str, pa.DataType], rows: Iterable[tuple]
    ) -> None:
        schema = pa.schema(fields | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        records = [
            dict(zip(schema.names, (*row, *CONFLICTING_COLUMNS), strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    int64, string = pa.int64(), pa.string()
    output_dir.mkdir(parents=True, exist_ok=True)
    write_table(
        "documents",
        {
            "doc_id": int64,
            "text": string,
            "lang": string,
            "source": string,
            "n_chars": int64,
        },
        [
            (doc_id, text, text and doc_id and "xx" or None, None, len(text or ""))
            for doc_id, text in doc_rows
        ],
    )
    write_table("labels", {"doc_id": int64, "quality": pa.int32()}, labels)
    write_table("benchmark", {"item_id": int64, "text": string}, benchmark)
    write_table(
        "pages",
        {"page_id": int64, "url": string, "html": string},
        [(page_id, None, html) for page_id, html in pages],
    )
    return str(output_dir)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as a list of row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def sha256(content: str | bytes) -> str:
    """Return the lowercase SHA-256 hex digest of ``content``."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
