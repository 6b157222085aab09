"""Small test corpora. All texts, pages and credentials are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document row rank n_words spans words fingerprint leader length start digest score size key a.b".split()


def make_text(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ne lo mi ru sha tek von dor il an ter qui zo pel é".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    passage = make_text(1, 70)
    long_text = make_text(2, 60_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two words",
        f"{make_text(3, 30)} {passage}\n{make_text(4, 30)}",
        f"  {passage.replace(' ', chr(9) + ' ')}\r\n",
        f"{make_text(5, 20)} {passage.upper()}",
        " ".join(passage.split()[:49]) + " nearly",
        " ".join(passage.split()[10:60]),
        "again " * 300,
        "again " * 50 + make_text(6, 9),
        long_text,
        f"{long_text} and a little more",
        "x" * 100_000,
        "same line\nsame line\n\n \n \nsame line\r\nother # * $ % & | < > line\nsame line",
        f"😀 ΑΣ İ e\u0301 no\u00a0break\u2003wide \x00nul \x1c\x85 <|endoftext|> it's 2024 {make_text(7, 12)}",
        f'\ufeff😀 é TOKEN = "0123456789abcdef0123" {make_text(8, 40)} AKIAABCDEFGHIJKLMN'
        " AKIASHORT secret=token = abcdefghijklmn",
        f"{make_text(9, 40)} Api_Key':'ab.cd/ef+gh=ij passwd:short and q7Zp3XvK9wLm2TfR8bYc4HnJ too",
        "deadbeefdeadbeef " * 700,
        f"{make_text(10, 20)} What, is THE capital-of Freedonia?! {make_text(11, 20)} lone_wolf",
    ]
    unique_id_docs = list(enumerate(texts))
    duplicate_docs = [(30, make_text(12, 80))] * 3 + [
        (30, make_text(13, 80)),
        (31, make_text(13, 80)),
    ]
    null_id_docs = [(None, passage), (None, None), (None, make_text(14, 60))]
    return [
        *unique_id_docs,
        *duplicate_docs,
        *null_id_docs,
        (-5, make_text(15, 60)),
        (2**62, make_text(15, 60)),
    ]


def write_edge_case_tables(folder: Path) -> str:
    items = [
        (1, make_text(1, 15)),
        (1, make_text(1, 15)),
        (10, make_text(1, 12)),
        (9, make_text(1, 10).upper()),
        (None, make_text(12, 11)),
    ]
    items += [
        (2, "what is the capital of freedonia"),
        (3, "Wolf"),
        (4, None),
        (5, "?!"),
        (6, "again " * 12),
    ]
    html = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    pages = [
        (5, "http://a.example/", html),
        (3, "http://b.example/ x\r\ny: z", html),
        (9, None, html),
    ]
    pages += [(None, "", html), (7, None, None), (6, "u", "")]
    pages += [(8, "u", "twice"), (8, "u", "twice"), (1, "u", make_text(2, 200_000))]
    labels = [
        (0, 1),
        (1, 0),
        (3, None),
        (None, 1),
        (5, 1),
        (5, 0),
        (6, 0),
        (30, 1),
        (12, 0),
        (999, 1),
    ]
    return write_tables(
        folder,
        documents=make_edge_case_documents(),
        labels=labels,
        benchmark=items,
        pages=pages,
    )


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all four tables as Parquet, adding extra columns to exercise column name collisions."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, pa.schema(schema))
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read(folder: str, name: str = "documents") -> list[tuple]:
    table = parquet.read_table(f"{folder}/{name}.parquet", columns=list(SCHEMAS[name]))
    return [tuple(row.values()) for row in table.to_pylist()]


def make_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def count_rows(df, *columns: str) -> Counter:
    """Collect a DataFrame's rows into a Counter for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
