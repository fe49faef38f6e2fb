"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
import tracemalloc
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import waybill.llm

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
VOCABULARY = [first + second for first in SYLLABLES for second in ["", *SYLLABLES]]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row key aside serial position size cell block chunk found label weight views count stays a.b".split()


def random_text(seed, num_words):
    """Generate random text made of ten-word sentences."""
    words = random.Random(seed).choices(VOCABULARY, k=num_words)
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "Ää İ ß x \U0001f600 中文 \x00 \x1c \x85 é",
    "same same same same same same same",
    "x" * 50_000,
    random_text("long", 40_000),
]


def documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns})
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def labels(spark, pairs):
    ids, values = zip(*pairs, strict=True) if pairs else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(values, pa.int32())}
        )
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def word_hash(word):
    """Compute the classifiers' rolling feature hash character by character, as a reference implementation."""
    terms = (
        pow(0x9E3779B97F4A7C15, i, 2**64) * (ord(c.lower()[0]) + 1)
        for i, c in enumerate(word)
    )
    value = sum(terms) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def measure_peak_memory(func, *args):
    """Return the peak traced memory of `func(*args)`, in bytes."""
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(file_name, data_dir, table):
    """Run one of the package's SQL files against a table in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return connection.sql(
            (Path(waybill.llm.__file__).parent / file_name).read_text()
        ).fetchall()


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
