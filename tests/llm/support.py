"""Helpers for building small test corpora. All texts, people, addresses and credentials in these tests are synthetic."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_VOCABULARY_RNG = random.Random(0)
VOCABULARY = [
    "".join(
        _VOCABULARY_RNG.choices(
            ascii_lowercase + "éß", k=_VOCABULARY_RNG.randint(2, 11)
        )
    )
    for _ in range(3000)
]
INSULTS = ["blockhead", "nincompoop", "dunce"]

# Output and intermediate column names used by the operators, plus some that need special handling in Spark.
CONFLICTING_COLUMNS = """amount before block contaminated count digest epoch fingerprint in_mixture label lane leaks n_tokens place
predicted Result row_key SCORE set_id shard size slice slot spans turn weight within dotted.name column_3""".split()


def random_text(seed, n_words=60):
    """Generate sentences of random words."""
    rng = random.Random(seed)
    return " ".join(
        word + "." * (rng.random() < 0.1) for word in rng.choices(VOCABULARY, k=n_words)
    )


def perturb_text(text, n_replacements, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (4, random_text(4), "a"),
    (4, random_text(4), "a"),
    (4, random_text(5), "b"),
    (None, random_text(4), "b"),
    (None, None, None),
    (-(2**63), "Ünï ÇA va, 世界 \U0001f3c6\0", ""),
    (2**63 - 1, random_text(6, 20_000), "b"),
    (7, "x" * 100_000, "b"),
]


def documents(spark, rows):
    """Create a DataFrame from (id, text, source) tuples, or from plain texts, which get their index as the ID."""
    records = [
        row if isinstance(row, tuple) else (i, row, "web") for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in records],
            _DOCUMENT_SCHEMA,
        )
    )


def benchmark(spark, texts):
    return documents(spark, texts).select(col("doc_id").alias("item_id"), "text")


def labels(spark, label_column, rows):
    return spark.createDataFrame(list(rows), f"doc_id bigint, {label_column} int")


def with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def collect_sorted_by_id(df, column):
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def read_column_by_id(data_dir, table, column):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )
