import random
import struct
from itertools import accumulate, chain
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, documents, random_text, read_column_by_id
from tests.support import assert_same_rows, executed_plan, collect_rows, settings
from touchline.llm.arrays import split_segments
from touchline.llm.queries import token_counts, token_file_index
from touchline.llm.token_counts import load_merges
from touchline.llm.token_files import (
    Encoder,
    TokenFileLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)

FRAGMENTS = [
    *" ▁\t\n\r\0aeinst=-'1Σİ́ \u0085",
    "   ",
    "the",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    "世界",
    "'ll",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def counters(tokenizer_dir):
    model_path = str(tokenizer_dir / "piece_bpe_32k.model")
    merges = load_merges(model_path)
    model = SentencePieceProcessor(model_file=model_path)
    return lambda texts: merges.count(pa.array(texts)).to_pylist(), lambda texts: [
        *map(len, model.encode(texts))
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request, tokenizer_dir):
    return Encoder((tokenizer_dir / request.param).read_text()), Tokenizer.from_file(
        str(tokenizer_dir / request.param)
    )


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return str(tokenizer_dir / "word_bpe_49k.json")


def reference_token_ids(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@examples(database=None, deadline=None, max_examples=300)
@given(EDGE_CASE_TEXTS)
def test_token_counts_match_sentencepiece(counters, texts):
    count_tokens, reference_count_tokens = counters
    assert count_tokens(texts) == reference_count_tokens(texts)


@pytest.mark.parametrize("window", [256, 6])
def test_token_counts_match_sentencepiece_on_long_unbroken_runs(
    counters, monkeypatch, window
):
    monkeypatch.setattr("touchline.llm.token_counts._WINDOW", window)
    rng, (count_tokens, reference_count_tokens) = random.Random(1), counters
    texts = [
        " " * 50_001,
        "a" * 100_000,
        "=-" * 3000 + "=",
        random_text(1, 400).replace(" ", ""),
    ]
    texts += [
        "".join(rng.choices(alphabet, k=1500))
        for alphabet in ("acgt", "etainos", "=-*/")
    ]
    assert count_tokens(texts) == reference_count_tokens(texts)


def test_token_counts_query(spark, sample_dir, counters):
    texts = read_column_by_id(sample_dir, "documents", "text")
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": count,
            "over_limit": count > 4096,
        }
        for (doc_id, text), count in zip(
            texts.items(), counters[1](list(texts.values()))
        )
    ]
    assert_same_rows(token_counts(spark, sample_dir), expected)


@examples(database=None, deadline=None, max_examples=200)
@given(EDGE_CASE_TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist()
        for token_ids in split_segments(*encoder.encode(pa.array(texts)))
    ] == expected


def test_encoding_is_correct_after_cache_eviction(encoders, monkeypatch):
    monkeypatch.setattr("touchline.llm.token_files._REMEMBERED_WORDS", 100)
    for text in [random_text(seed // 2) for seed in range(8)]:
        assert (
            encoders[0].encode(pa.array([text]))[0].tolist()
            == encoders[1].encode(text).ids
        )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_ids_round_trip_in_order_through_indexed_files(
    spark, tmp_path, word_file, encoding, stored_as
):
    rows = EDGE_CASE_ROWS + [
        (doc_id, random_text(doc_id), None) for doc_id in range(2000, 100, -1)
    ]
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 3,
        },
    ):
        write_tokens(
            documents(spark, rows),
            str(tmp_path),
            word_file,
            2,
            TokenFileLayout(encoding, row_group_bytes=100_000),
        )
    actual = collect_rows(read_tokens(spark, str(tmp_path)).orderBy("start"))
    doc_ids = [row["doc_id"] for row in actual]
    expected = list(
        zip(
            [row[0] for row in rows],
            reference_token_ids(word_file, [row[1] for row in rows]),
        )
    )
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert sorted(
        zip(doc_ids, (row["token_ids"] for row in actual)), key=repr
    ) == sorted(expected, key=repr)
    assert [row["start"] + row["n_tokens"] for row in actual] == list(
        accumulate(len(row["token_ids"]) for row in actual)
    )

    token_stream = list(chain.from_iterable(row["token_ids"] for row in actual))
    for start, end in (
        (5, 200_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (len(token_stream), len(token_stream) + 1),
    ):
        range_rows = collect_rows(
            read_token_range(spark, str(tmp_path), start, end).orderBy("start")
        )
        assert (
            list(chain.from_iterable(row["token_ids"] for row in range_rows))
            == token_stream[start:end]
        )

    for file in (tmp_path / "documents").glob("*.parquet"):
        metadata = pq.read_metadata(file)
        column = metadata.row_group(0).column(metadata.num_columns - 1)
        assert metadata.num_row_groups > 1 and stored_as in column.encodings
        assert (
            column.has_offset_index and metadata.row_group(0).column(0).has_column_index
        )


def test_read_tokens_uses_column_pruning_and_page_skipping(spark, tmp_path, word_file):
    docs = documents(spark, [random_text(seed, 5) for seed in range(4000)])
    write_tokens(docs, str(tmp_path), word_file, 2, TokenFileLayout(page_documents=32))
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        assert "token_ids" not in executed_plan(
            read_tokens(spark, str(tmp_path)).select("start", "n_tokens")
        )
        single_doc_df = read_tokens(spark, str(tmp_path)).where("doc_id = 1234")
        assert [
            row.token_ids for row in single_doc_df.collect()
        ] == reference_token_ids(word_file, [random_text(1234, 5)])
    scan = single_doc_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 32


def test_token_file_index_query(spark, sample_dir, word_file):
    texts = dict(sorted(read_column_by_id(sample_dir, "documents", "text").items()))
    expected = []
    start = 0
    for doc_id, token_ids in zip(texts, reference_token_ids(word_file, texts.values())):
        checksum = crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(token_ids),
                "ids_crc32": checksum,
            }
        )
        start += len(token_ids)
    assert_same_rows(token_file_index(spark, sample_dir), expected)
