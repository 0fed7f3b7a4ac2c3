"""Parquet storage for token ids, laid out for single-document lookups and length-only reads.

Each directory holds two tables. `documents` has one row per document, sorted by ascending `doc_id`, with `token_ids`
as an array. Row group and page sizes are fixed and every page is indexed, so a filter on `doc_id` reads only a few
pages. `parts` records the start offset of each written partition in the global token stream.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    xxhash64,
)
from tokenizers import AddedToken, Tokenizer

from touchline.llm.arrays import to_list_array, lengths_to_bounds, find, concat_ranges
from touchline.llm.frames import iter_slices, sanitize_text
from touchline.llm.words import WHITE_SPACE, tokenize_whitespace

_TOKEN_ID_COLUMN = "token_ids.list.element"
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet writer settings.

    `encoding` applies to the token ids and is "dictionary" or "delta". The other columns increase slowly and always
    use delta encoding.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            f"parquet.enable.dictionary#{_TOKEN_ID_COLUMN}": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Document lengths vary widely, so the writer must check its buffered size every few rows.
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 64,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Encode each full text without special tokens, append `end_id`, and write to a new directory at `path`.

    A null or empty text encodes to just `end_id`. Rows with duplicate ids are all written, ordered by text hash, and
    null ids sort last. Other columns are dropped. Empty input produces empty tables. Executors do not need access to
    `tokenizer_file`; any truncation or padding it configures is disabled.
    """
    spark = docs.sparkSession
    # Workers cache broadcast values across tasks, so the encoder created by a worker's first task is reused.
    tokenizer_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_state.value:
            tokenizer_state.value["encoder"] = Encoder(
                tokenizer_state.value["definition"]
            )
        token_offset = 0
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_slices(batch["text"], max_bytes=2 << 20)
        ):
            ids, bounds = tokenizer_state.value["encoder"].encode(rows["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            columns = {
                "doc_id": rows["doc_id"],
                "part": np.full(len(rows), TaskContext.get().partitionId(), np.int32),
                "start_in_part": token_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "token_ids": to_list_array(ids, bounds),
            }
            yield pa.record_batch(columns)
            token_offset += len(ids)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, start_in_part bigint, n_tokens bigint, token_ids array<int>"
    sorted_docs = docs.select("doc_id", "text").orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    encoded = sorted_docs.withColumn("text", sanitize_text()).mapInArrow(
        encode_partition, schema
    )
    encoded.write.options(**layout.options()).parquet(f"{path}/documents")

    written_docs = spark.read.schema(schema).parquet(f"{path}/documents")
    parts = written_docs.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    parts.withColumn("part_start", part_start).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`, with filter and projection pushdown."""
    return _with_start_offsets(
        spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/parts")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Like `read_tokens`, but for token offsets in `[start, end)`. Boundary documents are trimmed to the range."""
    parts = spark.read.parquet(f"{path}/parts")
    overlapping_parts = parts.where(
        (col("part_start") < end) & (col("part_start") + col("part_tokens") > start)
    )
    first, last = overlapping_parts.agg(F.min("part"), F.max("part")).first()
    documents = _with_start_offsets(
        spark.read.parquet(f"{path}/documents").where(col("part").between(first, last)),
        overlapping_parts,
    )
    clipped_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(end)) - clipped_start
    ids = F.slice(
        "token_ids", (clipped_start - col("start") + 1).cast("int"), length.cast("int")
    )
    return documents.where(length > 0).withColumns(
        {"start": clipped_start, "n_tokens": length, "token_ids": ids}
    )


def _with_start_offsets(documents: DataFrame, parts: DataFrame) -> DataFrame:
    # `parts` has one row per write task, so it is small enough to broadcast.
    joined = documents.join(broadcast(parts), "part")
    start = col("part_start") + col("start_in_part")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


class Encoder:
    """Encodes texts with the `tokenizers` library.

    If the tokenizer discards whitespace, a word's ids do not depend on context, so they are cached by the word's
    64-bit hash and only cache misses are tokenized. Any other tokenizer is called on the full texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_end = None
        if self._drops_white_space():
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._word_end = self._tokenizer.token_to_id("\n")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text bounds."""
        if self._word_end is None:
            return self._ask_library(texts.to_pylist())
        if (
            len(self._hashes) > _REMEMBERED_WORDS
            or len(self._ids) > 8 * _REMEMBERED_WORDS
        ):
            self._forget()
        words = tokenize_whitespace(texts)
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        word_idx = np.empty(len(hashes), np.int64)
        word_idx[inverse] = np.arange(len(inverse))
        is_new = find(hashes, self._hashes) < 0
        spans = zip(
            words.starts[word_idx[is_new]].tolist(),
            words.ends[word_idx[is_new]].tolist(),
        )
        self._learn(hashes[is_new], [words.buffer[start:end] for start, end in spans])

        packed_spans = self._places[np.searchsorted(self._hashes, hashes)][inverse]
        lengths = packed_spans & 0xFFFFFFFF
        return (
            self._ids[concat_ranges(packed_spans >> 32, lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        """Reset the word cache.

        `_places` aligns with the sorted `_hashes`. Each entry packs a word's offset into `_ids` (high 32 bits) and
        its token count (low 32 bits).
        """
        self._hashes, self._places, self._ids = (
            np.empty(0, np.uint64),
            np.empty(0, np.int64),
            np.empty(0, np.int32),
        )

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        batches = (
            b"\n".join(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, _ = self._ask_library([batch.decode() + "\n" for batch in batches])
        is_end = ids == self._word_end
        bounds = np.append(0, np.flatnonzero(is_end) - np.arange(len(words)))
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._places = np.insert(
            self._places,
            insert_idx,
            len(self._ids) + bounds[:-1] << 32 | np.diff(bounds),
        )
        self._ids = np.append(self._ids, ids[~is_end])

    def _ask_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_bounds(
            [len(text_ids) for text_ids in ids]
        )

    def _drops_white_space(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        spaces = WHITE_SPACE.decode()
        added_token_text = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if pre_tokenizer is None or any(space in added_token_text for space in spaces):
            return False
        test_words = ["a", "b", "1", "2", "!", "?", "é"]
        expected_ids = self._ask_library(test_words)[0]
        return all(
            len(pre_tokenizer.pre_tokenize_str(space.join(test_words)))
            == len(test_words)
            and np.array_equal(
                self._ask_library([space.join(["", *test_words, "", ""])])[0],
                expected_ids,
            )
            for space in spaces
        )
