"""Token counts of whole texts, as a byte-level BPE tokenizer gives them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import table
from reviewlens.llm.text_arrays import chunks
from reviewlens.llm.token_transducer import TokenCounter, load_counter

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
ROWS = 256  # texts whose pieces are held at once


def text_tokens(texts: pa.Array, counter: TokenCounter) -> np.ndarray:
    """Tokens of each text.  An added token inside a text counts as one and parts the text around it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    parts, lengths = texts, np.ones(len(texts), np.int64)
    if counter.added:
        pattern = "|".join(re.escape(token) for token in sorted(counter.added, key=len, reverse=True))
        if pc.any(pc.match_substring_regex(texts, pattern)).as_py():
            split = pc.split_pattern_regex(texts, pattern)
            parts, lengths = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
    runs = (parts.slice(at, ROWS) for at in range(0, len(parts), ROWS))
    counted = [counter.count(data.tobytes(), offsets[1:]) for run in runs for _, data, offsets in chunks(run)]
    total = np.concatenate([[0], *counted]).cumsum()
    ends = lengths.cumsum()
    return total[ends] - total[ends - lengths] + lengths - 1


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these exceed ``limit``.

    ``tokenizer_path`` is read where the job is started; the vocabulary goes to
    the executors as a broadcast.  Repeated rows each have their row.  A null
    text counts as an empty one, with no tokens; texts may have any length.
    Only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_counter(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = text_tokens(batch.column("text"), shared.value)
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, with a mark on those that exceed the model's window.

    ``tokenizer_dir`` defaults to the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return count_tokens(table(spark, data_dir, "documents"), path)
