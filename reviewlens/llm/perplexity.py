"""Quality rules: repetition counts and perplexity bands.

A Kneser-Ney character model counted over the whole corpus gives each document
its perplexity.  Documents far above or below the middle of their language are
rejected: garbled text is too surprising, boilerplate too predictable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.ngrams import count_grams, grams, kneser_ney, probabilities
from reviewlens.llm.tables import stored, table
from reviewlens.llm.text_arrays import chunks, mixed, range_hashes, sums, words

ORDER = 4
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
BAND_SPREADS = 3.0  # quartile distances from the median to either edge of a band
MIN_BAND = 0.1  # bits a character at least between the median and an edge
SHORT_TEXT_BITS = 4.0  # over the root of a text's length: the means of short texts vary more

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The base counts of each text of a chunk."""
    n = len(offsets) - 1
    begins, ends, first = words(data, offsets)
    lead = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=lead[1:])
    in_words = (lead[ends] - lead[begins])

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    stops = np.append(starts[1:], len(data))
    stops -= data[stops - 1] == 0x0A if len(data) else 0
    filled = np.searchsorted(begins, stops) > np.searchsorted(begins, starts)
    starts, stops = starts[filled], stops[filled]
    line_text = np.searchsorted(offsets, starts, "right") - 1
    lines = np.unique(range_hashes(data, starts, stops) + mixed(line_text.astype(np.uint64)), return_index=True)[1]
    n_dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[lines], minlength=n)

    hashes = range_hashes(data, begins, ends)
    at = np.arange(max(len(begins) - REPEAT_WINDOW + 1, 0))
    window_text = np.searchsorted(first, at, "right") - 1
    whole = at + REPEAT_WINDOW <= first[window_text + 1]
    at, window_text = at[whole], window_text[whole]
    keys = range_hashes(hashes, at, at + REPEAT_WINDOW) + mixed(window_text.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    cover = np.zeros(len(begins) + 1, np.int64)
    cover[twice] += 1
    np.subtract.at(cover, twice + REPEAT_WINDOW, 1)
    repeated = np.cumsum(cover[:-1]) > 0
    return {
        "n_words": np.diff(first),
        "word_chars": sums(in_words, first[:-1], first[1:]),
        "n_symbols": sums(_SYMBOL[data], offsets[:-1], offsets[1:]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": sums(repeated, first[:-1], first[1:]),
    }


def corpus_model(docs: DataFrame) -> list:
    """The character model of all texts; at most 2**24 n-grams reach the driver."""
    counted = count_grams(docs.select(F.lit(0).alias("label"), "text"), ORDER).select("gram", "n").toArrow()
    codes, n = (counted.column(c).to_numpy() for c in ("gram", "n"))
    order = np.argsort(codes)
    return kneser_ney(codes[order], n[order], ORDER) if len(codes) else []


def measure(docs: DataFrame, levels: list) -> DataFrame:
    """doc_id, lang, ``text_hash``, the base counts and ``bits``: log2 perplexity a character, null for texts under four bytes."""
    model = docs.sparkSession.sparkContext.broadcast(levels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, data, offsets in chunks(batch.column("text")):
                codes, first = grams(data, offsets, ORDER)
                bits = -np.log2(probabilities(model.value, codes))
                with np.errstate(invalid="ignore"):
                    mean = sums(bits, first[:-1], first[1:]) / np.diff(first)
                parts.append(text_counts(data, offsets) | {"bits": mean})
            if parts:
                columns = [pa.array(np.concatenate([p[c] for p in parts]).astype(np.int64)) for c in _COUNTS]
                bits = pa.array(np.concatenate([p["bits"] for p in parts]), from_pandas=True)
                yield pa.record_batch(
                    [batch.column("doc_id"), batch.column("lang"), batch.column("text_hash"), *columns, bits],
                    names=["doc_id", "lang", "text_hash", *_COUNTS, "bits"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang string, text_hash long, {', '.join(f'{c} long' for c in _COUNTS)}, bits double"
    texts = docs.select("doc_id", F.col("lang").cast("string"), F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(score, schema)


def judge_documents(docs: DataFrame) -> DataFrame:
    """The base counts of every document, ``base_failed``, its perplexity, its language's band and ``kept``.

    Texts are read whole; a null text has no words and fails the base rules.  A
    null language is a language of its own.  Bands are set by distinct texts.  Repeated rows are judged alike; an
    empty table gives an empty result.
    """
    measured = stored(measure(docs, corpus_model(docs)), "perplexity")
    # Many copies of one text would pull a quartile to it and open the band.
    distinct = measured.groupBy("lang", "text_hash").agg(F.min("bits").alias("bits"))
    quartiles = distinct.groupBy("lang").agg(F.percentile_approx("bits", [0.25, 0.5, 0.75], 10_000).alias("q"))
    reach = F.greatest(BAND_SPREADS * (F.col("q")[2] - F.col("q")[0]), F.lit(MIN_BAND))
    bands = stored(
        quartiles.select(
            F.col("lang").alias("band_lang"), (F.col("q")[1] - reach).alias("lowest"), (F.col("q")[1] + reach).alias("highest")
        ),
        "perplexity-bands",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    slack = SHORT_TEXT_BITS / F.sqrt(F.greatest(F.col("word_chars") + F.col("n_words"), F.lit(1)))
    in_band = F.coalesce(F.col("bits").between(F.col("lowest") - slack, F.col("highest") + slack), F.lit(True))
    return (
        measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & in_band)
        .select("doc_id", *_COUNTS, "base_failed", "kept", "lang", "bits", "lowest", "highest")
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' counts and verdict for every document."""
    return judge_documents(table(spark, data_dir, "documents"))
