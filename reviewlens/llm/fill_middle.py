"""Fill-in-the-middle texts: a document's middle moved behind its end, with marks.

A document is a piece table: descriptors (buffer, start, end) over buffers that
never change, here the text and the marks.  Cutting splits a descriptor, an
arrangement permutes the parts, the inverse permutation restores the document,
and a hash runs over the descriptors.  No text is copied before it is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import table

# The marks of prefix, middle and suffix.  None is part of another or overlaps one.
MARKS = (b"<P>", b"<M>", b"<S>")
# The order in which a form writes prefix (0), middle (1) and suffix (2).
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
SEED = 7
REARRANGED_PERCENT = 100  # of the documents that can be rearranged
SUFFIX_FIRST_PERCENT = 50  # of those, the share with the suffix first

_SCHEMA = "n long, form string, prefix_chars long, middle_chars long, sha256 string, text string"

Descriptor = tuple[bytes, int, int]


def cut(pieces: list[Descriptor], at: int) -> list[Descriptor]:
    """``pieces`` with the last one split ``at`` bytes from its buffer's start."""
    *before, (buffer, start, end) = pieces
    return [*before, (buffer, start, at), (buffer, at, end)]


def arranged(parts: list[Descriptor], form: str) -> list[Descriptor]:
    """Prefix, middle and suffix in the order of ``form``, each behind its mark."""
    return [piece for k in ORDERS[form] for piece in ((MARKS[k], 0, len(MARKS[k])), parts[k])]


def restored(output: bytes, form: str) -> list[Descriptor]:
    """The document that ``form`` has written as ``output``, as descriptors over it."""
    if form == "plain":
        return [(output, 0, len(output))]
    parts, start = [], len(MARKS[ORDERS[form][0]])
    for k in ORDERS[form][1:]:
        end = output.index(MARKS[k], start)
        parts.append((output, start, end))
        start = end + len(MARKS[k])
    parts.append((output, start, len(output)))
    return [parts[ORDERS[form].index(k)] for k in range(3)]


def views(pieces: Iterable[Descriptor]) -> Iterator[memoryview]:
    return (memoryview(buffer)[start:end] for buffer, start, end in pieces)


def digest(pieces: Iterable[Descriptor]) -> str:
    sha = hashlib.sha256()
    for view in views(pieces):
        sha.update(view)
    return sha.hexdigest()


def line_end(text: bytes, lines: int) -> int:
    """The bytes that the first ``lines`` lines of ``text`` take, line ends included."""
    at = 0
    for _ in range(lines):
        at = text.find(b"\n", at) + 1
        if not at:
            return len(text)
    return at


def rearrange(doc_id: object, text: bytes, rearranged: int, suffix_first: int, seed: int) -> tuple:
    """Lines, form, characters of prefix and middle, and the descriptors of the output."""
    pieces = [(text, 0, len(text))]
    n = text.count(b"\n") + (not text.endswith(b"\n") and bool(text))
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or chosen % 100 >= rearranged:
        return n, "plain", None, None, pieces
    for lines in sorted((first % (n + 1), second % (n + 1))):
        pieces = cut(pieces, line_end(text, lines))
    form = "spm" if order % 100 < suffix_first else "psm"
    prefix, middle = (len(str(view, "utf-8")) for view in views(pieces[:2]))
    return n, form, prefix, middle, arranged(pieces, form)


def fill_in_middle(
    docs: DataFrame, rearranged: int = REARRANGED_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT, seed: int = SEED
) -> DataFrame:
    """One row per document: doc_id, ``n`` lines, ``form``, characters of prefix and middle, and the new text with its SHA-256.

    Both cuts fall between lines and depend on ``seed`` and doc_id alone, so
    reruns and repeated rows agree.  ``form`` is ``psm`` or ``spm`` by the order
    of prefix, suffix and middle.  It is ``plain``, the text as it was and both
    counts null, for an empty or null text, one that holds a mark, and all but
    ``rearranged`` percent of the rest.  A null doc_id counts as an empty one.
    Texts are rearranged whole, whatever their length; other columns are not read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                *told, pieces = rearrange(doc_id, text or b"", rearranged, suffix_first, seed)
                rows.append((*told, digest(pieces), b"".join(views(pieces))))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], kind) for kind in kinds]
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "sha256", "text"]
            yield pa.record_batch([batch.column("doc_id"), *columns[:-1], columns[-1].cast(pa.string())], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(write, f"doc_id {kind}, {_SCHEMA}")


def restore_texts(outputs: DataFrame) -> DataFrame:
    """``outputs`` with each ``text`` as it was before its ``form`` was given to it."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist(), strict=True)
            original = pa.array([b"".join(views(restored(text, form))) for text, form in texts], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", original.cast(pa.string()))

    return outputs.mapInArrow(restore, outputs.schema)


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of its new text and of the text restored from that."""
    outputs = fill_in_middle(table(spark, data_dir, "documents"))
    digests = restore_texts(outputs).withColumn("restored_sha256", F.sha2("text", 256))
    return digests.withColumnRenamed("sha256", "output_sha256").drop("text")
