"""Rearranged documents: exact round trips, and cuts against a plain reading of the rules."""

from __future__ import annotations

import hashlib
import re

from reviewlens.llm import fill_middle

TEXTS = [
    "a\nb\nc", "a\nb\n", "\n", "\n\n\n", "one line", "", None, "ends in <\nS>\n<S\n", "holds <M> a mark", "é\nü ñ\n\r\n中", "x\n" * 30_000, "a\nb\nc",
]


def expected(doc_id, text, rearranged, suffix_first):
    """Form, output, and characters of prefix and middle."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rearranged:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_round_trips(spark):
    texts = [t for t in TEXTS for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string").repartition(3)
    for rearranged, suffix_first in ((100, 50), (60, 0)):
        outputs = fill_middle.fill_in_middle(docs, rearranged, suffix_first)
        rows = {r["doc_id"]: r for r in outputs.collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            *told, output = expected(i, text or "", rearranged, suffix_first)
            r = rows[i]
            assert [r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]] == [*told, output]
            assert r["sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert {r["doc_id"]: r["text"] for r in fill_middle.restore_texts(outputs).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb")], "doc_id long, text string")
    assert len(fill_middle.fill_in_middle(docs).distinct().collect()) == 1
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(docs.limit(0))).count() == 0
