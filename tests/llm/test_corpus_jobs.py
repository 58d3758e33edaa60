"""The corpus jobs against brute force, exact sums and held-out rows, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import (
    components,
    decontamination,
    html_text,
    line_dedup,
    mixing,
    near_duplicates,
    perplexity,
    quality,
    sharding,
    tool_calls,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ne ru sa ti vo be du".split()
# Extra columns carry names that the jobs use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, label int, found string, gone long"


def sentence(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def corpus():
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(5, 120)) + "\n" + sentence(rng, 12) for _ in range(60)]
    long = sentence(rng, 30_000)
    near = texts[0].split(" ")
    near[-1] += "x"
    texts += [texts[0], " ".join(near), long, long, "", None, " \n\t ", "one", "one", "two words"]
    rows = [(i, t, ["en", "de", None][i % 3], [None, "a", "b", "c"][min(i % 7, 3)], 0, 1, 2, "x", 3) for i, t in enumerate(texts)]
    return rows + [rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4).cache()


def count_words(text):
    return len(WORD.findall(text or ""))


def test_sharding(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == len(corpus())
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    size = Counter()
    for r in rows:
        assert r["shard_size"] == len((r["text"] or "").encode()) + 8
        size[r["shard"]] += r["shard_size"]
    assert max(size.values()) - min(size.values()) <= max(r["shard_size"] for r in rows) * 2


def test_mixing_takes_each_target_to_the_word(docs):
    placed, spans = mixing.mix_sources(docs, block_words=16)
    taken = {(r[0], r[1]): r[2] for r in spans.groupBy("source_no", "start").agg(F.sum("n_words")).collect()}
    by_source, wanted = Counter(), {}
    for r in placed.collect():
        got = taken.get((r["source_no"], r["start"]), 0) if r["size"] else 0
        assert got <= mixing.MAX_REPEATS * r["size"]
        by_source[r["source"]] += got
        wanted[r["source"]] = r["target"]
    assert {s: round(t) for s, t in wanted.items()} == dict(by_source)
    assert abs(sum(wanted.values()) - sum(count_words(r[1]) for r in corpus())) < 1e-6 * sum(wanted.values())


def test_mixed_texts_hold_the_words_taken(docs):
    _, spans = mixing.mix_sources(docs, block_words=16)
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert sum(count_words(r["text"]) for r in mixed.collect()) == spans.agg(F.sum("n_words")).first()[0]


def shingles(text):
    words = WORD.findall((text or "").lower())
    runs = [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))]
    return Counter(runs)


def test_near_duplicates_match_brute_force(docs):
    rows = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    texts = {r[0]: shingles(r[1]) for r in corpus()}
    for a, x in texts.items():
        for b, y in texts.items():
            either = sum((x | y).values())
            alike = a == b or (either > 0 and sum((x & y).values()) >= 0.8 * either)
            assert alike == (rows[a] == rows[b]), (a, b)


def test_edited_copies_match_brute_force(spark, monkeypatch):
    """Copies of one text that are linked with few others, compared in several blocks."""
    monkeypatch.setattr(components, "BLOCK_NODES", 7)
    rng = random.Random(11)
    original = sentence(rng, 90).split(" ")
    rows = []
    for i in range(80):
        copy = list(original)
        for place in rng.sample(range(0, 90, 9), rng.randint(1, 5)):
            copy[place] = rng.choice(["ziz", "zoz"])
        rows.append((i, " ".join(copy)))
    made = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = {r["doc_id"]: r["class_id"] for r in made.collect()}

    texts, wanted = {i: shingles(text) for i, text in rows}, {i: i for i, _ in rows}
    for a, x in texts.items():
        for b, y in texts.items():
            if sum((x & y).values()) >= 0.8 * sum((x | y).values()):
                low, high = sorted((wanted[a], wanted[b]))
                wanted = {i: low if w == high else w for i, w in wanted.items()}
    assert classes == wanted
    assert 1 < len(set(wanted.values())) < len(rows)


def test_rule_counts_match_a_plain_reading(docs):
    for r in perplexity.judge_documents(docs).collect():
        text = dict((x[0], x[1]) for x in corpus())[r["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_perplexity_rejects_garbled_text(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 80), "en") for i in range(200)]
    rows.append((200, "".join(rng.choices("qwxzj#%&0123 ", k=900)), "en"))
    kept = {r["doc_id"]: r["kept"] for r in perplexity.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(200) and all(kept.values())


def test_copies_do_not_open_the_perplexity_band(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 80), "en") for i in range(200)]
    rows += [(200 + i, rows[0][1], "en") for i in range(100)]
    # Random letters, made up to stand for garbled text.
    rows += [(300 + i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80)), "en") for i in range(5)]
    judged = perplexity.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    kept = {r["doc_id"] for r in judged.filter("kept").collect()}
    assert not kept & set(range(300, 305)) and len(kept & set(range(1, 200))) >= 190


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words, toxic = sentence(rng, 60).split(" "), i % 4 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["gruffle", "snarvik"]) + rng.choice(SYLLABLES)
        rows.append((i, " ".join(words), int(toxic)))
    rows.append((600, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


def test_toxicity_on_held_out_rows(labelled):
    scored = toxicity.score_documents(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    rows = scored.join(labelled.select("doc_id", "toxic"), "doc_id").collect()
    assert len(rows) == 601 and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and r["toxic"] is not None]
    assert sum(r["predicted"] == r["toxic"] for r in held) >= 0.95 * len(held)


def test_sparse_sites_lean_on_the_average(labelled):
    docs = labelled.withColumn("lang", F.lit("en")).withColumn("source", F.when(F.col("doc_id") > 0, F.col("toxic").cast("string")))
    labels = labelled.select("doc_id", (1 - F.col("toxic")).alias("quality"))
    rows = {r["doc_id"]: r for r in quality.score_quality(docs, labels).collect()}
    assert len(rows) == 601
    assert rows[4]["site_prior"] < rows[0]["site_prior"] < rows[1]["site_prior"]
    right = [r["rejected"] == (i % 4 == 0) for i, r in rows.items() if i < 600]
    assert sum(right) >= 0.9 * len(right)


def test_benchmark_items_are_found(spark, docs):
    rng = random.Random(3)
    items = [(0, sentence(rng, 30)), (1, sentence(rng, 18)), (2, "too short"), (3, None)]
    changed = items[0][1].split(" ")
    changed[-1] = "other"
    planted = [(900, f"{sentence(rng, 40)} {items[0][1]} {sentence(rng, 9)}"), (901, " ".join(changed)), (902, items[1][1].upper())]
    extra = spark.createDataFrame(planted, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_items(docs.select("doc_id", "text").union(extra), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(900, 0), (901, 0), (902, 1)}
    assert next(r["at"] for r in found if r["doc_id"] == 900) == 40
    assert decontamination.without_benchmark_items(docs, benchmark).count() == docs.count()


def test_one_copy_of_each_line_stays(spark):
    rng = random.Random(4)
    line, other = sentence(rng, 25), sentence(rng, 25)
    rows = [(1, f"{line}\n{other}"), (2, f"{line.upper()}!!\n\nnew line here"), (3, None), (4, ""), (5, line + "\n" + line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = {r["doc_id"]: (r["n_lines"], r["removed"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert removed == {1: (2, []), 2: (2, [0]), 3: (0, []), 4: (0, []), 5: (2, [0, 1])}
    assert {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()}[2] == "\nnew line here"


def test_lines_with_one_changed_word_are_copies(spark):
    rng = random.Random(6)
    lines = [sentence(rng, rng.randint(15, 40)) for _ in range(60)]
    changed = []
    for line in lines:
        words = line.split(" ")
        words[rng.randrange(len(words))] = "other"
        changed.append(" ".join(words))
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(changed))], "doc_id long, text string")
    removed = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs).collect()}
    assert removed == {1: [], 2: list(range(60))}


def test_pages_lose_template_and_furniture(spark):
    page = (
        "<html><body><div class=top>Welcome to the site</div><nav><a>Menu {0}</a></nav><div><h1>Title {0}</h1>"
        "<p>Body&nbsp;&amp;  text\n{0}<p>More<script>x()</script></div><form>Search</form><div class='user-comments'>Nice</div>"
    )
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(12)]
    rows += [(12, "http://alone.example", "<article><p>a<br>b</p></article><p>outside"), (13, None, None), (14, "x", "<<<")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3\n\nBody & text 3\n\nMore"
    assert got[12] == "a b" and got[13] == "" and len(got) == 15


def test_template_does_not_hang_on_one_page(spark):
    """The first page of the host is an error page without the notice that all others show."""
    page = "<body><div class=top>Open all week</div><h1>Title {0}</h1><div class=text>Body {0}</div></body>"
    rows = [("h", 0, "<body><h1>Not found</h1></body>")] + [("h", i, page.format(i)) for i in range(1, 20)]
    outlines = html_text.page_blocks(spark.createDataFrame(rows, "host string, at long, html string"))
    path, text, _ = next(html_text.blocks(html_text.parse(page)))
    assert [r["template"] for r in html_text.host_templates(outlines).collect()] == [[html_text._key(path, text)]]


def test_tool_calls(spark):
    calls = [
        (1, 1, "b", "add", '{"y": 2, "x": 1}', ["a"]),
        (1, 2, "a", "add", '{"x": "1"}', []),
        (1, 3, "c", "none", "{}", ["d"]),
        (1, 4, "d", "add", "{x", ["c"]),
        (None, 5, None, None, None, None),
    ]
    results = [(1, 9, "a", "later"), (1, 6, "a", "3"), (1, 7, "zz", "lost")]
    parameters = [("add", "x", "integer", True), ("add", "y", "number", True)]
    rows = tool_calls.format_tool_calls(
        spark.createDataFrame(calls, tool_calls.CALL_SCHEMA),
        spark.createDataFrame(results, tool_calls.RESULT_SCHEMA),
        spark.createDataFrame(parameters, tool_calls.PARAMETER_SCHEMA),
    ).collect()
    got = {r["call_id"]: (r["step"], r["problems"], r["record"]) for r in rows}
    assert len(rows) == 5
    assert got["a"] == (0, ["missing y", "mistyped x"], '{"arguments":{"x":"1"},"call_id":"a","result":"3","tool":"add"}')
    assert got["b"] == (1, ["no result"], '{"arguments":{"x":1,"y":2},"call_id":"b","tool":"add"}')
    assert got["c"][:2] == (None, ["unknown tool", "no result", "no order"])
    assert got["d"][1][0] == "unreadable arguments"


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert sharding.shard_documents(none, 4).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert line_dedup.repeated_lines(none).count() == 0
    assert perplexity.judge_documents(none).count() == 0
    assert toxicity.score_documents(none, labels).count() == 0
    assert toxicity.score_documents(docs, labels).count() == docs.count()
    assert quality.score_quality(none, labels).count() == 0
    assert decontamination.find_benchmark_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
