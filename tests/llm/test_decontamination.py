"""Benchmark decontamination against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.rows import documents, words
from warehouse_kit.llm import decontamination as dc

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    have, hit, found = folded(text), set(), set()
    for item, t in items:
        want = folded(t)
        if item is None:
            continue
        for k in range(max(1, len(want) - 12) if want else 0):
            window = want[k:k + 13]
            for at in range(len(have) - len(window) + 1):
                if have[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
    ids = ",".join(sorted(map(str, found)))
    return len(have), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(have)


def tables(spark):
    rng = random.Random(3)
    vocabulary = ["Él", "über", "x1", "the", "of", "and", "Ab", "zz"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(9, text(30)), (10, text(15)), (100, "two words"), (11, None), (12, " . "), (None, "the of"), (9, "again!")]
    passage = items[0][1]
    texts = [
        f"{words(0, 20)} {passage.upper().replace('É', 'é').replace('Ü', 'ü')} {words(50, 9)}", f"{words(0, 900)} two, WORDS {words(9, 3)}",
        passage, "-".join(passage.split()), text(400), None, "", "again", f"{items[1][1]} {items[1][1]}", "two words",
    ]
    return texts, items


def test_matches_a_plain_search(spark, monkeypatch):
    texts, items = tables(spark)
    df, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    want = {i: expected(t, items) for i, t in enumerate(texts)}
    for limit in (dc.AUTOMATON_BYTES, 60):
        monkeypatch.setattr(dc, "AUTOMATON_BYTES", limit)
        rows = dc.contamination_report(dc.find_benchmark_items(df, benchmark)).collect()
        assert {r.doc_id: tuple(r)[1:6] for r in rows} == want


def test_offsets_point_into_the_original_text(spark):
    text = f"Été... {words(0, 3)}  (TWO,\n Words) end"
    row = dc.find_benchmark_items(
        documents(spark, [text]), spark.createDataFrame([(1, "two words")], "item_id long, text string")
    ).first()
    assert [text[a:b] for a, b in row.offsets] == ["TWO,\n Words"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.find_benchmark_items(documents(spark, []), none).count() == 0
    assert dc.contamination_report(dc.find_benchmark_items(documents(spark, ["a b"]), none)).first().contaminated is False
