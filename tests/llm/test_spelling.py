"""Near words and their forms equal those that comparing all words finds."""

from __future__ import annotations

import random

from tests.llm.rows import documents
from warehouse_kit.llm import spelling


def near(a, b):
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        around = [other for other in counts if near(word, other)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        rows[word] = len(around)
    out = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, rows[word], counts.get(forms[word])))
    return sorted(out)


def found(spark, rows):
    return sorted(map(tuple, spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long, head string")).collect()))


def test_equals_comparing_all_words(spark):
    # Made-up words of few letters, so that many are near and letters repeat.
    pick = random.Random(3)
    counts = {"".join(pick.choices("abé", k=pick.randint(1, 7))): 2 ** pick.randint(0, 12) for _ in range(400)}
    assert found(spark, [(w, n, "x") for w, n in counts.items()]) == expected(counts)


def test_chains_of_forms_end_at_one_root(spark):
    counts = {"abcdefghijkl"[:k] + "z" * (12 - k): 3 ** k for k in range(1, 13)}
    rows = found(spark, [(w, n, None) for w, n in counts.items()])
    assert rows == expected(counts) and {row[2] for row in rows} == {"abcdefghijkl"}


def test_counts_words_of_whole_texts(spark):
    texts = ["Hello hello, HELLO!", None, "", "tiny tiny tiny", "Élanée élanée " * 2, "aaaaa1aaaaa_aaaaa", "x" * 100_000, "twice twice", "×aaaaß÷ " * 3]
    got = {r.word: r.n for r in spelling.count_words(documents(spark, texts)).collect()}
    # A-Z alone are lowered; the signs × and ÷ lie within the range of letters.
    assert got == {"hello": 3, "aaaaa": 3, "×aaaaß÷": 3}


def test_null_repeated_and_no_words(spark):
    assert found(spark, [(None, 5, None), ("words", 2, None), ("words", 2, None), ("word", 1, None)]) == [
        ("word", "words", "words", 1, 1, 4), ("words", None, "words", 4, 1, None),
    ]
    assert found(spark, []) == []


def test_only_words_with_shared_parts_are_compared_and_shuffled_once(spark, monkeypatch):
    tables, stored = {}, spelling.stored

    def keep(df, name):
        tables[name] = stored(df, name)
        return tables[name]

    monkeypatch.setattr(spelling, "stored", keep)
    words = stored(spark.createDataFrame([("abcdef", 9), ("abcdxf", 1), ("ghijkl", 5), ("mnopqr", 5)], "word string, n long"), "words")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_words = spelling.near_words(words)
        assert sorted(map(tuple, near_words.collect())) == [("abcdef", 9, "abcdxf", 1), ("abcdxf", 1, "abcdef", 9)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert {row.word for row in tables["spelling-pairs"].collect()} == {"abcdef", "abcdxf"}
    assert "ReusedExchange" in near_words._jdf.queryExecution().executedPlan().toString()
