"""Repeated passages go, first copies and all other text stay."""

from __future__ import annotations

import random

from tests.llm.rows import documents, words
from warehouse_kit.llm import span_dedup


def said(start, sentences, n=8):
    return " ".join(words(start + 100 * i, n) + "." for i in range(sentences))


def cleaned(spark, texts):
    return {r.doc_id: r.text for r in span_dedup.remove_repeats(documents(spark, texts)).collect()}


def test_sentences_put_together_are_the_text():
    for text in ["", "a", "A b. C d! E?\n\nF 1.5 g...  h\n", "\n\n", ". . .", "x" * 10_000, "é.\x0bü"]:
        assert "".join(span_dedup.sentences(text)) == text


def test_only_later_copies_of_a_passage_go(spark):
    passage = said(0, 7)
    texts = [f"{said(10_000 * i, 3)} {passage} {said(10_000 * i + 5_000, 3)}" for i in range(1, 30)]
    out = cleaned(spark, texts)
    assert out[0] == texts[0]
    assert all(out[i] == texts[i].replace(f"{passage} ", "") for i in range(1, 29))


def test_one_long_sentence_short_repeats_and_copies(spark):
    long = words(0, 55) + "."
    texts = [f"Start here. {long} End one.", f"Other start. {long.upper()} End two.", "Start here. End one.", "Start here. End one.", long]
    assert list(cleaned(spark, texts).values()) == [texts[0], "Other start. End two.", texts[2], texts[2], ""]


def test_short_last_sentences_of_a_passage_go(spark):
    passage = " ".join(words(start, n) + "." for start, n in [(0, 30), (100, 30), (200, 15)])
    texts = [f"{passage} {said(1_000, 3)}", f"{said(2_000, 2)} {passage} {said(3_000, 3)}", passage]
    assert list(cleaned(spark, texts).values()) == [texts[0], f"{said(2_000, 2)} {said(3_000, 3)}", ""]


def test_repeats_within_a_text_keep_their_first_run(spark):
    passage = said(0, 4)
    text = f"{passage} {said(5_000, 2)} {passage}"
    assert cleaned(spark, [text])[0] == f"{passage} {said(5_000, 2)} "
    assert cleaned(spark, ["go on now. " * 100])[0].count("go") == 7


def test_null_empty_and_repeated_rows(spark):
    assert cleaned(spark, [None, ""]) == {0: None, 1: ""}
    twice = documents(spark, [said(0, 9)]).unionByName(documents(spark, [said(0, 9)]))
    assert [r.text for r in span_dedup.remove_repeats(twice).collect()] == [said(0, 9)] * 2
    assert span_dedup.remove_repeats(documents(spark, [])).count() == 0


def covered(texts):
    """Sentences in a run of enough words that also stands before, found by comparing all runs."""
    pieces = [[" ".join(p.lower().split()) for p in span_dedup.sentences(t)] for t in texts]
    firsts, gone = {}, {i: set() for i in range(len(texts))}
    for i, said_here in enumerate(pieces):
        for start in range(len(said_here)):
            for end in range(start + 1, len(said_here) + 1):
                run = " ".join(said_here[start:end])
                n = len(run.split())
                if n >= span_dedup.RUN_WORDS:
                    first = firsts.setdefault(run, (i, start, end))
                    if first != (i, start, end):
                        gone[i].update(range(max(start, first[2]) if first[0] == i else start, end))
    return {i: sorted(g) for i, g in gone.items()}


def test_equals_comparing_all_runs(spark):
    # Texts made up from few sentences of several lengths, so that runs repeat within and across them.
    pick = random.Random(5)
    known = [words(100 * k, pick.choice([3, 8, 15, 25]), "v") + "." for k in range(25)]
    texts = [" ".join(pick.choices(known, k=pick.randint(0, 9))) for _ in range(60)] + [" ".join(known[:4])] * 40
    docs = documents(spark, texts).repartition(5)
    got = {r.doc_id: r.removed for r in span_dedup.remove_repeats(docs).collect()}
    assert got == covered(texts)
