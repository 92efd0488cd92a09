"""The similarity join against all pairs of small tables; components against a plain search."""

from __future__ import annotations

import random
import re

from tests.llm.rows import documents, words
from warehouse_kit.llm import components, ngram_join
from warehouse_kit.llm.shingles import shingle_hashes, word_hashes


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def expected(texts):
    sets = [shingles(t) for t in texts]
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    label = smallest_reachable(range(len(texts)), links)
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_word_hashes_split_and_fold_like_the_definition():
    assert len(set(word_hashes("Ab aB\tab\x0bAB É é\x1cx y z").tolist())) == 4
    assert len(word_hashes(None)) == len(word_hashes(" \n ")) == 0
    long = " ".join(f"w{i}" for i in range(200_000))
    assert len(shingle_hashes(long)) == 199_996


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(1, 2), (2, 3), (3, 1), (9, 9)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in components.connected_components(df).collect()}
    want = smallest_reachable({n for link in links for n in link}, links)
    want.pop(9)
    assert got == want
    assert components.connected_components(df.limit(0)).count() == 0


def test_join_equals_all_pairs(spark):
    rng = random.Random(5)
    passage = words(0, 40, "p")
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "a a a a a a a a a", "a a a a a"]
    for group in range(12):
        base = words(1000 * group, rng.choice([12, 60, 150])).split()
        for _ in range(rng.choice([2, 5, 30])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [f"{passage} {words(50_000 + 100 * i, 30)}" for i in range(40)]
    texts += [f"{passage} {words(90_000 + 100 * i, 2)}" for i in range(20)]
    rng.shuffle(texts)
    rows = ngram_join.similar_documents(documents(spark, texts).repartition(6)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts)


def test_links_at_exactly_the_threshold(spark):
    base = words(0, 13)  # nine shingles, of which the longer text has eight more or fewer
    texts = [base, words(0, 12), words(0, 11), words(0, 10), words(100, 5), f"{words(100, 5)} z"]
    rows = ngram_join.similar_documents(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts)


def test_keeps_one_of_each_and_survives_empty_tables(spark):
    docs = documents(spark, [words(0, 30), words(0, 31), words(50, 9), None, None])
    kept = ngram_join.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert ngram_join.similar_documents(documents(spark, [])).count() == 0


def test_rows_that_share_an_id_are_kept_by_their_texts(spark):
    texts = [words(1000 * k, 40) for k in range(5)]
    rows = [(1, texts[0], 5), (1, texts[0], 5), (2, texts[1], 5), (2, texts[0], 5), (None, texts[2], 5), (None, texts[2], 5), (3, texts[3], 5), (4, texts[3], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_shared int")
    kept = ngram_join.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    got = [(r.doc_id, texts.index(r.text)) for r in kept.collect()]
    assert sorted(k for _, k in got) == [0, 1, 2, 3] and {(2, 1), (None, 2), (3, 3)} < set(got)
