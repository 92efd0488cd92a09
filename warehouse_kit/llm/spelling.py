"""Grouping spelling variants: words that differ in one letter, found through numbered trie nodes.

All beginnings that words share are numbered, and all such endings.  A word with a gap at some letter is then a
pair of integers: the node before the gap and the node behind it.  Two words with the same pair differ at most in
that letter.  A pair without a gap is a cut of the whole word; a word whose gap meets another one's cut has
one letter more.  At most as many words as there are letters share a gap, so no pair has many words.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored
from warehouse_kit.session import ship_package

#: Letters a word has at least, and how often it occurs in all documents together.
MIN_LETTERS = 5
MIN_COUNT = 3
#: A variant's more common form is at least so many times as frequent.
FORM_RATIO = 2

_WORD = re.compile("[A-Za-zÀ-ÿ]{%d,}" % MIN_LETTERS)
_LOWER = {capital: capital + 32 for capital in range(ord("A"), ord("Z") + 1)}
_HELD_WORDS = 500_000  # different words that a task counts before it hands them on


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n`` of the words of all ``documents`` (``text``) with enough letters and occurrences.

    Words are unbroken runs of Latin letters, with A-Z in lower case.  Null texts have none.
    """

    def scan(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_WORD.findall((text.as_py() or "").translate(_LOWER)))
                if len(counts) > _HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counted = documents.select(F.col("text").cast("string")).mapInArrow(scan, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _numbered(cuts: DataFrame, part: Column, number: str) -> DataFrame:
    """``part, <number>``: a number for each value of ``part`` that several words have, fixed by storing it."""
    shared = cuts.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("words")).where("words > 1")
    return stored(shared.select("part", F.monotonically_increasing_id().alias(number)), "spelling-trie")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: pairs of ``words`` (``word, n``) one inserted, deleted or replaced letter apart.

    Each pair stands there in both directions, once.  ``words`` must be stored and hold each word once.
    """
    head = F.substring("word", F.lit(1), F.col("at"))
    tail = lambda skipped: F.substring("word", F.col("at") + 1 + skipped, F.length("word"))
    cuts = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    # Near words share the nodes on both sides, so a word alone at either of them goes no further.
    heads, tails = _numbered(cuts, head, "before"), _numbered(cuts, tail(0), "behind")
    begun = cuts.join(heads, head == heads["part"]).select("word", "n", "at", "before", F.explode(F.array(F.lit(0), F.lit(1))).alias("skipped"))
    # Leaving out any of several equal letters in a row gives the same word, so only the first one meets cuts:
    # of two gaps (1), or a cut (0) and a first gap (2), the numbers add up to 2 or more.
    letter = lambda k: F.substring("word", F.col("at") + k, F.lit(1))
    gap = F.when(F.col("skipped") == 0, 0).when((F.col("at") == 0) | (letter(0) != letter(1)), 2).otherwise(1)
    pairs = stored(
        begun.where(F.col("at") + F.col("skipped") <= F.length("word")).join(tails, tail(F.col("skipped")) == tails["part"])
        .select("before", "behind", gap.alias("gap"), "word", "n"), "spelling-pairs"
    )
    # Both sides are the same stored table with the same columns and filters, so Spark shuffles it once.
    same = "one.before = other.before and one.behind = other.behind and one.word <> other.word and one.gap + other.gap >= 2"
    return pairs.alias("one").join(pairs.alias("other"), F.expr(same)).select(
        "one.word", "one.n", F.col("other.word").alias("near"), F.col("other.n").alias("near_n")
    )


def spelling_forms(words: DataFrame) -> DataFrame:
    """Every word of ``words`` (``word, n``) with the spelling that it is most likely a variant of.

    ``form`` is the most frequent near word (the first in code-point order of several), if it is at least
    :data:`FORM_RATIO` times as frequent, and ``form_n`` how often it occurs; else both are null.  ``root`` is
    where following the forms ends, ``n_near`` the number of near words.  Rows with a null word are left
    out, rows that repeat a word are added up, and an empty table gives an empty result.
    """
    ship_package(words.sparkSession)
    words = stored(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "spelling-words")
    # The word's own count comes along from the pairs, which thereby need the same columns of both words.
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near", "n")).alias("best")
    )
    enough = -F.col("best.less") >= FORM_RATIO * F.col("best.n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word", F.when(enough, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Every step to a form at least doubles the count, so chains are short; each round follows twice as many steps.
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")),
            "spelling-roots",
        )
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
