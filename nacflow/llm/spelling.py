"""Spelling variants of words, grouped by PartEnum signatures.

The letters of a word, each as often as it occurs, are a binary vector; one
inserted, deleted or replaced letter changes at most two of its places.  The
alphabet is dealt into PARTS parts.  Two changes touch two parts at most, so
near words agree on the rest for some choice of two parts to leave out: every
choice gives a signature, and near words share one.  As one edit also leaves
the first or the last half of a word alone, each signature is joined with
either half and the length of the shorter word, which keeps chance partners
few.  Partners are verified by their edit distance inside the join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nacflow.session import materialize

PARTS = 3
#: Places of the vector that one edit changes at most.
CHANGED = 2
#: Letters by how common they are in European languages, so that parts dealt in turn weigh alike.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))
LETTER = "[A-Za-zÀ-ÿ]"
MIN_CHARS, MIN_COUNT = 6, 5
#: A word is a form of a near one that occurs at least so many times as often.
FORM_RATIO = 5


def word_counts(df: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for runs of at least ``min_chars`` Latin letters that occur ``min_count`` times or more.

    Only A-Z are lower-cased.
    """
    low = F.translate(F.col(f"`{text_col}`"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = df.select(F.explode(F.regexp_extract_all(low, F.lit(f"{LETTER}{{{min_chars},}}"), F.lit(0))).alias("word"))
    return runs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def signatures(word: Column, letters: Column, shorter: Column) -> list[Column]:
    """The keys of ``word``, with its sorted ``letters``, for pairs whose shorter word has ``shorter`` letters."""
    half = F.floor(shorter / 2).cast("int")
    ends = [F.substring(word, F.lit(1), half), F.right(word, half)]
    left_out = ["".join(LETTERS[i::PARTS] for i in parts) for parts in combinations(range(PARTS), CHANGED)]
    return [F.xxhash64(F.lit(f"{side} {choice}"), shorter, end, F.translate(letters, out, ""))
            for choice, out in enumerate(left_out) for side, end in enumerate(ends)]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of words exactly one edit apart.

    ``words`` has distinct words of two LETTERS at least and their numbers n.
    """
    spelt = words.select("word", "n", F.array_join(F.sort_array(F.split("word", "")), "").alias("letters"))
    word, letters, length = F.col("word"), F.col("letters"), F.length("word")
    index = spelt.select("word", "n", F.explode(F.array(*signatures(word, letters, length))).alias("key"))
    probe = spelt.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(
        *signatures(word, letters, length), *signatures(word, letters, length - 1))).alias("key"))
    # Spark's estimate of the size leaves out that a word has many keys: neither side may be broadcast.
    found = index.join(probe.hint("merge"), (index["key"] == probe["key"]) & (F.col("word") != F.col("near"))
                       & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n").distinct()
    # A longer partner only finds the shorter one, so those pairs are turned round too.
    turned = found.where(F.length("near") > F.length("word")).select(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.union(turned)


def spelling_groups(df: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                    ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word (of equals, the first by code point)
    one edit away, if it occurs at least ``ratio`` times as often; ``root`` is
    where following the forms ends.  Null and empty texts have no words,
    repeated rows count each time, words of any length take part, and other
    columns play no part.
    """
    words = materialize(word_counts(df, text_col, min_chars, min_count), "spelling")
    alone = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    found = near_words(words).union(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(found.select("word", "n", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                                      F.when(is_form, -F.col("best.less")).alias("form_n")), "spelling")
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Each word with the last of its forms.  A round doubles the steps taken; as each form is more
    frequent than the one before, there are few."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = materialize(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            "spelling")
