"""Spelling variants: words one edit apart, found by walking a trie of all words level by level.

The trie is a table of edges (node, letter), where a node is the letters read so far. Every
word stands at the nodes along its own path and leaves it by one edit: another letter, or one
more. From then on it follows the edges that spell the rest of it. All words take a step
together, as one join of the states (word, node, letters left) with the edges of that depth,
and a state that runs out of letters where a word ends has found a neighbour.

Near the root almost every letter has an edge, so leaving the path there would make many
states that die soon after. The words are therefore also read backwards: an edit in the first
half of a word is one in the second half of the reversed word, and only those are followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import frugal, mix
from quarry.session import saved

# Longest word that walks the trie, which takes a join for each letter; longer ones meet by hashes.
TRIE_LETTERS = 40
# Levels of the trie that one job walks before it saves the states.
LEVELS_A_JOB = 4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def latin_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Every maximal run of at least `min_length` Latin letters in whole texts, as rows doc_id, word.

    A-Z become a-z, other letters stay as they are. A null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return (docs.select("doc_id", F.explode(runs).alias("word"))
            .select("doc_id", F.translate("word", _UPPER, _UPPER.lower()).alias("word")))


def _fits(size: Column) -> Column:
    """Whether a word of `size` letters lies beyond the edge."""
    return F.getbit("sizes", size) == 1


def _trie_pairs(words: DataFrame) -> DataFrame:
    """Pairs a, b of words of up to TRIE_LETTERS letters that differ by one edit, some of them twice."""
    spark = words.sparkSession
    size = F.char_length("letters")
    ways = (words.filter(F.char_length("word") <= TRIE_LETTERS)
            .select("word", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"))
            .select("back", F.when(F.col("back") == 1, F.reverse("word")).otherwise(F.col("word")).alias("letters")))
    ways = saved(ways.withColumn("size", size).withColumn("half", F.expr("cast((size + back) div 2 as int)")), "spelling-words")
    # Edges above the middle of all words that could be reached are never walked.
    edges = saved(
        ways.select("*", F.explode(F.expr("sequence(cast((size - 1 + back) div 2 as int), size - 1)")).alias("depth"))
        .groupBy("depth", "back", F.expr("left(letters, depth)").alias("node"), F.expr("substring(letters, depth + 1, 1)").alias("letter"))
        .agg(F.expr("bit_or(shiftleft(1L, size))").alias("sizes"), F.max(F.col("size") == F.col("depth") + 1).alias("ends")), "spelling-edges")
    low, high = edges.agg(F.coalesce(F.min("depth"), F.lit(0)), F.coalesce(F.max("depth"), F.lit(0))).first()
    states = spark.createDataFrame([], "back int, letters string, node string, rest string")
    for depth in range(low, high + 1):
        here = edges.filter(F.col("depth") == depth).drop("depth")
        own = ways.filter((F.col("half") <= depth) & (F.col("size") >= depth)).select(
            "back", "letters", "size", F.left("letters", F.lit(depth)).alias("node"), F.expr(f"substring(letters, {depth + 1})").alias("rest"))
        away = own.join(here, ["back", "node"]).filter(F.col("letter") != F.left("rest", F.lit(1)))
        # Replacing is found from the word with the greater letter, a letter too few from the shorter word.
        edits = F.filter(F.array(
            F.struct((_fits(F.col("size")) & (F.col("letter") < F.left("rest", F.lit(1)))).alias("goes"), F.expr("substring(rest, 2)").alias("rest")),
            F.struct(_fits(F.col("size") + 1).alias("goes"), F.col("rest"))), lambda e: e["goes"])
        away = away.withColumn("edit", F.explode(edits)).withColumn("rest", F.col("edit.rest"))
        # A state without letters left has arrived; it has no edge to follow and is passed on.
        going = states.withColumn("letter", F.left("rest", F.lit(1))).join(here, ["back", "node", "letter"], "left").filter(
            (F.col("rest") == "") | _fits(depth + F.char_length("rest")))
        going = going.withColumn("ends", (F.col("rest") == "") | F.col("ends")).withColumn("rest", F.expr("substring(rest, 2)"))
        states = (away.select("back", "letters", F.concat("node", "letter").alias("node"), "rest", "ends")
                  .union(going.select("back", "letters", F.concat("node", "letter"), "rest", "ends"))
                  .filter("rest != '' or ends").drop("ends"))
        if (depth - low) % LEVELS_A_JOB == LEVELS_A_JOB - 1:
            states = saved(states, "spelling-states")
    forwards = [F.when(F.col("back") == 1, F.reverse(c)).otherwise(F.col(c)).alias(name) for c, name in (("letters", "a"), ("node", "b"))]
    return states.filter("rest = ''").select(*forwards)


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word a hash of its text without each letter in turn, and of its whole text (at -1)."""
    for batch in batches:
        for key, word in zip(batch.column("id"), batch.column("word")):
            codes = np.frombuffer(word.as_py().encode("utf-32-le"), np.uint32).astype(np.uint64)
            powers = np.full(len(codes), _BASE)
            powers[0] = 1
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes) * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)])
            hashes = np.concatenate([sums[-1:], sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(hashes), key.as_py())), pa.array(np.arange(-1, len(codes), dtype=np.int32)),
                 pa.array(hashes.view(np.int64))], ["id", "at", "hash"])


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs a, b one edit apart of which a word has more than TRIE_LETTERS letters: their texts
    without one letter are equal, or one of them is the other's whole text."""
    words = words.filter(F.char_length("word") >= TRIE_LETTERS).select(F.xxhash64("word").alias("id"), "word")
    cuts = words.mapInArrow(frugal(_shortened), "id long, at int, hash long")
    one, two = cuts.select(F.col("id").alias("i"), "at", "hash"), cuts.select(F.col("id").alias("j"), "at", "hash")
    replaced = one.filter("at >= 0").join(two.filter("at >= 0"), ["at", "hash"]).filter("i < j")
    longer = one.filter("at >= 0").drop("at").join(two.filter("at < 0").drop("at"), "hash")
    return (replaced.select("i", "j").union(longer.select("i", "j")).distinct()
            .join(words.toDF("i", "a"), "i").join(words.toDF("j", "b"), "j")
            .filter((F.greatest(F.char_length("a"), F.char_length("b")) > TRIE_LETTERS) & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "b"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word of `forms` (word, form) leads to. Every pass doubles the steps taken."""
    links = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while not links.join(links.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return links


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the distinct words of `words` (a row for each time a `word` is used) by spelling.

    Words of at least `min_length` letters and `min_count` uses (n) take part. Two are near if one
    inserted, deleted or replaced letter makes them equal. A word's form is its most used near
    word (ties: the first in code-point order) if that is used at least `ratio` times as often.
    Returns word, form, root (where the forms lead, the word itself if it has none), n, n_near and
    form_n. Null words are left out; an empty table gives an empty result.
    """
    words = saved(words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                  .filter(F.col("n") >= min_count), "spelling-counts")
    pairs = _trie_pairs(words).union(_long_pairs(words)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")
    best = (both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    is_form = -F.col("best.col1") >= F.col("n") * ratio
    found = saved(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.col1")).alias("form_n")), "spelling-forms")
    return (found.join(_roots(found.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
