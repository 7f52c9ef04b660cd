"""License scan: which license notices a text carries, and where.

Every run of three words is joined with the same runs of known notices. Matches
vote for the diagonal they lie on (position in the text less position in the
notice). A verbatim notice fills one diagonal; an edited one is spread over
neighbouring diagonals, which are merged before its share of the notice counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words are runs of digits, letters a-z and non-ASCII characters.
WORD = r"([0-9a-z\x{80}-\x{10FFFF}]+)"

# Phrases that name a license by themselves, by label.
PHRASES = {
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
    "mit": "under the mit license",
}

# Notices that may be quoted with small changes, by label. A version at the end must be exact.
NOTICES = {
    "agpl-3": "gnu affero general public license version 3",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in "
                "compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "cc-by-sa": "creative commons attribution sharealike",
    "gpl-2": "gnu general public license version 2",
    "gpl-3": "gnu general public license version 3",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "lgpl-2.1": "gnu lesser general public license version 2 1",
    "lgpl-3": "gnu lesser general public license version 3",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

# What follows `SPDX-License-Identifier:` in the first lines of a source file, by label.
IDENTIFIERS = {
    "agpl-3": ["AGPL-3.0"],
    "apache-2": ["Apache-2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "cc-by-nc": ["CC-BY-NC"],
    "cc-by-sa": ["CC-BY-SA"],
    "gpl-2": ["GPL-2.0"],
    "gpl-3": ["GPL-3.0"],
    "isc": ["ISC"],
    "lgpl-2": ["LGPL-2.0"],
    "lgpl-2.1": ["LGPL-2.1"],
    "lgpl-3": ["LGPL-3.0"],
    "mit": ["MIT"],
    "mpl-2": ["MPL-2.0"],
}

# The file header of the GNU licenses, and the name and version that it has by label. These two
# must be quoted exactly, as the headers are the same otherwise.
HEADER = ("is free software you can redistribute it and or modify it under the terms of the {} as published by the free "
          "software foundation either {} of the license")
HEADERS = {
    "agpl-3": ("gnu affero general public license", "version 3"),
    "gpl-2": ("gnu general public license", "version 2"),
    "gpl-3": ("gnu general public license", "version 3"),
    "lgpl-2": ("gnu library general public license", "version 2"),
    "lgpl-2.1": ("gnu lesser general public license", "version 2 1"),
    "lgpl-3": ("gnu lesser general public license", "version 3"),
}

RUN = 3


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case.

    `lower` also turns the Kelvin sign into an ASCII k, so that is replaced first;
    no other character outside A-Z becomes ASCII letters alone.
    """
    return F.regexp_extract_all(F.lower(F.replace(text, F.lit("K"), F.lit("Å"))), F.lit(WORD), F.lit(1))


def _run(array: str, at: str) -> list[Column]:
    return [F.expr(f"get({array}, {at} + {i})") for i in range(RUN)]


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str],
                  headers: dict[str, tuple[str, str]], identifiers: dict[str, list[str]]) -> DataFrame:
    """One row per run of words in a phrase, notice, header or identifier: template, label, is_phrase, n_runs, needed
    (places of the runs that must occur), at, run, key."""
    texts = [(k, True, v, []) for k, v in phrases.items()]
    texts += [(k, False, v, [len(v.split()) - RUN] if v[-1].isdigit() else []) for k, v in notices.items()]
    # These are so short that the share of runs asked for is all of them.
    texts += [(k, False, f"SPDX-License-Identifier: {v}", []) for k, names in identifiers.items() for v in names]
    for label, (name, version) in headers.items():
        text = HEADER.format(name, version)
        exact = [" ".join(part.split()[:RUN]) for part in (name, f"{version} of")]
        texts.append((label, False, text, [len(text[:text.index(run)].split()) for run in exact]))
    rows = [(i, *row) for i, row in enumerate(texts)]
    return (spark.createDataFrame(rows, "template int, label string, is_phrase boolean, text string, needed array<int>")
            .withColumn("w", words(F.col("text"))).withColumn("n_runs", F.size("w") - (RUN - 1))
            .select("template", "label", "is_phrase", "n_runs", "needed", "w", F.explode(F.expr("sequence(0, n_runs - 1)")).alias("at"))
            .select("template", "label", "is_phrase", "n_runs", "needed", "at",
                    F.concat_ws(" ", *_run("w", "at")).alias("run"), F.xxhash64(*_run("w", "at")).alias("key")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  headers: dict[str, tuple[str, str]] = HEADERS, identifiers: dict[str, list[str]] = IDENTIFIERS,
                  drift: int = 3, min_share: float = 0.8) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_words, the verbatim phrases (n_base, first_word,
    last_word, base_labels), labels with those of edited notices, the best share of a notice as
    score, and the spans (label, first, last word, share) behind the labels.

    A notice counts if, over diagonals at most `drift` words apart, `min_share` of its runs occur.
    A null or empty text has no words and no labels. Rows that repeat an id with the same text each
    get their own, equal result; other columns of `docs` are not read.
    """
    spark = docs.sparkSession
    # The notices are constants of a few hundred words, so their runs fit a broadcast.
    runs = F.broadcast(template_runs(spark, phrases, notices, headers, identifiers))
    placed = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.coalesce("text", F.lit(""))).alias("w"))
              .select("doc_id", "text_key", "w", F.explode(F.expr("sequence(-1, size(w) - 1)")).alias("pos")))
    # Position -1 stands for the row itself and keeps rows without any match.
    doc = ["doc_id", "text_key"]
    notice = ["template", "label", "is_phrase", "n_runs", "needed"]
    voted = (placed.join(runs, (F.xxhash64(*_run("w", "pos")) == F.col("key")) & (F.col("pos") >= 0), "left")
             .filter("key is not null or pos = -1")
             .select(*doc, *notice, "pos", "at", "run", F.size("w").cast("long").alias("n_words"),
                     F.when(F.col("key").isNotNull(), F.concat_ws(" ", *_run("w", "pos"))).alias("found"))
             .repartition(*doc))
    # From here on a document's few matches lie in one partition, and no step shuffles again.
    diagonals = (voted.groupBy(*doc, *notice, (F.col("pos") - F.col("at")).alias("diagonal"))
                 .agg(F.first("n_words").alias("n_words"), F.count(F.lit(1)).alias("n_rows"),
                      F.collect_set(F.when(F.col("run") == F.col("found"), F.col("at"))).alias("hit")))
    by_template = Window.partitionBy(*doc, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_template) > drift
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
             .withColumn("band", F.when(F.col("is_phrase"), F.col("diagonal")).otherwise(F.sum("apart").over(by_template)))
             .groupBy(*doc, *notice, "band")
             .agg(F.first("n_words").alias("n_words"), F.first("n_rows").alias("n_rows"),
                  F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hits"),
                  F.min(F.expr("diagonal + array_min(hit)")).cast("long").alias("first"),
                  F.max(F.expr(f"diagonal + array_max(hit) + {RUN - 1}")).cast("long").alias("last"))
             .withColumn("share", F.size("hits") / F.col("n_runs"))
             .filter("template is null or size(array_except(needed, hits)) = 0")
             .filter(F.expr(f"template is null or share >= if(is_phrase, 1, {min_share})")))
    phrase, row = F.col("is_phrase"), F.col("template").isNull()
    return (spans.groupBy(*doc).agg(
        F.max("n_words").alias("n_words"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(~row, F.struct("first", "last", "label", "share")))).alias("spans"),
        F.max(F.when(row, F.col("n_rows"))).alias("n_rows"))
        .withColumn("copy", F.explode(F.expr("sequence(1, n_rows)")))
        .drop("text_key", "n_rows", "copy"))
