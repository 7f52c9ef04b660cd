import random
import re

from quarry.llm.licenses import NOTICES, PHRASES, scan_licenses
from tests.llm.rows import SCHEMA, documents, odd_texts


def brute(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    hits = []
    for label, phrase in PHRASES.items():
        p = phrase.split()
        hits += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    return (len(words), len(hits), min(hits)[0] if hits else None, max(hits)[0] if hits else None,
            ",".join(sorted({label for _, label in hits})))


def test_phrases_equal_a_plain_search(spark):
    rnd = random.Random(1)
    vocabulary = ["Under", "the", "MIT", "license", "apache", "License,", "version", "2", "cc-by", "BY", "nc", "K", "é"]
    texts = odd_texts() + [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randrange(400))) for _ in range(30)]
    texts += ["Under the MIT License. " * 5, "CC BY-NC 4.0", "apache license version 2"]
    got = {r["doc_id"]: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == brute(text), i
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1


def test_edited_notice_is_found_over_neighbouring_diagonals(spark):
    words = NOTICES["mit"].split()
    edited = " ".join(words[:12] + ["really"] + words[12:25] + words[26:])
    got = {r["doc_id"]: r for r in scan_licenses(documents(spark, [f"before {edited} after", " ".join(words[:9])])).collect()}
    assert got[0]["labels"] == "mit" and got[0]["n_base"] == 0 and 0.8 <= got[0]["score"] < 1
    assert got[1]["labels"] == ""


def test_file_headers_of_gnu_licenses(spark):
    header = """
     * This program is free software: you can redistribute it and/or modify
     * it under the terms of the GNU {} as published by
     * the Free Software Foundation, either version {} of the License, or
     * (at your option) any later version."""
    cases = [("General Public License", "3", "gpl-3"), ("General Public License", "2", "gpl-2"), ("General Public License", "1", ""),
             ("Lesser General Public License", "3", "lgpl-3"), ("Lesser General Public License", "2.1", "lgpl-2.1"),
             ("Library General Public License", "2", "lgpl-2"), ("Affero General Public License", "3", "agpl-3")]
    texts = [header.format(name, version) for name, version, _ in cases]
    texts += [t.replace("redistribute", "share").replace("published", "issued") for t in texts]
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [label for _, _, label in cases] * 2


def test_titles_and_identifiers_name_their_version(spark):
    cases = {
        "GNU Lesser General Public License version 2.1": "lgpl-2.1",
        "GNU Lesser General Public License, version 3": "lgpl-3",
        "GNU Affero General Public License version 1": "",
        "GNU Affero General Public License version 3": "agpl-3",
        "GNU General Public License version 2": "gpl-2",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        "# SPDX-License-Identifier: LGPL-2.1-only": "lgpl-2.1",
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: GPL-1.0": "",
    }
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(documents(spark, list(cases))).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "under the mit license", None, None, None)] * 3 + [(None, None, None, None, None)]
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["n_base"]) for r in got) == [(0, 0), (1, 1), (1, 1), (1, 1)]
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
