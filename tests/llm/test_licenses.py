import re

from portolan.llm.licenses import BASE_PHRASES, Rule, default_rules, detect_licenses
from portolan.llm.documents import open_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def base(text):
    words = WORD.findall("".join(x.lower() if x.isascii() else x for x in text or ""))
    at = sorted((k, label) for label, phrase in BASE_PHRASES for p in [phrase.split()] for k in range(len(words)) if words[k:k + len(p)] == p)
    return len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at}))


def found(spark, texts):
    rows = detect_licenses(spark.createDataFrame([(k, x, k) for k, x in enumerate(texts)], "doc_id long, text string, n_words int")).collect()
    assert len(rows) == len(texts)
    return sorted(rows)


def test_hundreds_of_rules():
    assert len(default_rules()) > 300


def test_base_phrases_as_word_by_word(spark, tiny):
    texts = [r.text for r in open_table(spark, tiny).select("text").collect()]
    texts += [None, "", "MIT, license! the mit\x01license", "mit licenses", "GNU General  Public\nLicense", "é" * 9 + "mit license",
              "x " * 100_000 + "Apache License", "mit license " * 3000, "İmit license", "mit licenſe"]
    for row, text in zip(found(spark, texts), texts):
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == base(text)


def test_longer_detections_stand(spark):
    rows = found(spark, [
        "Licensed under the Apache License, Version 2.0 (the ...", "SPDX-License-Identifier: BSD-3-Clause", "released under the new BSD license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "no terms"])
    assert [r.labels for r in rows] == ["apache,apache-2.0", "bsd-3-clause", "bsd-3-clause", "mit", ""]
    assert [r.score for r in rows] == [0.95, 1.0, 0.9, 0.95, 0.0]
    assert [r.n_detections for r in rows] == [1, 1, 1, 1, 0]


def test_every_name_is_searched_for(spark):
    rows = found(spark, [
        "This project is released under the GPL.", "Text available under CC BY-SA 4.0", "It was placed in the public\ndomain in 1996.", "Published under Expat",
        "Provided under the PSF terms", "released under zero-clause BSD", "distributed under the Open Software terms", "It may not be copied without prior written permission"])
    assert [r.labels for r in rows] == ["gpl", "cc-by-sa-4.0", "public-domain", "mit", "python", "0bsd", "osl-3.0", "proprietary"]


def test_names_are_looked_up_only_beside_a_context(spark, capsys):
    texts = ["SPDX-License-Identifier:\nzlib", "Available\tunder the GPL", "zlib, GPL and Ruby", "CC0: dedicated to the public domain under CC0", "GNU general-public license", "-", "", None]
    rows = detect_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    rows.explain()
    lookups = [x for x in capsys.readouterr().out.splitlines() if "Contains(lower" in x and ", 0bsd)" in x]
    assert lookups and all("CASE WHEN arrays_overlap(held" in x for x in lookups)
    assert [r.labels for r in sorted(rows.collect())] == ["zlib", "gpl", "", "cc0-1.0", "gpl", "", "", ""]


def test_rules_without_contexts_or_keywords(spark):
    texts = spark.createDataFrame([(0, "one two"), (1, "two"), (2, None)], "doc_id long, text string")
    labels = lambda *rules: [r.labels for r in sorted(detect_licenses(texts, list(rules)).collect())]
    assert labels(Rule("a", "one", "one", 0.5), Rule("b", "", "two", 0.5)) == ["a,b", "b", ""]
    assert labels(Rule("c", "two", "two", 0.5, context="one"), Rule("d", "", "two", 0.4, context="none|one")) == ["c", "", ""]


def test_empty_table(spark):
    assert detect_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
