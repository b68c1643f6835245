"""Licence detection with ordered signature rules.

A document is searched only for rules whose keywords it holds.  Rules are listed
by priority: tags, full-text signatures, grants, then plain mentions.  Where
detections overlap, one that lies inside a longer one is dropped, and of
detections with the same span the rule listed first stays.  Three base phrases
are always reported.

Everything is built from DataFrame functions.  Matches are found by marking
them in the text and summing the lengths of the parts between the marks; only
these lengths are shuffled, never texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.documents import open_table, whole_text

#: ASCII letters and digits, and everything beyond ASCII.
_WORD = r"[a-zA-Z0-9\x80-\x{10FFFF}]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_OPEN, _CLOSE = "\x01", "\x02"


class Rule(NamedTuple):
    label: str
    keyword: str  # in lower case, alternatives split by "|"; the document must hold one, white space and hyphens being alike
    pattern: str
    confidence: float
    base: bool = False
    context: str = ""  # a second keyword, likewise


#: Phrases that are always reported: label and words.
BASE_PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Opening or telling sentences of licence texts: label, keyword, pattern.
SIGNATURES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"),
    ("x11", "x consortium", r"the name of the x consortium shall not be used in advertising"),
    ("isc", "permission to use", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", "permission to use", r"permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted\.\s+the software is provided"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-3-clause", "endorse or promote", r"neither the name of .{1,120} nor the names of its contributors may be used to endorse or promote"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "apache license", r"licensed under the apache license, version 2\.0"),
    ("apache-2.0", "apache license", r"apache license\s+version 2\.0, january 2004"),
    ("apache-1.1", "apache software foundation", r"this product includes software developed by the apache software foundation"),
    ("gpl-3.0", "general public license", r"gnu general public license\s+version 3, 29 june 2007"),
    ("gpl-2.0", "general public license", r"gnu general public license\s+version 2, june 1991"),
    ("gpl-3.0-or-later", "general public license", r"general public license as published by the free software foundation, either version 3 of the license, or"),
    ("gpl-2.0-or-later", "general public license", r"general public license as published by the free software foundation; either version 2 of the license, or"),
    ("lgpl-2.1", "lesser general public", r"gnu lesser general public license\s+version 2\.1, february 1999"),
    ("lgpl-3.0", "lesser general public", r"gnu lesser general public license\s+version 3, 29 june 2007"),
    ("agpl-3.0", "affero general public", r"gnu affero general public license\s+version 3, 19 november 2007"),
    ("mpl-2.0", "mozilla public", r"subject to the terms of the mozilla public license, v\. 2\.0"),
    ("mpl-1.1", "mozilla public", r"subject to the mozilla public license version 1\.1"),
    ("epl-1.0", "eclipse public", r"made available under the terms of the eclipse public license v1\.0"),
    ("epl-2.0", "eclipse public", r"made available under the terms of the eclipse public license 2\.0"),
    ("cddl-1.0", "common development and distribution", r"subject to the terms of the common development and distribution license"),
    ("zlib", "as-is", r"this software is provided 'as-is', without any express or implied warranty"),
    ("bsl-1.0", "boost software license", r"boost software license - version 1\.0"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the", r"do what the f\w+ you want to public license"),
    ("cc0-1.0", "cc0", r"dedicated to the public domain under cc0"),
    ("public-domain", "public domain", r"(?:placed|released|dedicated) (?:in|into|to) the public domain"),
    ("artistic-2.0", "artistic license", r"the artistic license 2\.0"),
    ("openssl", "openssl toolkit", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("ofl-1.1", "open font license", r"licensed under the sil open font license, version 1\.1"),
    ("postgresql", "without a written agreement", r"for any purpose, without fee, and without a written agreement is hereby granted"),
    ("proprietary", "all rights reserved", r"(?:confidential|proprietary)[^\n]{0,80}all rights reserved"),
    ("proprietary", "may not be", r"may not be (?:copied|reproduced|distributed)[^\n]{0,60}without (?:prior )?(?:written )?permission"),
]

#: Licence names as people write them: label, keyword, pattern of the name.
NAMES = [
    ("mit", "mit|expat", r"mit|expat"), ("x11", "x11", r"x11"), ("isc", "isc", r"isc"), ("0bsd", "0bsd|zero clause bsd", r"0bsd|zero[- ]clause bsd"),
    ("bsd", "bsd", r"bsd"), ("bsd-2-clause", "bsd", r"(?:bsd[- ]2[- ]clause|simplified bsd|freebsd|2[- ]clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd[- ]3[- ]clause|(?:new|modified|revised) bsd|3[- ]clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd[- ]4[- ]clause|original bsd|4[- ]clause bsd)"),
    ("apache", "apache", r"apache(?: software)?"), ("apache-1.1", "apache", r"apache[- ](?:license,? )?(?:version |v)?1\.1"),
    ("apache-2.0", "apache", r"apache[- ](?:license,? )?(?:version |v)?2(?:\.0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"), ("gpl", "general public", r"(?:gnu )?general public"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl[- ]?v?2(?:\.0)?"), ("gpl-3.0", "gpl", r"(?:gnu )?gpl[- ]?v?3(?:\.0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"), ("lgpl", "lesser general", r"(?:gnu )?lesser general public"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl[- ]?v?2\.1"), ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl[- ]?v?3(?:\.0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public"), ("agpl-3.0", "agpl", r"(?:gnu )?agpl[- ]?v?3(?:\.0)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation"), ("mpl", "mozilla", r"mozilla public"),
    ("mpl-1.1", "mpl", r"mpl[- ]?v?1\.1"), ("mpl-2.0", "mpl", r"mpl[- ]?v?2(?:\.0)?"),
    ("epl", "eclipse", r"eclipse public"), ("epl-1.0", "epl", r"epl[- ]?v?1(?:\.0)?"), ("epl-2.0", "epl", r"epl[- ]?v?2(?:\.0)?"),
    ("edl-1.0", "eclipse distribution", r"eclipse distribution"), ("eupl", "european union public", r"european union public"),
    ("eupl-1.2", "eupl", r"eupl[- ]?v?1\.2"), ("cddl", "common development", r"common development and distribution"),
    ("cddl-1.0", "cddl", r"cddl[- ]?v?1(?:\.0)?"), ("cpl-1.0", "common public", r"common public"), ("ipl-1.0", "ibm public", r"ibm public"),
    ("artistic", "artistic", r"artistic"), ("artistic-2.0", "artistic", r"artistic[- ]2(?:\.0)?"), ("perl", "perl", r"same terms as perl"),
    ("python", "python software|psf", r"python software foundation|psf"), ("ruby", "ruby", r"ruby"), ("php", "php", r"php"), ("zlib", "zlib", r"zlib(?:/libpng)?"),
    ("libpng", "libpng", r"libpng"), ("bsl-1.0", "boost", r"boost(?: software)?"), ("busl-1.1", "business source", r"business source"),
    ("sspl-1.0", "server side public", r"server side public"), ("elastic-2.0", "elastic", r"elastic"), ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"), ("beerware", "beer", r"beer-?ware"), ("openssl", "openssl", r"openssl"), ("curl", "curl", r"curl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font"), ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa"), ("upl-1.0", "universal permissive", r"universal permissive"),
    ("afl-3.0", "academic free", r"academic free"), ("osl-3.0", "open software", r"open software"), ("ms-pl", "microsoft public", r"microsoft public"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal"), ("cc0-1.0", "cc0", r"cc0(?:[- ]1\.0)?"), ("cc-by", "attribution", r"(?:creative commons|cc) attribution"),
    ("cc-by-4.0", "cc by", r"cc[- ]by(?:[- ]4\.0)?"), ("cc-by-sa", "sharealike", r"(?:creative commons|cc) attribution[- ]sharealike"),
    ("cc-by-sa-4.0", "cc by", r"cc[- ]by[- ]sa(?:[- ][34]\.0)?"), ("cc-by-nc", "noncommercial", r"(?:creative commons|cc) attribution[- ]noncommercial"),
    ("cc-by-nc-4.0", "cc by", r"cc[- ]by[- ]nc(?:[- ][34]\.0)?"), ("cc-by-nd-4.0", "cc by", r"cc[- ]by[- ]nd(?:[- ][34]\.0)?"), ("odbl-1.0", "open database", r"open database"),
]

#: How a name is used, most telling first: pattern around the name, confidence, keyword.
USES = [
    (r"spdx-license-identifier:\s*(?:{name})(?:-only|-or-later|\+)?", 1.0, "spdx license identifier"),
    (r"(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[sc]e)?", 0.9,
     "licensed under|licenced under|released under|distributed under|published under|available under|provided under"),
    (r"(?:subject to|governed by|covered by|see) (?:the )?(?:terms of )?(?:the )?(?:{name}) licen[sc]e", 0.8, "licen"),
    (r"licen[sc]e:?\s+(?:{name})", 0.7, "licen"),
    (r"(?:{name}) licen[sc]e", 0.6, "licen"),
]


def default_rules() -> list[Rule]:
    """All rules by priority; the base phrases come first so that they name their own spans."""
    edge = lambda pattern: rf"(?i)(?<!{_WORD})(?:{pattern})(?!{_WORD})"
    rules = [Rule(label, words.split()[-1], edge(words.replace(" ", _GAP)), 0.5, True) for label, words in BASE_PHRASES]
    rules += [Rule(label, keyword, edge(pattern.replace(" ", r"\s+")), 0.95) for label, keyword, pattern in SIGNATURES]
    rules += [Rule(label, keyword, edge(use.replace("{name}", name).replace(" ", r"\s+")), confidence, context=context)
              for use, confidence, context in USES for label, keyword, name in NAMES]
    return rules


def detect_licenses(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per input row.

    ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (how often base phrases occur, and the word
    number of the first and last); ``base_labels``; ``labels`` of all detections that stand; ``score``, the highest
    confidence among them, 0 without any; ``n_detections``.  Null and empty texts have no detections.
    """
    rules = rules or default_rules()
    split = lambda words: words.replace("-", " ").split("|")
    terms = {x for r in rules for x in split(r.keyword) + split(r.context)}
    contexts = {x for r in rules for x in split(r.context)} - {""}
    alone = {x for r in rules if not r.context for x in split(r.keyword)}
    # In most documents no context occurs.  Then terms that matter only beside one, or have one inside, need not be looked up.
    first = {x for x in contexts | alone | {""} if not any(c in x and c != x for c in contexts)}
    table = F.array(*[F.struct(F.lit(k).alias("rule"), F.lit(r.pattern).alias("pattern"), *[
        F.array(*[F.lit(x) for x in split(getattr(r, name))]).alias(name) for name in ("keyword", "context")]) for k, r in enumerate(rules)])
    of = lambda name: F.element_at(F.array(*[F.lit(getattr(r, name)) for r in rules]), F.col("rule") + 1)
    text = F.regexp_replace(whole_text(), f"[{_OPEN}{_CLOSE}]", " ")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    rows = rows.withColumn("n_words", F.regexp_count("text", F.lit(f"{_WORD}++")).cast("long"))
    # Each term is looked up once, however many rules ask for it.  Single blanks stay as they are, which saves most replacements.
    rows = rows.withColumn("lower", F.regexp_replace(F.lower("text"), r"[\t\n\x0B\f\r-][\s-]*+| [\s-]++", " "))
    strings = lambda items: F.array(*items).cast("array<string>")
    held = lambda words: F.array_compact(strings([F.when(F.contains("lower", F.lit(x)), F.lit(x)) for x in sorted(words)]))
    rows = rows.withColumn("held", held(first))
    in_context = F.arrays_overlap("held", strings([F.lit(x) for x in sorted(contexts)]))
    rows = rows.withColumn("held", F.when(in_context, F.concat("held", held(terms - first))).otherwise(F.col("held"))).drop("lower")
    rows = rows.withColumn("wanted", F.filter(table, lambda r: F.arrays_overlap(r["keyword"], F.col("held")) & F.arrays_overlap(r["context"], F.col("held")))).drop("held")
    rows = rows.select("row", "doc_id", "n_words", F.when(F.size("wanted") > 0, F.col("text")).alias("text"), F.explode_outer("wanted").alias("r"))
    marked = F.regexp_replace("text", F.col("r.pattern"), F.lit(f"{_OPEN}$0{_CLOSE}"))
    parts = rows.select("row", "doc_id", "n_words", F.col("r.rule").alias("rule"), F.posexplode_outer(F.split(marked, _OPEN)).alias("place", "part"))
    parts = parts.select(
        "row", "doc_id", "n_words", "rule", "place", F.when(of("base"), F.regexp_count("part", F.lit(f"{_WORD}++"))).alias("words"),
        (F.length("part") - F.when(F.col("place") > 0, 1).otherwise(0)).alias("chars"), (F.instr("part", _CLOSE) - 1).alias("length"))
    before = Window.partitionBy("row", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    found = parts.select("row", "doc_id", "n_words", "rule", F.sum("words").over(before).alias("word"),
                         F.sum("chars").over(before).alias("start"), "length", (F.col("place") > 0).alias("match"))
    found = found.withColumn("end", F.when(F.col("match"), F.col("start") + F.col("length")))
    outer = Window.partitionBy("row").orderBy(F.col("start").asc_nulls_first(), F.col("end").desc(), "rule").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("stands", F.col("match") & (F.coalesce(F.max("end").over(outer), F.lit(-1)) < F.col("end")))
    base = F.col("match") & of("base")
    joined = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    return found.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("word"))).alias("first_word"), F.max(F.when(base, F.col("word"))).alias("last_word"),
        joined(F.when(base, of("label"))).alias("base_labels"), joined(F.when(base | F.col("stands"), of("label"))).alias("labels"),
        F.coalesce(F.max(F.when(base | F.col("stands"), of("confidence"))), F.lit(0.0)).alias("score"), F.count_if("stands").alias("n_detections")).drop("row")


def license_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document of the corpus."""
    return detect_licenses(open_table(spark, folder))
