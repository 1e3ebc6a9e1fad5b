"""Licence scan by sentence rules.

Texts are cut into sentences, which are normalised and looked up among known licence sentences. A
document is then a sequence of sentence identifiers, and a licence is found where its rule, an ordered
list of identifiers, occurs in that sequence. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: GNU licences: short name, name in sentences, versions with the date in the licence's heading.
_GNU = [("GPL", "gnu general public license", {"2.0": "june 1991", "3.0": "29 june 2007"}),
        ("LGPL", "gnu lesser general public license", {"2.1": "february 1999", "3.0": "29 june 2007"}),
        ("AGPL", "gnu affero general public license", {"3.0": "19 november 2007"})]


def _gnu_sentences() -> dict[str, list[str]]:
    """Sentences of the GNU licences' notices and headings, by the licence that each one names."""
    found = {}
    for short, name, versions in _GNU:
        for version, date in versions.items():
            number = version.removesuffix(".0").replace(".", " ")
            free = ["", "this program is free software ", "this library is free software "]
            terms = [f"{start}you can redistribute it and or modify it under the terms of the {name}" for start in free]
            by = "as published by the free software foundation"
            found[f"{short}-{version}-or-later"] = [f"{x} {by} either version {number} of the license or at your option any later version" for x in terms]
            found[f"{short}-{version}"] = [f"{name} version {number} {date}", *(f"{x} {end}" for x in terms for end in (
                f"version {number} {by}", f"{by} version {number}", f"{by} version {number} of the license"))]
    return found


#: Known licence sentences in normalised form (small letters and digits, single spaces) by identifier, cut as ``licence_sentences`` does.
SENTENCES = {
    "apache-2-heading": ["apache license version 2 0 january 2004 http www apache org licenses", "apache license version 2 0 january 2004"],
    "apache-2-notice": ["licensed under the apache license version 2 0",
                        "licensed under the apache license version 2 0 the license"],
    "apache-2-obey": ["you may not use this file except in compliance with the license"],
    "apache-2-copy": ["you may obtain a copy of the license at http www apache org licenses license 2 0",
                      "you may obtain a copy of the license at"],
    "as-is-notice": ["unless required by applicable law or agreed to in writing software distributed under the license "
                     "is distributed on an as is basis without warranties or conditions of any kind either express or implied"],
    "mit-notice": ["released under the mit license", "licensed under the mit license",
                   "this project is licensed under the mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files the software to deal in the software without restriction",
                  "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files the software to deal in the software without restriction including without limitation the "
                  "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
                  "persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-keep-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial "
                        "portions of the software",
                        "the above copyright notice and this permission notice including the next paragraph shall be included in all "
                        "copies or substantial portions of the software"],
    "gpl-3-notice": ["this work is licensed under the gnu general public license version 3",
                     "licensed under the gnu general public license version 3"],
    "gpl-no-warranty": ["this program is distributed in the hope that it will be useful but without any warranty"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that "
                  "the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the "
                   "following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                   "following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-advertising": ["all advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "bsd-names": ["nor the names of its contributors may be used to endorse or promote products derived from this software without "
                  "specific prior written permission"],
    "isc-grant": [f"permission to use copy modify {x} distribute this software for any purpose with or without fee is hereby granted provided "
                  "that the above copyright notice and this permission notice appear in all copies" for x in ("and or", "and")],
    "mpl-2-heading": ["mozilla public license version 2 0"],
    "mpl-2-notice": ["this source code form is subject to the terms of the mozilla public license v"],
    "mpl-2-copy": [f"if a copy of the mpl was not distributed with this file you can obtain one at {x} mozilla org mpl 2 0" for x in ("http", "https")],
    "cc-by-nc-4-notice": ["licensed under cc by nc 4 0",
                          "this work is licensed under a creative commons attribution noncommercial 4 0 international license"],
    "cc-by-4-notice": ["licensed under cc by 4 0", "this work is licensed under a creative commons attribution 4 0 international license"],
    "cc-by-sa-4-notice": ["licensed under cc by sa 4 0",
                          "this work is licensed under a creative commons attribution sharealike 4 0 international license"],
    "cc0-notice": ["licensed under cc0 1 0", "to the extent possible under law the author has waived all copyright"],
} | _gnu_sentences()
#: Licence rules: identifiers that must follow each other in this order; other sentences may lie between, but
#: none marked ``!``, nor may such a one be the next known sentence.
RULES = {
    "Apache-2.0": [["apache-2-heading"], ["apache-2-notice"], ["apache-2-obey", "apache-2-copy", "as-is-notice"]],
    "MIT": [["mit-notice"], ["mit-grant", "mit-keep-notice"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "!bsd-names", "!bsd-advertising"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "!bsd-advertising"]],
    "BSD-4-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]],
    "ISC": [["isc-grant"]],
    "MPL-2.0": [["mpl-2-heading"], ["mpl-2-notice", "mpl-2-copy"]],
    "CC-BY-NC-4.0": [["cc-by-nc-4-notice"]],
    "CC-BY-4.0": [["cc-by-4-notice"]],
    "CC-BY-SA-4.0": [["cc-by-sa-4-notice"]],
    "CC0-1.0": [["cc0-notice"]],
} | {name: [[name]] for name in _gnu_sentences()} | {"GPL-3.0": [["gpl-3-notice"], ["GPL-3.0"]]}


def normalised(sentence: Column) -> Column:
    """Small letters and digits, with everything else as one space, trimmed; without the holder's name in "neither the name of"."""
    words = F.btrim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.when(words.startswith("neither the name"), F.regexp_replace(words, "^neither the names? of .* nor the ", "nor the ")).otherwise(words)


def licence_sentences(docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES) -> DataFrame:
    """(doc_id, text_mark, sentence, sentence_id) for each known licence sentence, by position.

    A sentence ends at ``.``, ``!``, ``?``, ``:`` or ``;`` before white space, or at the end of a
    paragraph; single line breaks within it are spaces. A ``;`` before a version number, as in the GNU
    notices, ends none. A line that is a known sentence on its own
    counts too, as notices often lack a full stop.
    """
    spark: SparkSession = docs.sparkSession
    known = F.broadcast(spark.createDataFrame(
        [(text, name) for name, texts in sentences.items() for text in texts], "words string, sentence_id string"))
    parts = F.split("text", r"(?<=[.!?:])\s+|(?<=;)\s++(?![^\p{L}]{0,9}(?:either\s+)?version\s+\d)|\n\s*\n")
    lines = F.transform(parts, lambda part: F.when(F.contains(part, F.lit("\n")), F.concat(F.array(part), F.split(part, "\n")))
                        .otherwise(F.array(part)))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_mark"), F.posexplode(F.flatten(lines)).alias("sentence", "part"))
            .where(F.char_length("part") >= min(len(t) for ts in sentences.values() for t in ts))
            .withColumn("words", normalised(F.col("part"))).join(known, "words")
            .select("doc_id", "text_mark", "sentence", "sentence_id"))


def _follows(rule: list[str]) -> Column:
    """Whether the rule's identifiers occur in order in the array ``found``, without those marked ``!``."""
    wanted, banned = [x for x in rule if x[0] != "!"], [x[1:] for x in rule if x[0] == "!"]
    # One more than all is reached when another sentence follows; from there on nothing changes the answer.
    matched = F.aggregate("found", F.lit(0), lambda done, x: F.when(done > len(wanted), done)
                          .when(x["sentence_id"].isin(banned), 0)
                          .when((done == len(wanted)) | (F.get(F.array(*map(F.lit, wanted)), done) == x["sentence_id"]), done + 1)
                          .otherwise(done))
    return matched >= len(wanted)


def scan_licenses(docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES,
                  rules: dict[str, list[list[str]]] = RULES) -> DataFrame:
    """One row per document: ``doc_id, licenses`` (sorted names), ``sentence_ids`` (in text order).

    Both arrays are empty for documents without licence sentences, null and empty texts included. A
    licence may have several rules. Rows that repeat an id and text are each returned. Sentences known but
    not completing a rule appear in ``sentence_ids`` only.
    """
    found = (licence_sentences(docs, sentences).groupBy("doc_id", "text_mark")
             .agg(F.array_sort(F.collect_set(F.struct("sentence", "sentence_id"))).alias("found")))
    names = [F.when(F.exists(F.array(*[_follows(rule) for rule in options]), lambda x: x), F.lit(name)) for name, options in sorted(rules.items())]
    matched = found.select(F.col("doc_id").alias("_id"), "text_mark", F.array_compact(F.array(*names)).alias("licenses"),
                           F.col("found.sentence_id").alias("sentence_ids"))
    all_docs = docs.select("doc_id", F.xxhash64("text").alias("_mark"))
    none = F.array().cast("array<string>")
    return (all_docs.join(matched, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_mark") == F.col("text_mark")), "left")
            .select("doc_id", F.coalesce("licenses", none).alias("licenses"), F.coalesce("sentence_ids", none).alias("sentence_ids")))
