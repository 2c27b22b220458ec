"""Licence notices inside documents, by MinHash over overlapping text windows.

A template's windows are as long as it is and begin wherever a run of its own shingles or a
copy of its first shingle begins, whatever words of other templates stand before. Each
window has one minimum per band under ``BANDS`` hash functions. A window that holds four
fifths of a template of its length has a Jaccard similarity of two thirds or more, so all
bands miss it with a probability of (1/3) ** 16. A retrieved template counts if the text
there, a quarter longer than the template, contains at least ``least`` of its shingles.

Versions and families of a licence differ in a word or two, so a template also names phrases
that must stand there as they are. Where one template's place lies within another's, as the
first sentence of a whole licence text does, the longer one counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import store
from farebox.llm.words import known_shingles_at, shingle_hashes, shingles_at, word_hashes

WIDTH = 3
BANDS = 16

GNU_HEADER = "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
AS_IS = "in no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software"
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"

# By licence identifier: the notice as the licence asks for it, or its whole text, then the
# phrases (of three words at least) that tell it from its relatives.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "License, Version 2.0"],
    "MIT": ["Released under the MIT License", "the MIT License"],
    "MIT (grant)": [GRANT],
    "MIT (text)": [
        f"{GRANT} (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        f"The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. {AS_IS}",
        "distribute, sublicense, and/or sell",
    ],
    "ISC (text)": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "with or without fee",
    ],
    "BSD": [BSD],
    "BSD-3-Clause (text)": [
        f"{BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "endorse or promote products",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "GNU General Public", "License, version 2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public", "License, version 3"],
    "GPL (notice)": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "GNU General Public"],
    "GPL-2.0 (header)": [GNU_HEADER.format("This program", "General Public", "2"), "GNU General Public", "version 2 of"],
    "GPL-3.0 (header)": [GNU_HEADER.format("This program", "General Public", "3"), "GNU General Public", "version 3 of"],
    "LGPL-2.1 (header)": [GNU_HEADER.format("This library", "Lesser General Public", "2.1"), "GNU Lesser General", "version 2.1 of"],
    "LGPL-3.0 (header)": [GNU_HEADER.format("This library", "Lesser General Public", "3"), "GNU Lesser General", "version 3 of"],
    "AGPL-3.0 (header)": [GNU_HEADER.format("This program", "Affero General Public", "3"), "GNU Affero General", "version 3 of"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1", "License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "CC BY 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "BY-NC 4.0"],
    "All rights reserved": ["All rights reserved"],
}


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, license, similarity, word): every licence whose notice a document holds,
    the largest share of its shingles found at one place, and the word (from 0) where that
    place begins. Null texts and rows without an id give none; repeated rows give one row.

    Notices and their telling phrases need three words at least; shorter ones are refused.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame([(name, notice, telling) for name, (notice, *telling) in notices.items()], "license string, notice string, telling array<string>")
    shingles = lambda text: shingle_hashes(word_hashes(text), WIDTH)
    templates = templates.select("license", F.size(word_hashes(F.col("notice"))).alias("length"), shingles(F.col("notice")).alias("shingles"), F.transform("telling", shingles).alias("telling"))
    templates = store(templates, "license-templates")
    rows = templates.collect()
    if short := [r["license"] for r in rows if not r["shingles"] or not all(r["telling"])]:
        raise ValueError(f"notices or phrases of fewer than {WIDTH} words: {short}")
    known = sorted({s for r in rows for s in r["shingles"]})
    longest = max((r["length"] for r in rows), default=0)

    texts = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), word_hashes(F.col(text_col)).alias("words"))
    marked = texts.select("doc_id", "words", known_shingles_at(F.col("words"), WIDTH, lambda s: s.isin(known)).alias("at"))
    marked = marked.select("doc_id", "words", shingles_at(F.col("words"), F.col("at"), WIDTH).alias("at"))
    marked = marked.select("doc_id", "words", F.explode_outer(F.transform("at", _with_previous)).alias("at")).where("at IS NOT NULL")
    marked = marked.select("doc_id", "at.*", F.slice("words", F.col("at.word") + 1, longest * 5 // 4 + 1).alias("words"))
    begun = store(_starts(marked, templates), "license-places")

    windows = begun.select("doc_id", "word", "license", shingle_hashes(F.slice("words", F.lit(1), F.col("length")), WIDTH).alias("window"))
    windows = windows.select("doc_id", "word", "license", _bands(F.col("window")))
    bands = templates.select("license", _bands(F.col("shingles"))).toDF("l", "b", "v")
    near = windows.join(bands, F.expr("license = l AND band = b AND value = v")).select("doc_id", "word", "license").distinct()
    places = near.join(begun, ["doc_id", "word", "license"]).select("doc_id", "word", "license", shingle_hashes(F.col("words"), WIDTH).alias("found"))
    checked = places.join(templates, "license").where(F.forall("telling", lambda phrase: F.size(F.array_except(phrase, F.col("found"))) == 0))
    held = F.size(F.array_intersect("shingles", "found")) / F.size(F.array_distinct("shingles"))
    checked = checked.select("doc_id", "license", held.alias("similarity"), "word", (F.col("word") + F.col("length")).alias("end")).where(F.col("similarity") >= least)
    before = Window.partitionBy("doc_id").orderBy("word", F.desc("end"), "license").rowsBetween(Window.unboundedPreceding, -1)
    outer = checked.withColumn("reached", F.max(F.struct("end", "license")).over(before))
    outer = outer.where(F.col("reached").isNull() | (F.col("reached.end") < F.col("end")) | (F.col("reached.license") == F.col("license")))
    best = outer.groupBy("doc_id", "license").agg(F.max(F.struct("similarity", (-F.col("word")).alias("word"))).alias("best"))
    return best.select("doc_id", "license", "best.similarity", (-F.col("best.word")).alias("word"))


def _with_previous(place: Column, j: Column) -> Column:
    """A known shingle and the one that begins a word earlier, if that is known too."""
    before = F.get("at", j - 1)
    return F.struct(place["word"].alias("word"), place["shingle"].alias("shingle"), F.when(before["word"] == place["word"] - 1, before["shingle"]).alias("previous"))


def _starts(marked: DataFrame, templates: DataFrame) -> DataFrame:
    """Where windows of each template begin, with the words from there on: at its first
    shingle, or at one of its shingles that follows none of its own."""
    own = templates.select("license", "length", F.posexplode("shingles").alias("i", "s")).groupBy("license", "length", "s").agg((F.min("i") == 0).alias("first"))
    follows = own.select(F.col("license").alias("l"), F.col("s").alias("p"))
    begun = marked.join(own, F.col("shingle") == F.col("s")).join(follows, F.expr("license = l AND previous = p"), "left").where("first OR l IS NULL")
    return begun.select("doc_id", "word", "license", "length", F.slice("words", F.lit(1), F.ceil(F.col("length") * 1.25).cast("int")).alias("words"))


def _bands(shingles: Column) -> Column:
    """A row per band of a window: ``band`` and ``value``, its smallest hash there."""
    return F.posexplode(F.array(*[_least_hash(shingles, band) for band in range(BANDS)])).alias("band", "value")


def _least_hash(shingles: Column, band: int) -> Column:
    return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))
