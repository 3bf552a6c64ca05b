"""The licence of every file in a tree.

Notices are recognised by the cosine of TF-IDF vectors between known licence
notices and as many words in a row of the text. Every notice has a word such as
"license"; where the text has it too, the notice is laid over the text at that
word, whatever lines the words stand on. Words that the notice lacks count
against it, so a licence is not read into words that merely stand nearby. An SPDX
identifier names its licence itself. A file with a notice has that licence. Any other takes the
licence of the nearest directory above it that has a licence file.

All of it is DataFrame operations; the notices are a fixed small table.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices by licence, as they stand in file headers and licence files.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    *(
        (f"{short}-{version}", notice.format(name=name, version=version.removesuffix(".0")))
        for short, name, versions in [("GPL", "", ["2.0", "3.0"]), ("LGPL", "Lesser ", ["2.1", "3.0"]), ("AGPL", "Affero ", ["3.0"])]
        for version in versions
        for notice in [
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General Public License as published by the Free Software Foundation, either version {version} of the License",
            "GNU {name}General Public License Version {version}",
        ]
    ),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MIT", "The MIT License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0, no license needed"),
]
# Every notice has one of these words; texts without any are not looked at further.
SIGNAL_WORDS = ["license", "licensed", "permission", "redistribution"]
MIN_COSINE = 0.75
SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[A-Za-z0-9.+-]+)*)"
LICENSE_FILES = r"(?i)^(licen[sc]e|copying)([.-].*)?$"
WORD = "[a-z0-9]+"


def notice_vectors() -> list[tuple[int, str, str, float, float]]:
    """Number, licence, word, normalised weight and rarity (squared) of every word of every notice."""
    counts = [Counter(re.findall(WORD, notice.lower())) for _, notice in NOTICES]
    rarity = {w: 1 + math.log(len(NOTICES) / sum(w in c for c in counts)) for c in counts for w in c}
    rows = []
    for number, ((license_, _), words) in enumerate(zip(NOTICES, counts, strict=True)):
        norm = math.sqrt(sum((n * rarity[w]) ** 2 for w, n in words.items()))
        rows += [(number, license_, w, n * rarity[w] / norm, rarity[w]) for w, n in words.items()]
    return rows


def notice_places() -> list[tuple[int, str, str, int, int]]:
    """Number and licence of every notice, its first signal word, the words before that, and the number of all words."""
    places = []
    for number, (license_, notice) in enumerate(NOTICES):
        words = re.findall(WORD, notice.lower())
        before = next(i for i, word in enumerate(words) if word in SIGNAL_WORDS)
        places.append((number, license_, words[before], before, len(words)))
    return places


def noticed_licenses(files: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``own_license`` and ``cosine`` of the files with a licence notice; an SPDX identifier or else the best notice decides."""
    spark = files.sparkSession
    vectors = F.broadcast(spark.createDataFrame(notice_vectors(), "notice int, license string, word string, weight double, rarity double").drop("license"))
    places = F.broadcast(spark.createDataFrame(notice_places(), "notice int, license string, signal string, before int, length int"))
    reach = max(length for *_, length in notice_places())
    # Both spellings of the word are in use.
    text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    signalled = files.where(text.rlike("|".join(SIGNAL_WORDS)))
    signals = F.filter(F.transform("words", lambda word, i: F.when(word.isin(SIGNAL_WORDS), i)), lambda i: i.isNotNull())
    around = lambda i: F.struct(F.col("words")[i].alias("signal"), i.alias("at"), F.least(i, F.lit(reach)).alias("own"), F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("near"))
    found = signalled.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).select("doc_id", "path", F.explode(F.transform(signals, around)).alias("found"))
    place = ["doc_id", "path", "at", "notice", "license"]
    laid = found.select("doc_id", "path", "found.*").join(places, "signal")
    laid = laid.select(*place, F.explode(F.slice("near", F.greatest(F.col("own") - F.col("before"), F.lit(0)) + 1, F.col("length"))).alias("word"))
    counts = laid.groupBy(*place, "word").agg(F.count("*").alias("n"))
    # Words of no notice are as rare as can be.
    rarity = F.broadcast(vectors.select("word", "rarity").distinct())
    value = F.col("n") * F.coalesce("rarity", F.lit(1 + math.log(len(NOTICES))))
    weighed = counts.join(rarity, "word", "left").join(vectors.drop("rarity"), ["notice", "word"], "left")
    cosine = F.sum(value * F.coalesce("weight", F.lit(0.0))) / F.sqrt(F.sum(value**2))
    scored = weighed.groupBy(*place).agg(F.round(cosine, 9).alias("cosine")).select("doc_id", "path", "license", "cosine")
    identifier = F.regexp_replace(F.regexp_extract("text", SPDX, 1), "-only|-or-later", "")
    # Above any cosine of lines, which is 1 at most.
    stated = signalled.select("doc_id", "path", identifier.alias("license"), F.lit(2.0).alias("cosine")).where("license != ''")
    best = scored.unionByName(stated).where(F.col("cosine") >= MIN_COSINE).groupBy("doc_id", "path").agg(F.min(F.struct((-F.col("cosine")).alias("less"), "license")).alias("best"))
    return best.select("doc_id", "path", F.col("best.license").alias("own_license"), F.least(-F.col("best.less"), F.lit(1.0)).alias("cosine"))


def directory_licenses(directories: DataFrame, noticed: DataFrame) -> DataFrame:
    """For every ``directory``, the licence of the nearest one at or above it that has a licence file (``source``)."""
    name, parent = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", "/?[^/]*$", "")
    declared = noticed.where(name.rlike(LICENSE_FILES)).groupBy(parent.alias("source")).agg(F.min(F.struct((-F.col("cosine")).alias("less"), "own_license")).alias("best"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    found = directories.select("directory", F.explode(F.array_distinct(above)).alias("source")).join(declared, "source")
    nearest = found.groupBy("directory").agg(F.max(F.struct(F.length("source").alias("depth"), "source", F.col("best.own_license").alias("license"))).alias("nearest"))
    return nearest.select("directory", F.col("nearest.source").alias("source"), F.col("nearest.license").alias("directory_license"))


def file_licenses(files: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``license``, ``cosine`` and ``inherited_from`` of every file (``doc_id``, ``path``, ``text``).

    ``cosine`` is null for an inherited licence and ``inherited_from`` for a
    file's own. A file without either has no licence. Null and empty texts have
    no notice; a file without a path inherits nothing. Rows that agree on id
    and path are one file in several rows and share the best notice.
    """
    noticed = noticed_licenses(files)
    named = files.select("doc_id", "path", F.regexp_replace("path", "/?[^/]*$", "").alias("directory"))
    inherited = directory_licenses(named.select("directory").where("directory IS NOT NULL").distinct(), noticed)
    own = noticed.withColumnsRenamed({"doc_id": "_id", "path": "_path"})
    joined = named.join(own, named["doc_id"].eqNullSafe(own["_id"]) & named["path"].eqNullSafe(own["_path"]), "left").join(inherited, "directory", "left")
    has_own = F.col("own_license").isNotNull()
    return joined.select("doc_id", "path", F.coalesce("own_license", "directory_license").alias("license"), "cosine", F.when(~has_own, F.col("source")).alias("inherited_from"))
