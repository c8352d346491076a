"""Licences of the files in a source tree.

Notices in files, and whole licence files, become sparse TF-IDF vectors and are
compared by cosine with licence templates: notices with the usual short ones, licence
files with the full texts in the folder ``licences``.  A file without a licence of its
own takes that of the nearest directory above it that has a licence file.

Everything runs on DataFrame functions inside the JVM.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.workspace import materialize

# Usual notices and grants, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright to the public domain, CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-proprietary", "All rights reserved."),
]
NOTICE = r"(?i)licen[cs]e|copyright|rights reserved|permission|redistribut|public domain|free software|spdx"
AROUND = r"(?i)(?:\S+\s+){0,4}\S*(?:licen[cs]e|public domain|spdx)\S*(?:\s+\S+){0,7}"
RESERVED = "LicenseRef-proprietary"
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense)(?:[.-][^/]*)?$"


def full_texts() -> list[tuple[str, str]]:
    """Whole licences by SPDX identifier.  The Affero licence has the text of the GPL under its own name."""
    texts = {file.stem: file.read_text(encoding="utf-8") for file in sorted((Path(__file__).parent / "licences").glob("*.txt"))}
    affero = texts["GPL-3.0"].replace("General Public License", "Affero General Public License").replace("GENERAL PUBLIC", "AFFERO GENERAL PUBLIC")
    return [*texts.items(), ("AGPL-3.0", affero)]


def _notices(text: Column) -> Column:
    """Lines with licence words, their sentences, and in long ones the words around those words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOTICE))
    sentences = F.filter(F.flatten(F.transform(lines, lambda line: F.split(line, r"(?<=[.;!?])\s+"))), lambda s: s.rlike(NOTICE))
    around = F.flatten(F.transform(sentences, lambda s: F.regexp_extract_all(s, F.lit(AROUND), F.lit(0))))
    return F.array_distinct(F.concat(lines, sentences, around))


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![0-9])"), lambda t: t != "")


def _vectors(texts: DataFrame, key: str, idf: DataFrame, rarest: float) -> DataFrame:
    """``key, term, weight`` of unit length, from ``key, text``."""
    counts = texts.select(key, F.explode(_terms(F.col("text"))).alias("term")).groupBy(key, "term").agg(F.count("*").alias("n"))
    weighed = counts.join(idf, "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(rarest)))
    norms = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighed.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def match_templates(notices: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """Best template for each distinct text: ``text, licence, similarity`` where the cosine is ``least`` or more.

    ``notices`` has ``text``.  Equal texts are compared once.  Terms that are
    in no template weigh as much as the rarest ones.  Ties go to the licence
    that sorts first.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, licence string, text string")
    rarest = math.log(1 + len(templates)) + 1
    idf = known.select("template", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(
        (F.log(F.lit(1.0 + len(templates)) / F.count("*")) + 1).alias("idf")
    )
    idf = materialize(idf)
    models = materialize(_vectors(known, "template", idf, rarest).withColumnRenamed("weight", "model").join(known.select("template", "licence"), "template"))
    texts = materialize(notices.select("text").distinct().withColumn("id", F.monotonically_increasing_id()))
    near = _vectors(texts, "id", idf, rarest).join(models, "term").groupBy("id", "template", "licence").agg(
        F.sum(F.col("weight") * F.col("model")).alias("similarity")
    )
    best = near.filter(F.col("similarity") >= least).groupBy("id").agg(
        F.min(F.struct((-F.round("similarity", 9)).alias("s"), "licence")).alias("b")
    )
    return texts.join(best, "id").select("text", F.col("b.licence").alias("licence"), (-F.col("b.s")).alias("similarity"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.6, least_whole: float = 0.9) -> DataFrame:
    """Licence of every file of a tree.

    ``files`` has ``path, text`` with ``/`` between directories.  Returns one
    row per different path: ``path, licence, similarity, origin``; origin is
    ``own`` (a notice in the file), ``inherited`` (from the nearest licence file
    above, whose similarity is given) or ``none``.  A licence file that is ``least_whole``
    similar to a full text has that licence, whatever its lines say.  Of several notices the most
    similar counts, and a mere reservation of rights only if there is no other.  Null texts have no notice; rows without a path are left out.
    """
    rows = files.filter(F.col("path").isNotNull()).select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    candidates = rows.filter(F.col("text").rlike(NOTICE))
    notices = materialize(candidates.select("path", F.explode(_notices(F.col("text"))).alias("text")))
    files = materialize(candidates.filter(F.col("path").rlike(LICENCE_FILE)))
    found = [
        texts.join(materialize(match_templates(texts, known, limit)), "text").select("path", F.struct(
            F.lit(rank).alias("rank"), (F.col("licence") == RESERVED).alias("reserved"), (-F.col("similarity")).alias("s"), "licence"
        ).alias("b"))
        for rank, (texts, known, limit) in enumerate([(files, full_texts(), least_whole), (notices, templates, least)])
    ]
    own = found[0].unionByName(found[1]).groupBy("path").agg(F.min("b").alias("b"))
    own = materialize(own.select("path", F.col("b.licence").alias("licence"), (-F.col("b.s")).alias("similarity")))

    granted = own.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("similarity")).alias("s"), "licence")).alias("b")
    )
    granted = materialize(granted.select("above", F.col("b.licence").alias("given"), (-F.col("b.s")).alias("given_similarity")))
    folders = rows.select(_directory(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.when(F.col("folder") == "", F.array(F.lit(""))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    )
    nearest = (
        folders.select("folder", F.posexplode(above).alias("depth", "above")).join(granted, "above")
        .groupBy("folder").agg(F.max(F.struct("depth", "given", "given_similarity")).alias("n")).select("folder", "n.given", "n.given_similarity")
    )
    nearest = materialize(nearest)
    paths = rows.select("path").distinct().withColumn("folder", _directory(F.col("path")))
    return paths.join(own, "path", "left").join(nearest, "folder", "left").select(
        "path", F.coalesce("licence", "given").alias("licence"), F.coalesce("similarity", "given_similarity").alias("similarity"),
        F.when(F.col("licence").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited").otherwise("none").alias("origin"),
    )
