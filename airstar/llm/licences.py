"""Licences of documents, by their own words or those of the nearest directory above.

Lines that speak of a licence are compared with short templates: both become sparse TF-IDF
vectors, and the template with the greatest cosine names the licence. A licence file speaks for
its directory and everything below it that has no nearer one; documents find it by joining on
their directories' paths.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.llm.staging import stage

#: How the licences are commonly announced, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Released under the ISC License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
    ("proprietary", "Copyright. All rights reserved"),
]
_SPEAKS = r"(?i)licen[cs]|copyright|permission is hereby|redistribution and use|public domain|all rights reserved"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"


def _terms(line: Column) -> Column:
    """Words, numbers with their points, and neighbouring pairs of them."""
    words = F.regexp_extract_all(F.lower(line), F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), 0)
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), lambda w, i: F.concat_ws(" ", F.get(words, i), w))
    return F.concat(words, pairs)


def match_templates(lines: DataFrame, threshold: float) -> DataFrame:
    """The best template of each distinct ``line``: ``line``, ``licence`` and ``similarity``.

    Term weights are frequency in the line times rarity among the templates, so lines are judged
    alike in every corpus; a term that no template has counts as the rarest. Lines with no
    template of at least ``threshold`` are left out; ties go to the first identifier.
    """
    spark = lines.sparkSession
    known = spark.createDataFrame([(k, *t) for k, t in enumerate(TEMPLATES)], "template int, licence string, line string")
    count = lambda df, *keys: df.select(*keys, F.explode(_terms(F.col("line"))).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))
    template_terms = count(known, "template", "licence")
    rarest = F.lit(1 + log(len(TEMPLATES) + 1))
    rarity = template_terms.groupBy("term").agg((1 + F.log((len(TEMPLATES) + 1) / F.count(F.lit(1)))).alias("idf"))
    of_template = template_terms.join(rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    whole = Window.partitionBy("template")
    unit = of_template.select("template", "licence", "term", (F.col("weight") / F.sqrt(F.sum(F.col("weight") ** 2).over(whole))).alias("unit"))
    weighed = count(lines, "line").join(F.broadcast(rarity), "term", "left").withColumn("weight", F.col("tf") * F.coalesce("idf", rarest))
    norms = weighed.groupBy("line").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = weighed.join(F.broadcast(unit), "term").groupBy("line", "licence", "template").agg(F.sum(F.col("weight") * F.col("unit")).alias("dot"))
    best = F.max(F.struct((F.col("dot") / F.col("norm")).alias("similarity"), (-F.col("template")).alias("first"), "licence"))
    return (
        dots.join(norms, "line").groupBy("line").agg(best.alias("best")).select("line", "best.licence", "best.similarity")
    ).where(F.col("similarity") >= threshold)


def _ancestors(directory: Column) -> Column:
    """The directory and all above it, nearest first, the root as an empty path."""
    parts = F.filter(F.split(directory, "/"), lambda p: p != "")
    up = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, F.size(parts) - i), "/"))
    return F.when(directory.isNotNull(), up)


def scan_licences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "path", threshold: float = 0.6
) -> DataFrame:
    """Name each document's licence.

    Returns one row per input row: ``id_col``, ``licence`` (null if none is known), ``similarity``
    to its template, and ``inherited_from``: the directory whose licence file it comes from, null
    for a document that names its own. A document with several licence lines takes the most
    similar. Null texts and texts without a licence line inherit; a null path inherits nothing.
    """
    path = F.regexp_replace(F.col(path_col), "^/+", "")
    speaking = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\R"), lambda line: line.rlike(_SPEAKS))
    rows = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.regexp_replace(path, "/?[^/]*$", "").alias("directory"),
            path.rlike(_LICENCE_FILE).alias("speaks_for_all"),
            F.array_distinct(F.transform(speaking, F.trim)).alias("lines"),
        ),
        "licence-lines",
    )
    lines = rows.select("row", F.explode("lines").alias("line"))
    matched = match_templates(lines.select("line").distinct(), threshold)
    own = (
        lines.join(matched, "line")
        .groupBy("row")
        .agg(F.max(F.struct("similarity", "licence")).alias("own"))
    )
    judged = stage(rows.drop("lines").join(own, "row", "left"), "own-licences")

    speakers = (
        judged.where("speaks_for_all AND own IS NOT NULL").groupBy("directory").agg(F.max("own").alias("given"))
    ).withColumnRenamed("directory", "above")
    climbed = judged.select("directory").distinct().select("directory", F.posexplode(_ancestors(F.col("directory"))).alias("steps", "above"))
    nearest = (
        climbed.join(speakers, "above")
        .groupBy("directory")
        .agg(F.min_by(F.struct("above", "given"), "steps").alias("nearest"))
    )
    licence = F.coalesce("own", "nearest.given")
    return judged.join(nearest, "directory", "left").select(
        F.col("id").alias(id_col),
        licence["licence"].alias("licence"),
        licence["similarity"].alias("similarity"),
        F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )
