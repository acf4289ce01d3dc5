"""Licences of files: from their own words, or from the nearest directory that states one.

An SPDX identifier names the licence by itself. Otherwise the parts of a text that speak of a
licence, a copyright or a permission are compared with known statements, standard headers and whole
licence texts by the cosine of their TF-IDF vectors: every such line, every such paragraph, these
paragraphs together, and the whole text of a licence file. The best template at or above the
threshold whose licence the part also names, with its version where that matters, gives the file's own
licence. A file without one takes that of a licence file (LICENSE, COPYING, NOTICE and the like) in its
directory or in the nearest directory above; one with terms that are not recognised ends the search.

Everything is DataFrame code; the templates are the only table that is broadcast.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored

THRESHOLD = 0.6
#: Usual statements by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "The MIT License (MIT)", "Licensed under the MIT License"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "New BSD License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GPLv2 license"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GPLv3 license"],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal public domain dedication", "Dedicated to the public domain under CC0 1.0"],
}
_GNU = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
#: Standard headers of source files by SPDX identifier.
HEADERS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "GPL-2.0": [_GNU.format("program", "General Public", "2")],
    "GPL-3.0": [_GNU.format("program", "General Public", "3")],
    "LGPL-2.1": [_GNU.format("library", "Lesser General Public", "2.1")],
    "LGPL-3.0": [_GNU.format("library", "Lesser General Public", "3")],
    "AGPL-3.0": [_GNU.format("program", "Affero General Public", "3")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
}
#: What a part has to hold for its licence to count, by SPDX identifier.
NAMES = {
    "Apache-2.0": r"apache",
    "MIT": r"\bmit\b|permission\W+is\W+hereby\W+granted,\W+free\W+of\W+charge",
    "BSD-2-Clause": r"\bbsd\b|redistribution\W+and\W+use",
    "BSD-3-Clause": r"\bbsd\b|redistribution\W+and\W+use",
    "GPL-2.0": r"\bgpl\W?v?2|general\W+public.*\b2\b",
    "GPL-3.0": r"\bgpl\W?v?3|general\W+public.*\b3\b",
    "LGPL-2.1": r"\blgpl\W?v?2|lesser\W+general.*\b2\.1\b",
    "LGPL-3.0": r"\blgpl\W?v?3|lesser\W+general.*\b3\b",
    "AGPL-3.0": r"\bagpl|affero",
    "MPL-2.0": r"\bmpl\b|mozilla",
    "CC-BY-4.0": r"\bcc\W?by\b|creative\W+commons",
    "CC-BY-SA-4.0": r"\bby\W?sa\b|share\W?alike",
    "CC-BY-NC-4.0": r"\bby\W?nc\b|non\W?commercial",
    "CC0-1.0": r"\bcc0\b",
}
SPEAKS = r"(?i)licen[cs]|copyright|public domain|permission is|creative commons|redistribution"
#: Lines without a letter or digit, such as empty comment lines, part paragraphs.
BETWEEN = r"[\n\r][^\p{L}\p{N}]*[\n\r]"
SPDX = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9.+-]+(?: +(?:AND|OR|WITH) +[A-Za-z0-9.+-]+)*)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)(\.\w+|-[a-z]+(-?[\d.]*\d)?(\.(txt|md|rst))?)?$"


def templates() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of all statements, headers and licence texts."""
    texts = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in resources.files(__package__).joinpath("licence_texts").iterdir()]
    return [(name, line) for known in (TEMPLATES, HEADERS) for name, found in known.items() for line in found] + sorted(texts)


def _speaking(files: DataFrame) -> DataFrame:
    """(path, unit, line): the parts of each text that are compared, with a number for each different one."""
    lines = F.filter(F.split("text", r"[\n\r]+"), lambda line: line.rlike(SPEAKS) & ~line.rlike(SPDX))
    blocks = F.filter(F.split("text", BETWEEN), lambda block: block.rlike(SPEAKS))
    found = files.select("path", "text", lines.alias("lines"), blocks.alias("blocks")).where("size(lines) > 0")
    whole = F.when(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE), F.col("text"))
    parts = F.concat("lines", "blocks", F.array(F.array_join("blocks", "\n"), whole))
    parts = found.select("path", F.explode(F.array_distinct(F.array_compact(parts))).alias("line"))
    return parts.select("path", F.xxhash64("line").alias("unit"), "line")


def _terms(lines: DataFrame, *keys: str) -> DataFrame:
    """Number of times that each line holds each of its terms."""
    terms = F.explode(F.filter(F.split(F.lower("line"), r"[^\p{L}\p{N}.]+"), lambda term: term.rlike(r"[\p{L}\p{N}]")))
    terms = lines.select(*keys, terms.alias("term")).withColumn("term", F.rtrim("term", F.lit(".")))
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def own_licences(files: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(path, licence, cosine) of the files (path, text) that state a licence; whole texts are searched.

    An SPDX identifier counts before all else, without "-only", "-or-later" or "+" and with a cosine of 1.
    Of several statements the one with the largest cosine counts, then the last in alphabetical order.
    """
    spark = files.sparkSession
    stated = stored(_speaking(files), "licence-lines")
    # Many files share a line: each different one is compared once.
    lines = _terms(stated.dropDuplicates(["unit"]), "unit")
    lines = stored(lines, "licence-terms")
    total = lines.select(F.count_distinct("unit").alias("total"))
    idf = lines.groupBy("term").agg(F.count(F.lit(1)).alias("df")).crossJoin(total)
    idf = idf.select("term", (F.log((1 + F.col("total")) / (1 + F.col("df"))) + 1).alias("idf"))

    known = spark.createDataFrame([(i, *template) for i, template in enumerate(templates())], "template int, licence string, line string")
    weights = _terms(known, "licence", "template").join(idf, "term", "left").crossJoin(total)
    unseen = F.log(1 + F.col("total")) + 1
    weights = weights.select("licence", "template", "term", (F.col("tf") * F.coalesce("idf", unseen)).alias("weight"))
    lengths = weights.groupBy("licence", "template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_length"))
    weighted = lines.join(idf, "term").select("unit", "term", (F.col("tf") * F.col("idf")).alias("line_weight"))
    sizes = weighted.groupBy("unit").agg(F.sqrt(F.sum(F.col("line_weight") ** 2)).alias("line_length"))
    products = (
        weighted.join(F.broadcast(weights), "term")
        .groupBy("unit", "licence", "template")
        .agg(F.sum(F.col("weight") * F.col("line_weight")).alias("product"))
    )
    cosine = F.col("product") / F.col("line_length") / F.col("template_length")
    found = (
        products.join(sizes, "unit").join(F.broadcast(lengths), ["licence", "template"])
        .select("unit", "licence", cosine.alias("cosine"))
        .where(F.col("cosine") >= threshold)
    )
    names = F.create_map(*[F.lit(x) for name, pattern in NAMES.items() for x in (name, f"(?is){pattern}")])
    texts = stated.select("unit", "line").dropDuplicates(["unit"])
    found = found.join(texts, "unit").where(F.regexp_like("line", F.element_at(names, F.col("licence"))))
    found = stored(found.groupBy("unit").agg(F.max(F.struct("cosine", "licence")).alias("best")), "licence-matches")
    alike = stated.select("path", "unit").join(found, "unit").select("path", F.lit(False).alias("named"), "best.cosine", "best.licence")
    name = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"-only\b|-or-later\b|\+", "")
    named = files.select("path", F.lit(True).alias("named"), F.lit(1.0).alias("cosine"), name.alias("licence")).where("licence != ''")
    best = alike.unionByName(named).groupBy("path").agg(F.max(F.struct("named", "cosine", "licence")).alias("best"))
    return best.select("path", "best.licence", "best.cosine")


def file_licences(files: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per different path of `files` (path, text): path, licence, cosine, licence_from.

    licence_from is the path itself, or the directory whose licence file the licence comes from. All
    three are NULL for files that no licence reaches, because there is none or because the nearest
    licence file has terms that are not recognised. A NULL path
    names no file and has no licence; texts that are NULL or empty state nothing.
    """
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    own = stored(own_licences(files, threshold), "own-licences")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    # A notice without a licence only gives credit; other licence files have terms if they have words.
    terms = files.where(name.rlike(LICENCE_FILE) & ~name.rlike("(?i)^notice") & F.col("text").rlike(r"[\p{L}\p{N}]"))
    unknown = terms.select("path", F.lit(None).cast("string").alias("licence"), F.lit(None).cast("double").alias("cosine"))
    named = own.where(name.rlike(LICENCE_FILE)).unionByName(unknown)
    stating = named.groupBy(folder.alias("above")).agg(F.max(F.struct("cosine", "licence")).alias("stated"))

    folders = files.select(folder.alias("folder")).where("folder IS NOT NULL").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = F.array_union(F.array(F.lit("")), above)  # the top of a tree of relative paths
    climbing = folders.select("folder", F.explode(above).alias("above"))
    nearest = (
        climbing.join(stored(stating, "licence-folders"), "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "stated.licence")).alias("near"))
    )
    paths = files.select("path").distinct().withColumn("folder", folder)
    joined = paths.join(own, "path", "left").join(stored(nearest, "nearest-licences"), "folder", "left")
    return joined.select(
        "path",
        F.coalesce("licence", "near.licence").alias("licence"),
        "cosine",
        F.when(F.col("licence").isNotNull(), F.col("path")).when(F.col("near.licence").isNotNull(), F.col("near.above")).alias("licence_from"),
    )
