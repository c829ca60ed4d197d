"""Find the licence that applies to every file of a source tree.

A file's own licence is the template most like one of its passages, by cosine
of TF-IDF vectors, or the one it declares by an SPDX identifier.  Passages are
lines, paragraphs, comments and the whole header, and for a licence file its
whole text.  A file without a licence of its own inherits from the nearest
directory above it that has a licence file, recognised or not.
"""

from __future__ import annotations

import math
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.tables import saved, text_or_empty

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General "
        "Public License as published by the Free Software Foundation, either version {1} of the License, or (at your "
        "option) any later version.")
_GNU_END = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
            "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License "
            "for more details. You should have received a copy of the GNU {0}General Public License along with this program. "
            "If not, see <https://www.gnu.org/licenses/>.")
_APACHE = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
           "with the License. You may obtain a copy of the License at")
_APACHE_END = (" http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
               "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
               "KIND, either express or implied. See the License for the specific language governing permissions and "
               "limitations under the License.")
_FOUNDATION = ("Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the "
               "NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF "
               "licenses this file to you under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
               "except in compliance with the License. You may obtain a copy of the License at")


def _gnu(kind: str, version: str) -> list[str]:
    short = f"licensed under the GNU {kind}General Public License, version {version}"
    return [short, f"This work is {short}", _GNU.format(kind, version), (_GNU + _GNU_END).format(kind, version),
            f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, version {version}",
            f"under the terms of the GNU {kind}General Public License version {version} as published by the Free Software Foundation"]


#: Usual wordings of licence notices and file headers, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the Apache License",
                   _APACHE, _APACHE + _APACHE_END, _FOUNDATION, _FOUNDATION + _APACHE_END],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license",
            "Use of this source code is governed by an MIT-style license"],
    "BSD-2-Clause": ["Licensed under the 2-clause BSD license"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
                     "Licensed under the 3-clause BSD license"],
    "MIT OR GPL-1.0": ["Dual licensed under the MIT and GPL licenses"],
    "MIT OR GPL-2.0": ["Dual licensed under the MIT or GPL Version 2 licenses"],
    "GPL-3.0": [*_gnu("", "3"), "Licensed under the GPL v3"],
    "GPL-2.0": [*_gnu("", "2"), "Licensed under the GPL v2"],
    "LGPL-3.0": [*_gnu("Lesser ", "3"), "Licensed under the LGPL v3"],
    "LGPL-2.1": [*_gnu("Lesser ", "2.1"), "Licensed under the LGPL v2.1"],
    "GPL-1.0": _gnu("", "1")[2:4],
    "LGPL-2.0": _gnu("Library ", "2"),
    "AGPL-3.0": _gnu("Affero ", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
                "this file except in compliance with the License. You may obtain a copy of the License at"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 License",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 License",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: A word that a passage must have, where licences differ in little else.
_DECISIVE = {"MIT OR GPL-1.0": "dual", "MIT OR GPL-2.0": "2", "GPL-2.0": "2", "GPL-3.0": "3", "LGPL-2.1": "2.1", "LGPL-3.0": "3", "AGPL-3.0": "affero",
             "GPL-1.0": "1", "LGPL-2.0": "library", "MPL-1.1": "1.1", "MPL-2.0": "2",
             "CC-BY-4.0": "4", "CC-BY-SA-4.0": "4", "CC-BY-NC-4.0": "4"}
#: Every template has one of these in it, and so has every passage outside licence files that is compared.
_NOTICE = r"(?i)licen[cs]e|\bterms of\b|redistribution|permission"
#: Names of files that license their directory and all below it.
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([._-].*)?$"
_SPDX = r"(?i)SPDX-License-Identifier:[ \t]*\(?([a-z0-9.+-]*[a-z0-9+](?: +(?:AND|OR|WITH) +[a-z0-9.+-]*[a-z0-9+])*)"
_MARK = r"[ \t]*(?:#|//|--|;|%)"
MIN_COSINE = 0.6
#: Long texts share many common words, so a full licence text must be met almost word for word.
MIN_COSINE_FULL = 0.85
#: The licence of a licence file that is like no template.
UNKNOWN = "unknown"


def _templates() -> list[tuple[int, str, str, str | None, bool]]:
    """Number, licence, text and decisive word of every template, and whether it is a full licence text."""
    full = [(p.name.removesuffix(".txt"), p.read_text(encoding="utf-8"), True)
            for p in sorted(package_files(__package__).joinpath("licence_texts").iterdir(), key=lambda p: p.name)]
    if not full:
        raise FileNotFoundError("the package was shipped without its licence texts")
    # The permission alone, as it stands where blank lines part a header.
    full += [(name, text[text.index("Permission is"):text.index("The above")], True) for name, text, _ in full if name == "MIT"]
    notices = [(name, text, False) for name, texts in TEMPLATES.items() for text in texts]
    return [(i, name, text, _DECISIVE.get(name), whole) for i, (name, text, whole) in enumerate(notices + full)]


def _terms(rows: DataFrame, key: list[str]) -> DataFrame:
    """Weight of each term in the ``passage`` of a row before IDF: 1 + log of its count.  ``2.0`` and ``2`` are one term."""
    plain = F.regexp_replace(F.lower("passage"), r"([0-9])\.0(?![0-9])", "$1")
    terms = F.regexp_extract_all(plain, F.lit(r"\p{L}+|\p{N}+(?:\.[0-9]+)?"), 0)
    return (rows.select(*key, F.explode(terms).alias("term")).groupBy(*key, "term")
            .agg((F.log(F.count(F.lit(1))) + 1).alias("n")))


def _template_terms(spark: SparkSession) -> tuple[DataFrame, float]:
    """Weight ``b`` of every term of every template in a vector of length 1, with the term's IDF; and the IDF of other terms."""
    templates = _templates()
    terms = _terms(spark.createDataFrame(templates, "template int, licence string, passage string, decisive string, whole boolean"),
                   ["template", "licence", "decisive", "whole"])
    idf = F.log(len(templates) / F.count(F.lit(1)).over(Window.partitionBy("term"))) + 1
    length = F.sqrt(F.sum((F.col("n") * F.col("idf")) ** 2).over(Window.partitionBy("template")))
    return saved(terms.withColumn("idf", idf).withColumn("b", F.col("n") * F.col("idf") / length).drop("n"),
                 "template_terms"), math.log(len(templates)) + 1


def match_notices(passages: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The best template for each distinct ``passage``: its ``md5``, ``licence``, ``cosine``.

    Passages less alike than ``min_cosine`` are left out.  How telling a term is
    follows from the templates alone, so a passage is judged the same in every
    source tree; ties go to the first licence by name.

    All terms of a passage stay in the task that its text was sent to.
    """
    template, other_idf = _template_terms(passages.sparkSession)
    idf = template.select("term", "idf").distinct()
    texts = passages.groupBy(F.md5("passage").alias("md5")).agg(F.first("passage").alias("passage"))
    # The templates are a fixed list, so their copies have a known size.
    vector = _terms(texts, ["md5"]).join(F.broadcast(idf), "term", "left").select(
        "md5", "term", (F.col("n") * F.coalesce("idf", F.lit(other_idf))).alias("a"))
    vector = vector.withColumn("length", F.sqrt(F.sum(F.col("a") ** 2).over(Window.partitionBy("md5"))))
    alike = (vector.join(F.broadcast(template.drop("idf")), "term").groupBy("md5", "template", "licence", "whole")
             .agg(F.sum(F.col("a") * F.col("b") / F.col("length")).alias("cosine"),
                  F.max(F.col("decisive").isNull() | (F.col("term") == F.col("decisive"))).alias("decided")))
    least = F.when(F.col("whole"), F.greatest(F.lit(min_cosine), F.lit(MIN_COSINE_FULL))).otherwise(min_cosine)
    best = alike.filter(F.col("decided") & (F.col("cosine") >= least)).groupBy("md5", "licence").agg(F.max("cosine").alias("cosine"))
    rank = Window.partitionBy("md5").orderBy(F.desc(F.round("cosine", 9)), "licence")
    return best.withColumn("rank", F.row_number().over(rank)).filter("rank = 1").drop("rank")


def _passages(text: Column, whole: Column) -> Column:
    """All passages of a text that can be a notice; for a licence file (``whole``) all there are, and the text itself."""
    # Comments and code that follow each other without a blank line are parted first.
    parted = F.regexp_replace(text, r"(?m)^(" + _MARK + r"[^\n]*)\n(?!" + _MARK + ")", "$1\n\n")
    parted = F.regexp_replace(parted, r"(?m)^((?!" + _MARK + r")[^\n]+)\n(?=" + _MARK + ")", "$1\n\n")
    parted = F.regexp_replace(F.regexp_replace(parted, r"\*/", "*/\n\n"), r"/\*", "\n\n/*")
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike("^" + _MARK + r"|^\s*$")), False)
    header = F.array_join(F.slice(lines, 1, F.greatest(code - 1, F.lit(0)).cast("int")), "\n")
    found = F.concat(
        lines, F.split(parted, r"\n\s*\n"), F.split(parted, r"\n[^\p{L}\p{N}\n]*(?=\n)"), F.array(header),
        F.regexp_extract_all(text, F.lit(r"(?s)/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?'''"), 0))
    found = F.when(whole, F.concat(found, F.array(text))).otherwise(F.filter(found, lambda p: p.rlike(_NOTICE)))
    return F.array_distinct(F.transform(found, F.trim))


def find_licences(files: DataFrame) -> DataFrame:
    """The licence of every row of ``files`` (``path`` with ``/`` between directories, ``text``).

    Returns ``path``, ``licence``, ``cosine`` and ``found_in``: the path itself
    for a notice of its own, or the directory it inherits from ('' is the root).
    All three are NULL where nothing applies.  Of several notices in a file, or
    licence files in a directory, the most alike counts; a declared SPDX
    expression has cosine 1 and is returned without "-only" and "-or-later".  A
    licence file like no template has licence :data:`UNKNOWN` and cosine 0, and so has
    what inherits from it: it may forbid what a licence further up allows.  A
    NULL path has no directory and only its own notices; rows with the same path
    share them.
    """
    folder, name = F.regexp_replace("path", "/?[^/]*$", ""), F.regexp_extract("path", "[^/]*$", 0)
    whole = F.coalesce(name.rlike(_LICENCE_FILE), F.lit(False))
    text = F.regexp_replace(text_or_empty(), r"\r\n?", "\n")
    texts = files.select("path", text.alias("text"), whole.alias("whole")).filter(F.col("whole") | F.col("text").rlike(_NOTICE))
    declared = (texts.select("path", F.explode(F.regexp_extract_all("text", F.lit(_SPDX), 1)).alias("licence"))
                .select("path", F.lit(1.0).alias("cosine"),
                        F.regexp_replace("licence", r"(?i)(-only|-or-later|\+)(?= |$)", "").alias("licence")))
    undeclared = F.regexp_replace("text", r"(?i)SPDX-License-Identifier[^\n]*", "")
    passages = saved(texts.select("path", F.explode(_passages(undeclared, F.col("whole"))).alias("passage")), "notices")
    notices = saved(match_notices(passages), "matched_notices")
    matched = passages.select("path", F.md5("passage").alias("md5")).join(notices, "md5").select("path", "cosine", "licence")
    best = F.max(F.struct("cosine", "licence")).alias("best")
    unread = files.filter(whole).select("path", F.lit(0.0).alias("cosine"), F.lit(UNKNOWN).alias("licence"))
    own = saved(matched.unionByName(declared).unionByName(unread).groupBy("path").agg(best), "own_licences")

    licensed = own.filter(name.rlike(_LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.max("best").alias("rule"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = files.select(folder.alias("folder")).filter("folder IS NOT NULL").distinct()
    inherited = saved(folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
                      .groupBy("folder").agg(F.max_by(F.struct("above", "rule"), F.length("above")).alias("from")), "inherited")
    return (files.select("path", folder.alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
            .select("path", F.coalesce("best.licence", "from.rule.licence").alias("licence"),
                    F.coalesce("best.cosine", "from.rule.cosine").alias("cosine"),
                    F.when(F.col("best").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("found_in")))
