"""License notices in texts, found by MinHash over overlapping windows.

Texts and templates are sets of five-word shingles; a template of fewer words is
one shingle, which is compared with shingles of that many words. Windows of each text collide
with a template if the smallest value of some hash function over both sets is the
same; each of the ``BANDS`` functions is a band of one row. Collisions are then
checked exactly: the text must hold at least 80% of the template's shingles
within one window.
"""

from __future__ import annotations

from importlib.resources import files

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.common import materialize, once, read_table

SHINGLE = 5
CONTAINMENT = 0.8
#: A window has four times the template's size class, so similarity is at least 0.8 / 8.2 for
#: templates just above half their class, and 1 - (1 - 0.8 / 8.2) ** 80 exceeds 0.999.
BANDS = 80
#: Bits of the filter that tells which shingles occur in any template.
FILTER_BITS = 1 << 20

#: Notices as projects print them. The GPL's is the part of its file header that tells it from other versions and the LGPL.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "Distributed under the MIT License.", "Under the terms of the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License 2.0."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.0.",
        "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-4.0": ["Licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "BSD": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "Licensed under the BSD License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "all-rights-reserved": ["All rights reserved."],
}


def known_notices() -> dict[str, list[str]]:
    """``NOTICES`` and the full texts in ``license_texts``, whose names begin with the license."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted((files("tidewire.llm") / "license_texts").iterdir(), key=lambda f: f.name):
        found.setdefault(file.name.removesuffix(".txt").split("_")[0], []).append(file.read_text("utf-8"))
    return found


_WORDS = r"regexp_extract_all(lower(text), '[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+', 0)"


def _places(width: int) -> str:
    """Places of all shingles of so many words."""
    return f"if(size(words) < {width}, cast(array() as array<int>), sequence(0, size(words) - {width}))"


def _hash(width: int) -> str:
    return "xxhash64(" + ", ".join(f"get(words, i + {k})" for k in range(width)) + ")"


def _bits(code: str) -> list[str]:
    """The two places of a shingle in the filter."""
    return [f"pmod({code}, {FILTER_BITS}L)", f"pmod(shiftright({code}, 32), {FILTER_BITS}L)"]


def _shingles(words: Column, width: Column) -> Column:
    """The distinct shingles of a list of words."""
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.array_distinct(F.transform(places, lambda i: F.array_join(F.slice(words, i, width), " ")))


def _signature(shingles: Column) -> Column:
    """The smallest hash over the shingles, for each band."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.struct(band.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band))).alias("low")),
    )


def _templates(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """Templates with their shingles, the words of each, and size class, the next power of two."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    df = spark.createDataFrame(rows, "license string, text string").withColumn("words", once(F.expr(_WORDS))).where("size(words) > 0")
    df = df.withColumn("width", F.least(F.size("words"), F.lit(SHINGLE)))
    df = df.withColumn("template", _shingles(F.col("words"), F.col("width")))
    return materialize(df.withColumn("class", F.pow(F.lit(2), F.ceil(F.log2(F.size("template")))).cast("int")), "license-templates")


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """License notices in ``text``, one row for each document and license.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``license``, ``containment`` (the share of the notice's shingles that
    the best window holds) and ``first_word``, where that window begins. Letter
    case and punctuation don't matter. Null and wordless texts have no rows; equal
    ids count as one document. ``notices`` is a small dictionary from names to
    lists of texts, by default ``known_notices()``; a longer library should be
    scanned in several parts.
    """
    templates = _templates(docs.sparkSession, known_notices() if notices is None else notices)
    codes: dict[tuple[int, int], set[int]] = {}
    bits = np.zeros(FILTER_BITS // 32, dtype=np.int64)
    for width in range(1, SHINGLE + 1):
        code = templates.where(F.col("width") == width).withColumn("i", F.explode(F.expr(_places(width)))).withColumn("code", F.expr(_hash(width)))
        for row in code.select("class", "code", F.expr(f"array({', '.join(_bits('code'))})").alias("bits")).distinct().collect():
            codes.setdefault((width, row["class"]), set()).add(row["code"])
            for bit in row["bits"]:
                bits[bit // 32] |= 1 << bit % 32
    widths = sorted({width for width, _ in codes})
    if not widths:
        return docs.sparkSession.createDataFrame([], "doc_id long, license string, containment double, first_word int")

    # Only windows that hold shingles of a template can match it, and most texts have none.
    words = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", once(F.expr(_WORDS)).alias("words"))
    touched = words.withColumn("known", F.lit(bits))
    for width in widths:
        is_set = " and ".join(f"(shiftright(element_at(known, cast({bit} div 32 as int) + 1), cast({bit} % 32 as int)) & 1) = 1" for bit in _bits(_hash(width)))
        touched = touched.withColumn(f"hits{width}", once(F.expr(f"filter({_places(width)}, i -> {is_set})")))
    touched = touched.where(" or ".join(f"size(hits{width}) > 0" for width in widths))

    # Windows of four class sizes start every two, so any passage of twice the class size lies within one.
    starts = once(F.flatten(F.array(*(_starts(width, size, sorted(own)) for (width, size), own in sorted(codes.items())))))
    passage = once(F.slice("words", F.col("at.start") + 1, 4 * F.col("at.class") + F.col("at.width") - 1)).alias("passage")
    passages = touched.select("doc_id", "words", F.explode(starts).alias("at")).select("doc_id", "at", passage)
    windows = passages.select("doc_id", "at", once(_shingles(F.col("passage"), F.col("at.width"))).alias("shingles"))
    keys = windows.select("*", F.explode(_signature(F.col("shingles"))).alias("key"))
    marked = templates.select("license", "template", "width", F.col("class").alias("size"), F.explode(_signature(F.col("template"))).alias("key"))
    pairs = keys.join(F.broadcast(marked), (F.col("at.class") == F.col("size")) & (F.col("at.width") == F.col("width")) & (keys["key"] == marked["key"]))
    held = F.size(F.array_intersect("shingles", "template")) / F.size("template")
    found = pairs.select("doc_id", "license", "at.start", held.alias("containment")).where(F.col("containment") >= CONTAINMENT)
    best = F.max(F.struct("containment", (-F.col("start")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "license").agg(best).select("doc_id", "license", "best.containment", (-F.col("best.before")).alias("first_word"))


def _starts(width: int, size: int, codes: list[int]) -> Column:
    """The windows of a size class that hold any of its shingles, if the text has enough of them for a match."""
    code = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(width)))
    hits = F.filter(f"hits{width}", lambda i: F.array_contains(F.lit(np.array(codes, dtype=np.int64)), code(i)))
    # Templates have more than half of their class size.
    enough = F.filter(F.array(hits), lambda own: F.size(own) >= max(1, CONTAINMENT * size / 2))
    return F.array_distinct(F.flatten(F.flatten(F.transform(enough, lambda own: F.transform(own, lambda hit: _windows(hit, width, size))))))


def _windows(hit: Column, width: int, size: int) -> Column:
    """The windows of a size class that hold a place; the first starts at 0."""
    last = F.floor(hit / (2 * size)).cast("int")
    return F.transform(
        F.sequence(F.greatest(last - 1, F.lit(0)), last),
        lambda step: F.struct(F.lit(width).alias("width"), F.lit(size).alias("class"), (step * 2 * size).cast("int").alias("start")),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, folder, "documents"))
