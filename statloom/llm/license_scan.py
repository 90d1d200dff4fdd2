"""Find licences in documents: short notices, the headers of source files, and full texts.

Each template is looked for in overlapping windows of its own scale: windows of 2 * L words, one every L words, hold
any template of up to L words whole. Windows and templates are compared as sets of shingles, of three words for short notices
and five for longer texts. MinHash bands retrieve the templates that a window may hold, and the exact share of the
template's shingles in the window decides. Only shingles of templates of the window's scale take part, so prose around
a licence doesn't dilute the comparison. A template then makes up at least a sixth of its window's known shingles, and
with one minimum to a band and 32 bands it is retrieved with a probability of at least 99.7 %.

Everything runs as DataFrame functions.
"""

from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.words import computed, runs
from statloom.session import ensure_checkpoint_dir

#: Words in the shingles of notices of up to ``SHORT`` words, and of longer texts.
SHINGLES = (3, 5)
SHORT = 64
BANDS = 32
#: Notices and file headers as licensors ask to state them: name, then text.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                 "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                 "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                 "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
)
#: Full texts, one file for each licence. They serve to recognise licences, not as copies to ship with software.
TEXTS = Path(__file__).parent / "licenses"


def known_licenses() -> list[tuple[str, str]]:
    """Name and text of every notice, header and full text that comes with the library."""
    return [*NOTICES, *((p.stem, p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt")))]


def _words(df: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` with ``_words``, its lower-cased runs of letters and digits."""
    clean = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
    return computed(df, "_words", F.split(clean, " ")).drop(text)


def _shingle(k: int) -> Callable[[Column], Column]:
    """Hash of the ``k`` words from a given one on."""
    return lambda i: F.xxhash64(F.lit(k), *(F.get("_words", i + j) for j in range(k)))


def _bands(shingles: str) -> Column:
    """One minimum of the set for each band, as (band, least)."""
    least = lambda b: F.array_min(F.transform(shingles, lambda s: F.xxhash64(F.lit(b), s)))
    return F.array(*(F.struct(F.lit(b).alias("band"), least(b).alias("least")) for b in range(BANDS)))


def license_templates(spark: SparkSession, licenses: Iterable[tuple[str, str]]) -> DataFrame:
    """(template, license, scale, own, covers) for every text of at least three words.

    ``scale`` is the smallest power of two, from 8 on, that is no less than the number of words. ``own`` has
    the text's shingles of its scale, ``covers`` those of both sizes.
    """
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(licenses)], "template int, license string, _text string")
    short, long = (F.array_distinct(runs("_words", k, _shingle(k))) for k in SHINGLES)
    scale = F.greatest(F.lit(8), F.pow(2, F.ceil(F.log2(F.size("_words"))))).cast("int")
    sized = _words(rows, "_text").select("template", "license", scale.alias("scale"), short.alias("short"), long.alias("long"))
    return sized.select("template", "license", "scale", F.when(F.col("scale") <= SHORT, F.col("short")).otherwise(F.col("long")).alias("own"),
                        F.concat("short", "long").alias("covers")).where(F.size("own") > 0)


def find_licenses(docs: DataFrame, licenses: Iterable[tuple[str, str]] | None = None, least: float = 0.8,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, text_key, license, first_word, share) for every licence that a document holds.

    ``licenses`` has names and texts of any length, by default all that come with the library; one licence may have several.
    Of these, the one of which a window holds most shingles counts. ``share`` is the part of its shingles that are there, at least
    ``least``, and ``first_word`` the number of the word where that window's known shingles start. Many licences share most of their
    words. One is left out where what was found of it (up to one shingle in 100) also stands in the text of another, of which
    more was found: no GPL notice is reported for the AGPL's, which has nearly the same words, but one is for a document with
    both. Null and empty texts hold none; repeated documents are reported once. ``text_key`` tells repeated keys apart.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    templates = license_templates(docs.sparkSession, known_licenses() if licenses is None else licenses).checkpoint()
    fewest = templates.groupBy("scale").agg(F.min(F.ceil(F.size("own") * F.lit(least))).alias("fewest"))
    vocabulary = templates.select("scale", F.explode("own").alias("shingle")).distinct().join(fewest, "scale")

    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("_text"))
    both = runs("_words", SHINGLES[0], lambda i: F.array(*(_shingle(k)(i) for k in SHINGLES)))
    at = (_words(rows, "_text").select("id", "text_key", F.posexplode(both).alias("at", "both"))
          .select("id", "text_key", "at", F.explode("both").alias("shingle")).join(F.broadcast(vocabulary), "shingle"))
    step = F.floor(F.col("at") / F.col("scale"))
    windows = (at.withColumn("window", F.explode(F.array(step - 1, step))).groupBy("id", "text_key", "scale", "window")
               .agg(F.collect_set("shingle").alias("held"), F.min("at").alias("first_word"), F.first("fewest").alias("fewest"))
               .where(F.size("held") >= F.col("fewest")).withColumn("place", F.monotonically_increasing_id()).checkpoint())

    bands = templates.select("template", "scale", F.inline(_bands("own")))
    candidates = (windows.select("place", "scale", F.inline(_bands("held"))).join(F.broadcast(bands), ["scale", "band", "least"])
                  .select("place", "template").distinct())
    found = (windows.drop("scale").join(candidates, "place").join(F.broadcast(templates), "template")
             .withColumn("found", F.array_intersect("held", "own")).withColumn("share", F.size("found") / F.size("own")).where(F.col("share") >= least))
    best = found.groupBy("id", "text_key", "license").agg(F.max_by(
        F.struct("license", "first_word", "share", "found", "covers"), F.struct(F.size("found"), "share", -F.col("first_word"))).alias("best"))

    def explained(one: Column, other: Column) -> Column:
        more = F.struct(F.size(other["found"]), other["share"]) > F.struct(F.size(one["found"]), one["share"])
        return (other["license"] != one["license"]) & more & (100 * F.size(F.array_except(one["found"], other["covers"])) <= F.size(one["found"]))

    # A document has at most one entry for each licence here.
    told = best.groupBy("id", "text_key").agg(F.collect_list("best").alias("all")).select("id", "text_key", F.explode(
        F.filter("all", lambda one: ~F.exists("all", lambda other: explained(one, other)))).alias("one"))
    return told.select(F.col("id").alias(key), "text_key", "one.license", "one.first_word", "one.share")
