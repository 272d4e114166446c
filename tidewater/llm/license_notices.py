"""License notices in texts, found by votes of word pairs on diagonals.

A template is the wording of a notice.  Every two words in a row of every text are joined to the places
where templates have the same two.  Each hit votes for a diagonal, the word at which the template would
start.  A notice quoted word for word has all its votes on one diagonal; inserted or missing words move
the rest of it to a neighbouring one, so each diagonal is merged with those close to it.  A place
counts when it holds the share of the template's word pairs that the template asks for, each counted once.

Words are runs of ASCII letters and digits, A-Z lower-cased, and of all characters beyond ASCII.  Null and
empty texts have no words.  Repeated rows give repeated results.  A template, or phrase, with a share of 1 is found
only word for word, at every place where it stands.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import documents
from tidewater.operators.joins import broadcast_if_small

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    text: str
    share: float = 0.8
    named: bool = False  # its places are counted and reported


# Names of licenses whose every place is reported.
NAMED_LICENSES = [
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
]

# Wordings of common license notices.
NOTICES = [
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template("mit", "SPDX-License-Identifier: MIT", 1.0),
    Template("apache", "SPDX-License-Identifier: Apache-2.0", 1.0),
    Template("gpl", "SPDX-License-Identifier: GPL", 1.0),
    Template("bsd", "SPDX-License-Identifier: BSD", 1.0),
    Template("cc-by", "licensed under CC BY 4.0", 1.0),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0", 1.0),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", 1.0),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", 1.0),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", 1.0),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", 1.0),
]


def words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, NOT_WORD, -1), lambda w: w != "")


def _pairs(all_words: Column) -> Column:
    """Each word with the one after it."""
    return F.arrays_zip(all_words.alias("one"), F.slice(all_words, 2, F.greatest(F.size(all_words), F.lit(1))).alias("two"))


def template_pairs(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """The word pairs of each template and their places in it; templates need two words or more."""
    rows = [(i, *t) for i, t in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, label string, text string, share double, named boolean")
    return (
        table.withColumn("words", words(F.col("text")))
        .select("template", "label", "share", "named", (F.size("words") - 1).alias("pairs"), F.posexplode(_pairs(F.col("words"))))
        .where("col.two IS NOT NULL")
        .select("template", "label", "share", "named", "pairs", F.col("pos").alias("place"), _pair_hash().alias("hash"), "col.*")
    )


def _pair_hash() -> Column:
    return F.xxhash64("col.one", "col.two")


def license_notices(docs: DataFrame, templates: list[Template], id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``notices`` of each text of ``docs``: label, named, found share, first and last word.

    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    known = broadcast_if_small(template_pairs(spark, templates))
    text_words = docs.select(F.col(id).alias("id"), F.monotonically_increasing_id().alias("row"), words(F.col(text)).alias("words"))
    pairs = text_words.select("id", "row", F.size("words").alias("n_words"), F.posexplode_outer(_pairs(F.col("words")))).select(
        "id", "row", "n_words", F.coalesce("pos", F.lit(0)).alias("at"), _pair_hash().alias("hash"), "col.*"
    )
    text_row = ["id", "row", "n_words"]
    template = ["template", "label", "share", "named", "pairs"]
    # Which of a template's pairs are found, as bits of as many numbers as the longest template takes.
    longest = known.agg(F.coalesce(F.max("pairs"), F.lit(0))).first()[0]
    found = [f"found_{i}" for i in range(-(-longest // 64))]
    bits = [F.bit_or(F.expr(f"IF(place DIV 64 = {i}, shiftleft(1L, place % 64), 0L)")) for i in range(len(found))]
    votes = (
        pairs.join(known, ["hash", "one", "two"], "left")
        .where("template IS NOT NULL OR at = 0")  # the first word stands for a text without hits
        .groupBy(*text_row, *template, (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(*[b.alias(name) for b, name in zip(bits, found, strict=True)], F.min("at").alias("first"), F.max("at").alias("last"))
    )
    # Word for word, nothing may move; a notice with a lower share may have lost or gained words.
    drift = F.floor(F.col("pairs") * (1 - F.col("share")) + 1e-9)
    near = Window.partitionBy("row", "template").orderBy(F.col("diagonal") / F.greatest(drift, F.lit(0.5))).rangeBetween(-1, 1)
    merged = votes.select(
        *text_row, *template, "diagonal", F.min("first").over(near).alias("first"), F.max("last").over(near).alias("last"),
        *[F.bit_or(name).over(near).alias(name) for name in found],
    )
    share = sum((F.bit_count(name) for name in found), F.lit(0)) / F.col("pairs")
    rank = F.struct("found", -F.col("diagonal"))  # of several diagonals at one place, the best one stands for it
    places = merged.withColumn("found", share).withColumn("best", F.max(rank).over(near) == rank)
    notice = F.struct("label", "named", F.col("found").alias("share"), "first", (F.col("last") + 1).alias("last"))
    verified = F.when(F.col("best") & (F.col("found") >= F.col("share")), notice)
    return places.groupBy(*text_row).agg(F.collect_list(verified).alias("notices")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes, and where it names the best-known ones."""
    found = license_notices(documents(spark, folder), [*NAMED_LICENSES, *NOTICES])
    named = F.filter("notices", lambda n: n["named"])

    def label_list(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda n: n["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(named, lambda n: n["first"])).cast("long").alias("last_word"),
        label_list(named).alias("base_labels"),
        label_list(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
