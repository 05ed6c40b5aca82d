"""Licence notices in texts, found by comparing word bigrams with licence templates.

Lines, and short texts as a whole, are normalised (lower case, letters and digits only)
and compared with each template by the Dice coefficient of their sets of word bigrams.
A passage and a template can only reach the threshold if their sizes are close, so the
sizes alone rule most templates out before any bigram is compared.  The best template
wins, the first by name on a tie.

NULL and empty texts and passages of one word match nothing.  Each passage found is a row,
so a text may have several, and a repeated text repeats its rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import let, with_computed

LEAST_DICE = 0.8

#: Customary notices, by licence identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def template_bigrams(text: str) -> list[str]:
    """The distinct word bigrams of a template."""
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def word_bigrams(text: Column) -> Column:
    """The distinct word bigrams of a passage."""

    def pair_up(words: Column) -> Column:
        pairs = F.greatest(F.size(words) - 1, F.lit(0))
        return F.array_distinct(F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat_ws(" ", a, b)))

    return let(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), pair_up)


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, text: str = "text", key: str = "doc_id", least: float = LEAST_DICE) -> DataFrame:
    """``key``, ``line`` (from 0; -1 for the whole text), ``license`` and ``dice`` of each notice."""
    known = [(name, template_bigrams(t)) for name, texts in (templates or TEMPLATES).items() for t in texts]
    longest = max((len(grams) for _, grams in known), default=0) * (2 - least) / least
    shortest = min((len(grams) for _, grams in known), default=0) * least / (2 - least)

    lines = F.split(text, "\n")
    whole = F.when((F.size(lines) > 1) & (F.length(text) < 32 * (longest + 1)), F.replace(text, F.lit("\n"), F.lit(" ")))
    passages = F.concat(F.transform(lines, lambda line, i: F.struct(i.alias("line"), line.alias("passage"))), F.array(F.struct(F.lit(-1).alias("line"), whole.alias("passage"))))
    passages = docs.select(F.col(key).alias("key"), F.inline(passages)).where("passage is not null")
    passages = with_computed(passages, "grams", word_bigrams(F.col("passage")))
    passages = passages.withColumns({"n": F.size("grams"), "passage": F.monotonically_increasing_id()}).where(F.col("n").between(max(shortest, 1), longest))

    # Few bigrams of a text stand in any template, so the join leaves few rows to count.
    spark = docs.sparkSession
    wanted = [(name, number, len(grams), gram) for number, (name, grams) in enumerate(known) for gram in grams]
    wanted = F.broadcast(spark.createDataFrame(wanted, "license string, template int, size int, gram string"))
    close = F.col("n").between(F.col("size") * (least / (2 - least)), F.col("size") * ((2 - least) / least))
    shared = passages.select("key", "line", "passage", "n", F.explode("grams").alias("gram")).join(wanted, "gram").where(close)
    scores = shared.groupBy("passage", "key", "line", "template").agg((2 * F.count("*") / F.first(F.col("n") + F.col("size"))).alias("dice"), F.first("license").alias("license"))
    best = scores.where(F.col("dice") >= least).groupBy("passage", "key", "line").agg(F.min(F.struct((-F.col("dice")).alias("rank"), "license")).alias("best"))
    return best.select(F.col("key").alias(key), "line", "best.license", (-F.col("best.rank")).alias("dice"))
