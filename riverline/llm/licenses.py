"""License notices in texts: fixed phrases, and longer notices by diagonal voting.

All runs of three words of the documents are joined with those of the notices.
A passage that follows a notice hits it again and again at the same offset
between the two, on one diagonal.  Diagonals next to each other belong together
where words were added or left out; a span counts if it covers enough of the notice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverline.llm.text_columns import let, pieces, places, window_hashes

# Everything but a-z, 0-9 and characters beyond ASCII parts words, once A-Z is lower-cased.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices as licenses ask for them, by label.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the MIT License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
RUN = 3


def _words(text: Column) -> Column:
    # lower() also changes letters beyond ASCII; they are word characters either way, and no phrase has one.
    return pieces(F.lower(text), SEPARATORS)


def _phrase_places(low: Column, words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after another; texts without them are not searched."""
    parts = phrase.split()
    there = reduce(Column.__and__, [F.contains(low, F.lit(p)) for p in parts])
    found = let(words, lambda w: F.filter(places(F.size(w) - (len(parts) - 1)), lambda i: reduce(Column.__and__, [F.get(w, i + j) == p for j, p in enumerate(parts)])))
    return F.when(there, found).otherwise(F.array().cast("array<int>"))


def notice_spans(docs: DataFrame, notices: list[tuple[str, str]], least: float = 0.6) -> DataFrame:
    """``doc_id``, ``text_hash``, ``label``, ``first_word``, ``last_word`` and
    ``cover`` of every span that has at least ``least`` of a notice's runs of
    words and is made of them to the same share.  Rows alike in id and text count once."""
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(notices)], "notice int, label string, notice_text string")
    known = known.select("notice", "label", F.posexplode(window_hashes(_words(F.col("notice_text")), RUN)).alias("notice_word", "run"))
    known = known.withColumn("runs", F.count("*").over(Window.partitionBy("notice")))
    runs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(window_hashes(_words(F.col("text")), RUN)).alias("word", "run"))
    # The notices are a fixed list of a few hundred runs of words.
    hits = runs.join(F.broadcast(known), "run").drop("run").distinct()
    row = ["doc_id", "text_hash", "notice", "label", "runs"]
    diagonals = hits.groupBy(*row, (F.col("word") - F.col("notice_word")).alias("offset")).agg(F.count("*").alias("votes"), F.min("word").alias("low"), F.max("word").alias("high"))
    along = Window.partitionBy(*row).orderBy("offset")
    apart = F.coalesce(F.col("offset") - F.lag("offset").over(along) > 2, F.lit(True))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along)).groupBy(*row, "span")
    spans = merged.agg(F.sum("votes").alias("votes"), F.min("low").alias("first_word"), (F.max("high") + RUN - 1).alias("last_word"))
    length = F.col("last_word") - F.col("first_word") - (RUN - 2)
    spans = spans.withColumn("cover", F.least(F.lit(1.0), F.col("votes") / F.col("runs")))
    return spans.where((F.col("cover") >= least) & (F.col("votes") >= least * length)).select("doc_id", "text_hash", "label", "first_word", "last_word", "cover")


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_words``, ``places`` (word
    numbers of all phrases, from 0), ``phrase_labels``, ``spans`` (of notices,
    by place) and ``score``: 1 with a phrase, else the best cover of a notice,
    else 0.  A null or empty text has no words, no phrases and no spans."""
    text = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower(F.coalesce("text", F.lit(""))).alias("low"))
    text = text.withColumn("words", pieces(F.col("low"), SEPARATORS))
    found = {p: _phrase_places(F.col("low"), F.col("words"), p) for p in phrases}
    each = text.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.array(*found.values()).alias("found"))
    labels = F.array(*[F.when(F.size(F.get("found", F.lit(i))) > 0, label) for i, label in enumerate(phrases.values())])
    each = each.select("doc_id", "text_hash", "n_words", F.flatten("found").alias("places"), F.array_compact(labels).alias("phrase_labels"))
    spans = notice_spans(docs, notices).groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    spans = spans.agg(F.array_sort(F.collect_list(F.struct("first_word", "last_word", "label", "cover"))).alias("spans"))
    joined = each.join(spans, each["doc_id"].eqNullSafe(spans["id"]) & (each["text_hash"] == spans["hash"]), "left")
    cover = F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0))
    none = F.array().cast(spans.schema["spans"].dataType)
    return joined.select("doc_id", "n_words", "places", "phrase_labels", F.coalesce("spans", none).alias("spans"), F.when(F.size("places") > 0, 1.0).otherwise(cover).alias("score"))
