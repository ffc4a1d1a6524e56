"""Licence scans by diagonal voting, in DataFrame functions only.

Every run of k words of every document is hashed and joined to the runs of the
licence templates. A match at word p of the document and word t of the template
votes for the diagonal p - t. Neighbouring diagonals are merged, so a span with
a few words added or left out still counts as one. A span is accepted if enough of
its template's words are found in it at their places, each counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases and their labels. A phrase counts only if all its words follow each other.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
OTHER_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
}
#: Opening passages of licence texts and notices, by label.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "apache": "you may not use this file except in compliance with the license you may obtain a copy of the license at "
    "http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing software "
    "distributed under the license is distributed on an as is basis",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "public-domain": "this is free and unencumbered software released into the public domain",
}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a run of a phrase and of a notice.
SHORT, LONG = 2, 5
#: How many words may be added or missing between merged diagonals of a notice,
#: and the share of its words that must be there.
DRIFT, COVERED = 6, 0.7
#: Stands for the document itself among its runs, so that documents without a match stay.
DOCUMENT = 0


def runs(hashes: Column, width: int) -> Column:
    """A hash of every ``width`` consecutive word hashes."""
    starts = F.when(F.size(hashes) >= width, F.sequence(F.lit(0), F.size(hashes) - width))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(*(hashes[i + k] for k in range(width)))), F.array().cast("array<bigint>"))


def word_hashes(text: Column) -> Column:
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")
    return F.transform(found, lambda w: F.xxhash64(w))


def templates(spark: SparkSession) -> DataFrame:
    """(run, at, template, label, base, width, length), a row for each run of
    each template: some hundreds of rows, fixed by the texts above."""
    phrases = [(t, label, t in BASE_PHRASES, SHORT) for t, label in (BASE_PHRASES | OTHER_PHRASES).items()]
    rows = [*phrases, *((text, label, False, LONG) for label, text in NOTICES.items())]
    table = spark.createDataFrame(
        [(k, *row, len(row[0].split())) for k, row in enumerate(rows)],
        "template int, text string, label string, base boolean, width int, length int",
    )
    each = F.when(F.col("width") == SHORT, runs(F.col("h"), SHORT)).otherwise(runs(F.col("h"), LONG))
    marker = spark.createDataFrame([(0, DOCUMENT, -1, None, False, 0, 0)], "at int, run long, template int, label string, base boolean, width int, length int")
    return (
        table.withColumn("h", word_hashes(F.col("text")))
        .select("*", F.posexplode(each).alias("at", "run"))
        .select(marker.columns)
        .union(marker)
    )


def spans(documents: DataFrame) -> DataFrame:
    """(row, doc_id, n_words, label, base, start, score): a row for each licence
    span, and one with a null label for each document, whatever it holds."""
    hashed = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), word_hashes(F.col("text").cast("string")).alias("h")
    )
    every = F.concat(F.array(F.lit(DOCUMENT).cast("long")), runs(F.col("h"), SHORT), runs(F.col("h"), LONG))
    # The arrays are made before the explode, which then copies only three numbers to each run.
    listed = hashed.select("row", "doc_id", F.size("h").alias("n_words"), every.alias("runs"))
    placed = listed.select("row", "doc_id", "n_words", F.posexplode("runs").alias("place", "run"))
    shorts = F.greatest(F.col("n_words") - (SHORT - 1), F.lit(0))
    position = F.col("place") - 1 - F.when(F.col("width") == LONG, shorts).otherwise(0)
    votes = (
        placed.join(F.broadcast(templates(documents.sparkSession)), "run")
        .withColumn("diagonal", position - F.col("at"))
        .repartition("row")  # matches only; all that follows groups within a document
        .groupBy("row", "doc_id", "n_words", "template", "label", "base", "width", "length", "diagonal")
        .agg(F.collect_set("at").alias("places"))
    )
    by_template = Window.partitionBy("row", "template").orderBy("diagonal")
    allowed = F.when(F.col("width") == LONG, DRIFT).otherwise(0)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_template) > allowed, F.lit(True))
    # Words of the template that some run of the span has at its place.
    words = F.expr("size(array_distinct(flatten(transform(flatten(collect_list(places)), a -> sequence(a, a + width - 1)))))")
    score = words / F.greatest("length", F.lit(1))
    return (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(by_template))
        .groupBy("row", "doc_id", "n_words", "template", "label", "base", "width", "length", "span")
        .agg(F.min(F.col("diagonal") + F.array_min("places")).alias("start"), score.alias("score"))
        .where((F.col("template") == -1) | (F.col("score") >= F.when(F.col("width") == LONG, COVERED).otherwise(1.0)))
        .select("row", "doc_id", "n_words", "label", "base", "start", "score")
    )


def scanned(documents: DataFrame) -> DataFrame:
    """One row for each document: its word count, the places of the base phrases
    (how many, and the first and last start, words from 0), the labels of those
    and of all spans (sorted, comma-joined), and the best span's score.

    Null and empty texts have no words, no labels and score 0. Rows that share
    an id are told apart.
    """
    base = F.col("base")
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return (
        spans(documents)
        .groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            labels(F.when(base, F.col("label"))).alias("base_labels"),
            labels(F.col("label")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("score"))), F.lit(0.0)).alias("score"),
        )
        .withColumn("n_words", F.col("n_words").cast("long"))
        .drop("row")
    )
