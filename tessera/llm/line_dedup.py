"""Removing runs of lines that an earlier document, or part of one, already has.

A line is removed when it lies in a run of lines of at least 50 words that also occurs
earlier.  Such a run is a union of windows that just reach 50 words, counted forwards
from a line or backwards from one.  Each window names its least line hash as its
fingerprint (winnowing), and equal windows name equal fingerprints; neighbouring windows
often name one line, and those whose line stands nowhere else are set aside unread.  The fingerprints that
recur are extended both ways to their windows, and every window but the earliest of
its kind goes.  All of this is plain DataFrame work on line hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import Steps
from tessera.llm.touched import split_touched

#: Words that a run must have before its repetitions go.
RUN_WORDS = 50
_KEY = ["doc", "sign"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _numbered_lines(docs: DataFrame) -> DataFrame:
    """One row per line with words: its document, number, hash and the words up to it."""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc"), F.xxhash64("text").alias("sign"), F.posexplode(_lines(docs["text"])).alias("line", "content"))
    content = F.trim("content")
    rows = rows.where(content != "").select(
        *_KEY,
        "line",
        F.xxhash64(content).alias("hash"),
        F.xxhash64(F.lit("second"), content).alias("hash2"),
        (F.length(content) - F.length(F.translate(content, " ", "")) + 1).alias("words"),
    )
    one_each = rows.repartition(*_KEY).dropDuplicates([*_KEY, "line"])
    return one_each.withColumn("upto", F.sum("words").over(Window.partitionBy(*_KEY).orderBy("line")))


def _windows(lines: DataFrame, words: int) -> DataFrame:
    """The windows that start and end at each line: fingerprint and its place, content and extent."""
    by_doc = Window.partitionBy(*_KEY)
    before = lines.withColumn("before", F.col("upto") - F.col("words"))
    sides = {
        "ahead": by_doc.orderBy("before").rangeBetween(Window.currentRow, words - 1),
        "back": by_doc.orderBy("upto").rangeBetween(1 - words, Window.currentRow),
    }
    for name, frame in sides.items():
        window = F.struct(F.collect_list(F.struct("hash", "line", "hash2")).over(frame).alias("content"), F.sum("words").over(frame).alias("size"))
        before = before.withColumn(name, window)
    window = before.select(*_KEY, F.explode(F.array("ahead", "back")).alias("w")).where(F.col("w.size") >= words)
    least = F.array_min("w.content")
    return window.select(
        *_KEY,
        least["hash"].alias("fingerprint"),
        F.xxhash64(*_KEY, least["line"]).alias("place"),
        F.xxhash64("w.content.hash").alias("content"),
        F.xxhash64("w.content.hash2").alias("content2"),
        F.array_min("w.content.line").alias("first"),
        F.array_max("w.content.line").alias("last"),
    )


def without_repeated_runs(docs: DataFrame, words: int = RUN_WORDS) -> DataFrame:
    """``docs``, all columns, with repeated runs of lines cut from ``text``, and ``n_lines_removed``.

    The earliest occurrence stays, also where the next one overlaps it: documents go by
    ``doc_id``, those without an id first, then by line.  Lines are compared without the spaces around them; words are what
    spaces part.  Blank lines count for nothing and go when they lie inside a removed
    window.  Rows with equal id and text are one document and lose the same lines.  A
    text that is null or has nothing to remove stays as it is, and one that repeats
    entirely becomes empty.  A column called ``n_lines_removed`` is replaced.
    """
    steps = Steps(docs.sparkSession, "line_dedup")
    windows = steps.keep(_windows(_numbered_lines(docs), words))
    places = windows.groupBy("fingerprint").agg(F.min("place").alias("one"), F.max("place").alias("other"))
    recurring = steps.keep(places.where("one < other").select("fingerprint"))
    seeds = steps.keep(windows.join(recurring, "fingerprint", "left_semi").drop("fingerprint", "place"))
    place = F.struct(*_KEY, "first", "last")
    earliest = steps.keep(
        seeds.groupBy("content", "content2").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest").drop("latest")
    )
    later = seeds.join(earliest, ["content", "content2"]).where(place > F.col("earliest"))
    own = F.struct("earliest.doc", "earliest.sign").eqNullSafe(F.struct(*_KEY))
    begin = F.when(own, F.greatest("first", F.col("earliest.last") + 1)).otherwise(F.col("first"))
    removed = later.select(*_KEY, F.explode(F.sequence(begin, "last")).alias("line")).groupBy(*_KEY).agg(F.collect_set("line").alias("removed"))

    removed = steps.keep(removed.withColumn("mark", F.xxhash64(*_KEY)))
    for table in (windows, recurring, seeds, earliest):
        steps.drop(table)

    doc = docs["doc_id"].cast("long").alias("doc")
    rows = docs.select(F.struct("*").alias("row"), doc, F.xxhash64("text").alias("sign")).withColumn("mark", F.xxhash64(*_KEY))
    touched, others = split_touched(steps, rows, removed)
    # A merge join at every size: the texts to cut are few, and the table of lines has no size bound.
    removed = removed.select(*[F.col(c).alias(f"removed_{c}") for c in _KEY], "removed").hint("merge")
    same = F.col("doc").eqNullSafe(F.col("removed_doc")) & (F.col("sign") == F.col("removed_sign"))
    touched = touched.join(removed, same, "left").select("row", "removed")
    marked = touched.unionByName(others.select("row", F.lit(None).cast("array<int>").alias("removed")))
    rest = F.transform(
        F.array(_lines(F.col("row.text"))),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")), lambda k: F.get(lines, k)), "\n"
        ),
    )[0]
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(rest)
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "n_lines_removed"]
    return marked.select(*columns, F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_lines_removed"))
