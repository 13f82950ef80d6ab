"""Removal of repeated passages by overlapping windows of three lines.

Every three lines in a row are hashed. Where a window occurs more than once in
the corpus, its first occurrence stays and all later ones are marked. A line
goes if any marked window covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.graph import stored

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with every repeated window of lines removed but for its first occurrence.

    Occurrences are ordered by key, then by place in the text. Lines end at a
    newline and are compared as they are. Texts with fewer than three lines,
    null texts and rows with a null key stay unchanged; a text of which every
    line goes becomes empty. Rows that share a key are taken for one document,
    so a window that they repeat at the same place stays in all of them.
    """
    lines = F.split(docs[text], "\n", -1)
    hashed = docs.where(F.col(key).isNotNull() & F.col(text).contains("\n")).select(F.col(key).alias("id"), F.transform(lines, lambda x: F.xxhash64(x)).alias("h"))
    windows = hashed.where(F.size("h") >= WINDOW).select("id", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("h") - (WINDOW - 1)), lambda i: F.xxhash64(*[F.element_at("h", i + k) for k in range(WINDOW)])
    )).alias("at", "window"))
    repeated = windows.groupBy("window").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
    repeated = stored(repeated.where("n > 1").select("window", "first"), "repeated-windows")
    later = windows.join(repeated, "window").where("struct(id, at) > first")
    gone = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence(F.col("at"), F.col("at") + (WINDOW - 1))))))
    gone = stored(later.groupBy("id").agg(gone.alias("gone")), "covered-lines")

    def left_over(lines: Column) -> Column:
        """The lines between those that go, in time linear in their number."""
        before, after = F.concat(F.array(F.lit(-1)), gone["gone"]), F.concat(gone["gone"], F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))), "\n")

    joined = docs.join(gone.hint("merge"), docs[key] == gone["id"], "left")  # grows with the documents
    changed = F.when(gone["gone"].isNull(), docs[text]).otherwise(F.transform(F.array(lines), left_over)[0])  # splits a text once
    return joined.select(*[changed.alias(c) if c == text else docs[c] for c in docs.columns])
