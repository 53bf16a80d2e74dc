"""Rebuild conversations from messages that quote what they answer.

Quoted lines begin with one ``>`` per level. With one level taken off, a
message's quotation is the text of the message it answers, or parts of it.
Hashes of the normalised texts, and else of single lines, link replies to
originals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawprint.sources.store import materialize, new_run_dir

MARKS = r"^\s*((?:>\s?)*)"
# The line that introduces a quotation, such as "On Monday Ann wrote:".
INTRODUCTION = r"(?m)^On .{1,200} wrote:\s*\n(?=\s*>)"

# How many levels of quotations are compared when the whole ones differ.
KEPT_LEVELS = (2, 1, 0)


def quoted_lines(text: Column) -> Column:
    """The lines of a message with their quote level and their content without marks."""
    lines = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), INTRODUCTION, ""), "\r?\n")
    return F.transform(
        lines,
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", "")).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("content"),
        ),
    )


def normalised(line: Column) -> Column:
    return F.lower(F.regexp_replace(F.trim(line), r"\s+", " "))


def line_hashes(lines: Column) -> Column:
    """Hashes of the different lines of an array that aren't blank."""
    return F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), lambda x: F.xxhash64(normalised(x))))


def passage_hash(lines: Column, level: int) -> Column:
    """Hash of the lines from ``level`` on, their deeper levels kept; null if they are blank.

    Case and white space don't count.
    """
    kept = F.filter(lines, lambda x: (x["level"] >= level) & (F.trim(x["content"]) != ""))
    plain = F.transform(kept, lambda x: F.concat((x["level"] - level).cast("string"), F.lit(" "), normalised(x["content"])))
    return F.when(F.size(kept) > 0, F.xxhash64(F.array_join(plain, "\n")))


def most_quoted(messages: DataFrame, linked: DataFrame) -> DataFrame:
    """(id, parent): the earlier message that said most of the lines quoted by a message not yet linked.

    Candidates are the messages that said a quoted line first, so a line that
    many messages share leads to one of them.
    """
    quoted = messages.join(linked, "id", "left_anti").select("id", "at", F.explode("quoted").alias("line")).distinct()
    said = (
        messages.where("id IS NOT NULL AND at IS NOT NULL")
        .select("id", "at", F.explode(line_hashes(F.split("text", "\n"))).alias("line"))
    )
    first = said.groupBy("line").agg(F.min(F.struct("at", "id")).alias("original"))
    near = quoted.join(first, "line").where("original.at < at").select("id", "original").distinct()
    lines = said.select(F.col("id").alias("parent"), "line").distinct()
    shared = quoted.select("id", "line").distinct().join(near, "id").withColumn("parent", F.col("original.id")).join(lines, ["parent", "line"])
    counted = shared.groupBy("id", "original").agg((-F.count("line")).alias("fewer"))
    best = counted.groupBy("id").agg(F.min(F.struct("fewer", "original")).alias("best"))
    return best.select("id", F.col("best.original.id").alias("parent"))


def link_quotations(messages: DataFrame, key: str, text: str, order: str) -> DataFrame:
    """(key, parent, conversation, depth, text): every message without its quotations.

    ``parent`` is the message that the quotation repeats: best one with the
    same text and quotations, else one with the same text of its own and as
    many of the same levels of quotations as possible, else
    the one that said most of the quoted lines; of several, the first by
    ``order``, then ``key``. A parent is earlier by
    ``order`` than its replies. ``conversation`` is the first message reached
    over parents and ``depth`` the number of steps to it, which puts replies
    in order. Messages without a known parent, null texts included, begin a
    conversation. Keys should be unique; rows that repeat a key share links.
    """
    run = new_run_dir(messages.sparkSession, "quotations")
    parsed = messages.select(
        F.col(key).alias("id"), F.col(order).alias("at"), quoted_lines(F.col(text)).alias("lines")
    )
    own = F.filter("lines", lambda x: x["level"] == 0)
    first_level = F.transform(
        F.filter("lines", lambda x: x["level"] == 1), lambda x: F.struct(F.lit(0).alias("level"), x["content"].alias("content"))
    )
    # The whole text first, then with ever fewer levels: mail programs may cut old quotations off.
    said_hashes = lambda level: [
        passage_hash(F.col("lines"), level),
        *(passage_hash(F.filter("lines", lambda x: x["level"] <= level + more), level) for more in KEPT_LEVELS),
    ]
    hashed = materialize(
        parsed.select(
            "id",
            "at",
            F.btrim(F.array_join(F.transform(own, lambda x: x["content"]), "\n"), F.lit(" \t\r\n")).alias("text"),
            F.array(*said_hashes(0)).alias("says"),
            F.array(*said_hashes(1)).alias("quotes"),
            line_hashes(F.transform(first_level, lambda x: x["content"])).alias("quoted"),
        ),
        f"{run}/messages",
    )
    originals = (
        hashed.where("id IS NOT NULL AND at IS NOT NULL")
        .select("id", "at", F.posexplode("says").alias("kind", "hash"))
        .where("hash IS NOT NULL")
        .groupBy("kind", "hash")
        .agg(F.min(F.struct("at", "id")).alias("original"))
    )
    parents = (
        hashed.select("id", "at", F.posexplode("quotes").alias("kind", "hash"))
        .where("hash IS NOT NULL")
        .join(originals, ["kind", "hash"])
        .where("original.at < at")
        .groupBy("id")
        .agg(F.min_by("original.id", "kind").alias("parent"))
    )
    parents = materialize(parents, f"{run}/parents")
    parents = parents.union(most_quoted(hashed, parents))
    links = materialize(
        hashed.select("id").distinct().join(parents, "id", "left").select(
            "id", "parent", F.coalesce("parent", "id").alias("top"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth")
        ),
        f"{run}/links-0",
    )
    # Every round doubles the steps taken towards the first message.
    step = 0
    while True:
        above = links.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        step += 1
        further = links.join(above, "top").select("id", "parent", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
        further = further.union(links.where("id IS NULL").select("id", "parent", "top", "depth"))
        links, before = materialize(further, f"{run}/links-{step}"), links
        if links.agg(F.sum("depth")).first() == before.agg(F.sum("depth")).first():
            break
    return hashed.join(links.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id"))).select(
        F.col("id").alias(key), "parent", F.col("top").alias("conversation"), "depth", F.col("text").alias(text)
    )
