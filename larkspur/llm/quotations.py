"""Conversations from messages that quote each other, without the quotes.

Quoted lines start with one '>' for each level.  A quoted passage is hashed
without case, punctuation and line breaks, and joined to the earliest message
that wrote it.  Where only a part of a message is quoted, its paragraphs and
lines are looked up too; they count if a single message wrote them, since
greetings and the like do not tell which one is meant.  The message answers
the one found, or, if its original is missing, the next older one quoted in it.  Following the answers up gives each message
its conversation and its depth there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.ranking import number_rows
from larkspur.session import written

_MARKS = re.compile(r"(?:>[ \t]?)+")
_WORDS = re.compile(r"\w+")
_BLANK_LINES = re.compile(r"\n\s*\n")


def parse_quotes(text: str) -> list[tuple[int, str]]:
    """(level, passage) from top to bottom; level 0 is the author's own text."""
    parts: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks.group().count(">") if marks else 0
        if not parts or parts[-1][0] != level:
            parts.append((level, []))
        parts[-1][1].append(line[marks.end():] if marks else line)
    return [(level, "\n".join(lines)) for level, lines in parts]


def passage_key(passage: str) -> bytes | None:
    """Digest of the words of a passage; None if it has none."""
    words = " ".join(_WORDS.findall(passage.lower()))
    return hashlib.blake2b(words.encode("utf-8"), digest_size=16).digest() if words else None


def pieces(passage: str) -> list[str]:
    """The paragraphs of a passage, then its lines."""
    return [*_BLANK_LINES.split(passage), *passage.split("\n")]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("level", pa.int32()), ("key", pa.binary()), ("part", pa.bool_())]))
    for batch in batches:
        own, keys = [], []
        for text in batch.column("text"):
            parts = parse_quotes(text.as_py() or "")
            mine = [passage for level, passage in parts if level == 0]
            own.append("\n".join(mine).strip())
            # The whole of the own text may be quoted, or one passage, paragraph or line of it.
            written_here = {(0, passage_key(p)): False for p in [own[-1], *mine, *pieces(own[-1])]}
            # Whole passages come first, and are not repeated as their own parts.
            quoted = {(level, passage_key(p)): False for level, p in parts if level}
            for level, passage in parts:
                if level and "\n" in passage:
                    for piece in pieces(passage):
                        quoted.setdefault((level, passage_key(piece)), True)
            keys.append([{"level": n, "key": k, "part": part}
                         for (n, k), part in (written_here | quoted).items() if k])
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["scope", "sent", "id"]).columns, pa.array(own), pa.array(keys, kinds)],
            ["scope", "sent", "id", "own_text", "passages"])


def link_quotations(messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent",
                    text_col: str = "text", scope_col: str | None = None) -> DataFrame:
    """Reply-ordered conversations, a row for each message.

    ``id_col`` and ``sent_col`` are numbers; only messages sent earlier can be
    answered.  With ``scope_col``, only messages of the same scope are linked,
    as in separate mailing lists.  Returns conversation_id (id of the first
    message), position (from 0; answers come after what they answer), depth,
    message_id, answers (null for a first message) and own_text.

    Rows that share an id are one message, the one with the smallest text.
    Rows without an id or time are left out.  Null texts read as empty; a
    message without quotes, or whose quotes are found nowhere, starts a
    conversation.  An empty table gives no rows; other columns are ignored.
    """
    spark = messages.sparkSession
    scope = F.col(scope_col).cast("string") if scope_col else F.lit("")
    rows = (messages.select(F.coalesce(scope, F.lit("")).alias("scope"), F.col(sent_col).cast("long").alias("sent"),
                            F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .filter("id IS NOT NULL AND sent IS NOT NULL")
            .groupBy("id").agg(F.min(F.struct("text", "scope", "sent")).alias("m"))
            .select("m.scope", "m.sent", "id", "m.text"))
    parsed = written(spark, rows.mapInArrow(_parse, (
        "scope string, sent long, id long, own_text string, passages array<struct<level:int,key:binary,part:boolean>>")),
        "quotations")
    passages = parsed.select("scope", "sent", "id", F.posexplode("passages").alias("place", "p")).select(
        "scope", "sent", "id", "place", "p.level", "p.key", "p.part")
    originals = (passages.filter("level = 0").groupBy("scope", "key").agg(
        F.min(F.struct("sent", "id")).alias("o"), F.count("*").alias("writers"))
                 .select("scope", "key", "writers", F.col("o.sent").alias("o_sent"), F.col("o.id").alias("o_id")))
    answers = (passages.filter("level > 0").join(originals, ["scope", "key"])
               .filter("o_sent < sent AND (writers = 1 OR NOT part)")
               .groupBy("id").agg(F.min(F.struct("level", "place", "o_id")).alias("first"))
               .select("id", F.col("first.o_id").alias("answers")))
    tree = parsed.select("id", "sent", "own_text").join(answers, "id", "left")
    # Each message points to one it answers; every round doubles how far up it points.
    # Messages that have reached their conversation's first one rest.
    up = written(spark, tree.select("id", F.coalesce("answers", "id").alias("top"),
                                    F.col("answers").isNotNull().cast("int").alias("depth"),
                                    F.col("answers").isNull().alias("done")), "reply-links")
    moving, up = up.filter("NOT done"), up.filter("done")
    while not moving.isEmpty():
        above = up.unionByName(moving).select(
            F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), "done")
        further = written(spark, moving.drop("done").join(above, "top").select(
            "id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "done"), "reply-links")
        moving, up = further.filter("NOT done"), up.unionByName(further.filter("done"))
    up = up.drop("done")
    threads = tree.join(up, "id").select(F.col("top").alias("conversation_id"), "depth", "sent",
                                         F.col("id").alias("message_id"), "answers", "own_text")
    numbered = number_rows(threads, ["conversation_id", "depth", "sent", "message_id"], "row", start=0)
    first = numbered.groupBy("conversation_id").agg(F.min("row").alias("first_row"))
    return numbered.join(first, "conversation_id").select(
        "conversation_id", (F.col("row") - F.col("first_row")).alias("position"), "depth", "message_id",
        "answers", "own_text")
