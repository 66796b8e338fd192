"""Fill-in-the-middle training text: a passage moves from the middle of a text to its end.

A model that reads ``<P>before<S>after<M>`` learns to write what goes between.
Spark decides from a hash of each document where its text is cut.  The cutting
itself is a pipeline of pyarrow functions over lists of characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Characters that are in lists at a time, unless a single text has more.
CHARS_AT_ONCE = 1_000_000


def _characters(texts: pa.StringArray) -> pa.ListArray:
    """Each text as the list of its characters, over the same bytes."""
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = data or pa.py_buffer(b"")
    content = np.frombuffer(data, np.uint8)[:edges[-1]]
    # Bytes 10xxxxxx continue a character.
    starts = np.flatnonzero((content[edges[0]:] & 0xC0) != 0x80).astype(np.int32) + edges[0]
    characters = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, edges[-1]).astype(np.int32)), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, edges).astype(np.int32)), characters)


def _rearranged(texts: pa.StringArray, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    """Cut each text after ``first`` and ``second`` characters and join its pieces in the order of ``form``."""
    lists = _characters(texts)
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    begins = pc.take(lists.offsets, parent)
    ordinal = pc.subtract(pa.array(np.arange(len(flat)), pa.int32()), begins)
    in_prefix = pc.less(ordinal, pc.take(first, parent))
    in_suffix = pc.greater_equal(ordinal, pc.take(second, parent))

    def piece(role: pa.Array) -> pa.Array:
        sizes = np.bincount(pc.filter(parent, role), minlength=len(texts))
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, pc.filter(flat, role)), "")

    prefix, suffix = piece(in_prefix), piece(in_suffix)
    middle = piece(pc.invert(pc.or_(in_prefix, in_suffix)))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    return pc.if_else(pc.equal(form, "psm"), psm, pc.if_else(pc.equal(form, "spm"), spm, texts))


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        so_far = np.cumsum(batch["n"].to_numpy())
        start = 0
        while start < len(batch):
            before = so_far[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(so_far, before + CHARS_AT_ONCE, "right")))
            part = batch.slice(start, stop - start)
            output = _rearranged(part["text"], part["first"], part["second"], part["form"])
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in ("doc_id", "n", "form", "first", "second")), output],
                ["doc_id", "n", "form", "first", "second", "output"])
            start = stop


def restored(output: Column, form: Column) -> Column:
    """The text before it was rearranged, from the output and its form."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    second, third = F.get(pieces, F.lit(1)), F.get(pieces, F.lit(2))
    middle = F.get(pieces, F.lit(3))
    return (F.when(form == "psm", F.concat(second, middle, third))
            .when(form == "spm", F.concat(third, middle, second)).otherwise(output))


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange ``percent`` % of the texts for fill-in-the-middle training.

    Where a text is cut and which form it gets depends only on ``seed`` and
    its id.  Returns for each row doc_id, n (characters), form, prefix_chars,
    middle_chars and output:

    - ``psm``: ``<P>prefix<S>suffix<M>middle``
    - ``spm``: ``<S>suffix<P>prefix<M>middle``, for ``suffix_first_percent`` % of the rearranged texts
    - ``plain``: the text itself, with null piece sizes

    Null and empty texts and texts that contain a marker stay plain.  A null id counts as an empty one.
    A repeated row gives the same output again, an empty table gives no rows, and
    other columns are ignored.  ``restored`` gives the text back exactly.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")

    text = F.col("text")
    unfit = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when(unfit | (number(2) % 100 >= percent), "plain")
            .when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cuts = number(0) % (F.col("n") + 1), number(1) % (F.col("n") + 1)
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumns({"n": F.char_length("text").cast("long"), "_digest": digest})
            .select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).cast("int").alias("first"),
                    F.greatest(*cuts).cast("int").alias("second")))
    kind = rows.schema["doc_id"].dataType.simpleString()
    made = rows.mapInArrow(_transform, f"doc_id {kind}, n long, form string, first int, second int, output string")
    moved = F.col("form") != "plain"
    return made.select(
        "doc_id", "n", "form", F.when(moved, F.col("first")).cast("long").alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).cast("long").alias("middle_chars"), "output")
