"""Fill-in-the-middle, web archives and tokenizer alignment against plain versions.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import glob
import gzip
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm import fill_middle, queries, warc
from larkspur.llm.alignment import align_corpus, common_ends, link_support
from larkspur.llm.encoding import TokenizerFile, byte_symbols

TEXTS = [None, "", "a", " ", "  two  spaces ", "tabs\t\tand\r\nlines\n", "Grüße, 世界! 🎉🎉 ﬁ½", "x<P>y", "<|endoftext|> </s>",
         "a▁b", "\x00 nul", "word " * 3000, "zażółć gęślą jaźń " * 20, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, links int").repartition(3)


def _plain_fim(i: int, text: str) -> tuple:
    n, h = len(text), hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark, docs):
    many = docs.crossJoin(spark.range(12).withColumnRenamed("id", "k")).withColumn(
        "doc_id", F.col("doc_id") + 100 * F.col("k"))
    made = fill_middle.fill_in_middle(many).withColumn(
        "back", fill_middle.restored(F.col("output"), F.col("form")))
    got = {r.doc_id: r for r in made.collect()}
    assert len(got) == 12 * len(TEXTS)
    for i, row in got.items():
        text = TEXTS[i % 100] or ""
        assert tuple(row)[1:6] == _plain_fim(i, text)
        assert row.back == text
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>Grüße</p>\r\n\r\n" * 10
    rows = [(5, "http://a.example/ü x", page), (3, "http://b.example/", page), (9, None, page), (3, "http://b.example/", page),
            (None, "http://c.example/", page), (7, "http://d.example/", None), (8, "http://e.example/", ""),
            (11, "http://f.example/", "short"), (10, "http://f.example/", "short"), (12, "u", "z" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    folder = str(tmp_path / "archives")
    index = warc.write_archives(pages.repartition(3), folder)
    got = warc.read_records(index, folder).collect()
    assert len(got) == len(rows)
    want = Counter()
    for page_id, url, html in rows:
        data = (html or "").encode()
        revisit = html == page and page_id not in (3, None)
        want[page_id, url, "revisit" if revisit else "response", 3 if revisit else None, len(data),
             hashlib.sha256(data).hexdigest(), None if revisit else data] += 1
    assert Counter((*r[:6], None if r.payload is None else bytes(r.payload)) for r in got) == want

    # Each record can be unpacked on its own, and a whole file is valid too.
    for file in glob.glob(f"{folder}/*.warc.gz"):
        with gzip.open(file) as f:
            assert f.read().startswith(b"WARC/1.1\r\nWARC-Type: ")
    some = warc.read_records(index.where("page_id = 12"), folder).collect()
    assert [len(r.payload) for r in some] == [100_000]
    assert warc.read_records(warc.write_archives(pages.limit(0), str(tmp_path / "none")), folder).count() == 0


def test_damaged_archive_is_an_error(spark, tmp_path):
    folder = str(tmp_path)
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    index = warc.write_archives(pages, folder)
    (file,) = glob.glob(f"{folder}/*.warc.gz")
    with open(file, "rb") as f:
        record = gzip.decompress(f.read()).replace(b"text\r\n", b"test\r\n")
    data = gzip.compress(record, 5, mtime=0)
    with open(file, "wb") as f:
        f.write(data)
    with pytest.raises(Exception, match="damaged record"):
        warc.read_records(index.withColumn("length", F.lit(len(data)).cast("long")), folder).collect()


def test_common_ends_equal_a_set_intersection():
    rng = random.Random(7)
    for n, m, top in [(1, 1, 1), (1, 400, 500), (300, 5, 400), (500, 400, 600), (50, 50, 10**9)]:
        for _ in range(20):
            a, b = (np.array(sorted(rng.sample(range(1, top + 1), min(k, top)))) for k in (n, m))
            i, j = common_ends(a, b)
            assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    assert len(common_ends(np.zeros(0, int), np.array([1]))[0]) == 0


def _plain_alignment(texts: dict) -> dict:
    """Alignment with the tokenizer libraries, sets and counters only."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    symbols, pair_counts, found = byte_symbols(), Counter(), {}

    def ends(pieces):
        at, out = 0, {}
        for k, piece in enumerate(pieces):
            at += len(piece)
            out[at] = k
        return out

    def piece_bytes(piece):
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()

    for i, text in texts.items():
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a_bytes = [bytes(symbols[c] for c in first.id_to_token(x)) for x in a]
        b_bytes = [piece_bytes(second.id_to_piece(x)) for x in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found[i] = None
            continue
        x, y = ends(a_bytes), ends(b_bytes)
        common = sorted(set(x) & set(y))
        groups = ";".join(
            ",".join(map(str, a[x[p] + 1 if p else 0:x[q] + 1])) + "|" + ",".join(map(str, b[y[p] + 1 if p else 0:y[q] + 1]))
            for p, q in zip([0, *common], common))
        links = [(a[x[q]], b[y[q]]) for q in common]
        pair_counts.update(links)
        found[i] = len(a), len(b), groups, links
    most: dict = {}
    for (_, b), n in pair_counts.items():
        most[b] = max(n, most.get(b, 0))
    return {i: (0, 0, 0, 0, 0, 0, "") if r is None else (
        r[0], r[1], len(r[3]), len(r[3]), sum(pair_counts[link] == most[link[1]] for link in r[3]),
        sum(pair_counts[link] for link in r[3]), hashlib.sha256(r[2].encode()).hexdigest()) for i, r in found.items()}


def test_alignment_equals_a_plain_version(docs):
    folder = os.environ["TOKENIZER_DIR"]
    files = TokenizerFile(f"{folder}/byte_bpe_50k.json"), TokenizerFile(f"{folder}/piece_bpe_32k.model")
    rows = link_support(align_corpus(docs, *files)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == _plain_alignment(dict(enumerate(TEXTS)))
    assert link_support(align_corpus(docs.limit(0), *files)).count() == 0


def test_ready_made_queries_cover_their_tables(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "u", "a"), (2, None, None)], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    base = str(tmp_path)
    restored = {r.doc_id: r.restored_sha256 for r in queries.fill_in_middle_documents(spark, base).collect()}
    assert restored == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS)}
    assert {r.page_id: r.payload_bytes for r in queries.archived_pages(spark, base).collect()} == {1: 1, 2: 0}
    assert {r.doc_id for r in queries.aligned_documents(spark, base).collect()} == set(range(len(TEXTS)))
