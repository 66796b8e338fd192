"""Operators for training text against plain Python versions.

All texts but the licence notices are made up for the tests, including what
looks like keys, passwords and mail.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from larkspur.llm import dedup, licences, near_duplicates, neighbours, packing, quality, quotations, secrets
from larkspur.llm import token_counts, token_ids
from larkspur.llm.encoding import TokenizerFile
from larkspur.llm.shared_shingles import _blocks, below, candidate_sets, first_part, shared_shingles
from larkspur.llm.shingles import shingle_set

TEXTS = ["", None, " ", "one", "Hello  world,\n it's 3 o'clock.  ", "a<|endoftext|> b  <|endoftext|>", "naïve 東京   🙂 x",
         "word " * 3000, "word " * 3000, "tab\t\ttab \n\n end \t", "x" * 5000, "\x00 odd \x1f \x85 bytes"]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def library_ids(tokenizer, text):
    return tokenizer.encoder().tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("one_pass", [False, True])
def test_ids_and_round_trip(docs, tokenizer, one_pass):
    encoded = token_ids.encode_corpus(docs, tokenizer, decode=one_pass)
    decoded = encoded if one_pass else token_ids.decode_corpus(encoded, tokenizer)
    rows = {r.doc_id: r for r in decoded.collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == library_ids(tokenizer, text)
        assert rows[i].text == (text or "")


def test_random_words_encode_as_in_the_library(tokenizer):
    rng = random.Random(1)
    signs = "etaoin ETAOIN 0123 .,;'s\n\té"
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 40)))
        assert list(np.frombuffer(tokenizer.encoder().encode(text), "<u4")) == library_ids(tokenizer, text)


def test_long_texts_are_encoded_in_few_stretches(tokenizer, monkeypatch):
    rng, encoder, calls = random.Random(2), tokenizer.encoder(), []
    quick = encoder.quick
    monkeypatch.setattr(encoder, "quick", lambda text: calls.append(text) or quick(text))
    for gaps in ([" "], [" ", "  ", "\n", " \n ", "\t", "   "]):
        text = "".join(rng.choice(["it's", "word", "東京", "🙂", "12,5", "."]) + rng.choice(gaps) for _ in range(20_000))
        calls.clear()
        assert list(np.frombuffer(encoder.encode(text), "<u4")) == library_ids(tokenizer, text)
        assert "".join(calls) == text and 1 < len(calls) <= len(text) // 10_000 + 1


def test_words_are_cut_before_single_spaces():
    rng = random.Random(3)
    for symbols in ("ab ", "ab \n", "a \0", "é \u00a0\t", "abcdefgh "):
        for _ in range(300):
            text = "".join(rng.choices(symbols, k=rng.randrange(12)))
            assert token_ids.split_words(text) == re.split(r"(?= \S)", text)


def test_counts_come_from_the_cache(spark, docs, tokenizer, tmp_path):
    cache = str(tmp_path / "cache")
    want = [(i, len((t or "").encode()), len(library_ids(tokenizer, t))) for i, t in enumerate(TEXTS)]
    for _ in range(2):
        rows = token_counts.count_tokens(docs, tokenizer, cache_dir=cache).orderBy("doc_id").collect()
        assert [tuple(r)[:3] for r in rows] == want
        assert all(r.over_limit == (r.n_tokens > 1024) for r in rows)
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_packing_is_whole_and_tight(docs, tokenizer):
    rows = packing.pack_documents(docs, tokenizer).collect()
    ids = {i: [*library_ids(tokenizer, t), 2] for i, t in enumerate(TEXTS)}
    sequences: dict[int, list] = {}
    for r in rows:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) == -(-sum(map(len, ids.values())) // 1024)


def test_packing_with_more_tasks_than_open_bins(spark, docs, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_AT_ONCE", 2)
    rows = packing.pack_documents(docs.repartition(6), tokenizer).collect()
    ids = {i: [*library_ids(tokenizer, t), 2] for i, t in enumerate(TEXTS)}
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    places: dict = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for used in places.values():
        used.sort()
        assert [a for a, _ in used] == np.cumsum([0, *(n for _, n in used)])[:-1].tolist()
        assert sum(n for _, n in used) <= 1024


def test_parts_of_a_large_group_go_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_SIZE", 5)
    monkeypatch.setattr(near_duplicates, "_join_group", lambda rows, percent: pa.table(
        {"a": [TaskContext.get().partitionId()], "b": [len(rows)]}))
    members = spark.range(60).select("id", F.lit(1).cast("long").alias("family"), F.lit(b"12345678").alias("shingles"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tasks = near_duplicates._verified_links(members, 90).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r.a for r in tasks}) > 3


def test_exact_copies(docs):
    rows = {r.doc_id: r for r in dedup.find_copies(docs).collect()}
    assert [rows[i].keep_id for i in range(len(TEXTS))] == [2, 2, 2, 3, 4, 5, 6, 7, 7, 9, 10, 11]
    assert rows[0].group_size == 3 and rows[7].kept and not rows[8].kept
    plain = re.sub("[ \t-\r]+", "", TEXTS[4])
    assert rows[4].text_sha256 == hashlib.sha256(plain.encode()).hexdigest()


def test_later_copies_meet_the_kept_state(spark, docs, tmp_path):
    state = str(tmp_path / "state")
    dedup.find_copies(docs, state).count()
    later = spark.createDataFrame([(100, "one"), (101, "new")], "doc_id long, text string")
    rows = {r.doc_id: r for r in dedup.find_copies(later, state).collect()}
    assert (rows[100].keep_id, rows[100].group_size, rows[101].kept) == (3, 2, True)


def plain_shingles(text, n):
    """Runs of ``n`` words of a text, A-Z in lower case."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("group_size", [2000, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, group_size):
    monkeypatch.setattr(near_duplicates, "GROUP_SIZE", group_size)
    rng = random.Random(4)
    texts = [None, "", "two words", "Two WORDS"]
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([9, 30, 120]))]
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 1, 3])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [plain_shingles(t, 3) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    rows = near_duplicates.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), r) for s, r in zip(sets, root)]


def test_documents_without_a_similar_one_send_few_shingles():
    texts = [" ".join(f"w{i}x{j}" for j in range(1_000)) for i in range(20)]
    batch = pa.record_batch({"id": pa.array(range(20), pa.int64()), "text": texts})
    sent = sum(len(rows) for rows in _blocks(iter([batch]), 3, first_part(90)))
    assert 0 < sent < 20 * 998 / 3


def test_candidates_lose_no_similar_document(spark):
    # Sets of every size up to 60 shingles, each with a copy that lacks as much of it as a link allows.
    rows, able = [], set()
    for n in range(1, 61):
        words = [f"n{n}w{i}" for i in range(n + 2)]
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words[:len(words) - n // 10]))]
        if n >= 10:
            able |= {2 * n, 2 * n + 1}
    rows += [(1_000 + i, " ".join(f"own{i}w{j}" for j in range(50))) for i in range(20)]
    texts = spark.createDataFrame(rows, "id long, text string").repartition(7)
    sizes = {}
    for i, text in rows:
        sizes.setdefault(text, (i, shingle_set(text, 3)))
    leaders = spark.createDataFrame(
        [(i, len(s), len(below(s, first_part(90)))) for i, s in sizes.values()], "leader long, size long, part_size long")
    found = {r.id for r in candidate_sets(texts, leaders, 3, 90).collect()}
    assert able <= found and not any(i >= 1_000 for i in found)


def test_shared_shingles_are_counted_over_all_tasks(spark):
    common = " ".join(f"passage{i}" for i in range(40))
    texts = [f"own{i} {common} end{i} of{i} text{i}" for i in range(9)] + [common, None, "", "alone here today", "a b c d", "b c d e"]
    sets = [set(shingle_set(t, 3).tolist()) for t in texts]
    for tasks in (1, 4):
        table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(tasks)
        found = {r.id: r.shared for r in shared_shingles(table, 3).collect()}
        for i, own in enumerate(sets):
            assert found.get(i, 0) == len([s for s in own if any(s in other for j, other in enumerate(sets) if j != i)])


def test_rows_with_one_id_connect_their_texts(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("x", "y", "z")]
    rows = [(4, texts[0]), (5, texts[0]), (5, texts[1]), (3, texts[1] + " more"), (7, texts[2]), (None, texts[2]), (None, "new")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.component_id) == [(0, 7), (3, 3), (4, 3), (5, 3), (5, 3), (7, 7)]


def test_fixed_patterns_find_what_a_plain_search_finds(spark):
    """Texts are made up of parts that stand close to a match or just miss one."""
    rng = random.Random(5)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ":", "\"", "'", " ", " " * 30, " " * 31, " " * 70,
             "\n", "é", "🙂", "AKIA" + "Q7" * 6, "0a" * 16, "0a" * 15, "abcdefgh", "x.y=", "-", "/"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(3000)] + ["", None]

    def plain(text):
        found = [(m.start(), m.end(), 0) for m in re.finditer(secrets.ASSIGNMENT, text) if len(m[2]) >= 8]
        for kind, pattern in ((1, secrets.ACCESS_KEY), (2, secrets.HEX_RUN)):
            found += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text)]
        return sorted(found, key=lambda s: (s[0], s[2]))

    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: [tuple(s) for s in r.secrets if s.kind < 3] for r in found.collect()}
    assert rows == {i: plain(text or "") for i, text in enumerate(texts)}
    assert sum(map(bool, rows.values())) > 300
    # Texts are told apart by the signs in them, not by trying every letter as the start of a name.
    assert not re.search(r"RLIKE\(_text#\d+, \(\?i\)", found._jdf.queryExecution().optimizedPlan().toString())


def test_without_the_texts_secrets_are_the_same_and_texts_are_searched_once(spark, tmp_path):
    key = "Zk3vQ9xT1bLw7RfYp2HsN8dJc5UgAe0MiXo4KtBV"
    texts = [(1, f"see {key} there"), (1, f"see {key} there"), (None, f"token: {key}"), (2, None), (3, ""), (4, "plain words")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    table = spark.read.parquet(f"{tmp_path}/texts")
    short = secrets.find_secrets(table, keep_text=False)
    assert short.columns == ["doc_id", "secrets"]
    assert sorted(map(str, short.collect())) == sorted(map(str, secrets.find_secrets(table).drop("text").collect()))
    assert "RLIKE(_text" not in short._jdf.queryExecution().optimizedPlan().toString()


def test_secrets_are_found_and_redacted(spark):
    key = "Zk3vQ9xT1bLw7RfYp2HsN8dJc5UgAe0MiXo4KtBV"
    texts = [f"é token = \"{'0af3' * 10}\" end", "password: short", "AKIA" + "Q7" * 8, f"see {key} there", None, "",
             "Rechtsschutzversicherungsgesellschaften zahlen", "password=secret:abcdefghij"]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select(
        "doc_id", secrets.span_list(F.col("secrets")), secrets.redacted(F.col("text"), F.col("secrets"))
    ).orderBy("doc_id").collect()
    assert [r[1] for r in rows] == ["assign:2:51,hex:11:51", "", "access:0:20", "random:4:44", "", "", "", ""]
    assert rows[0][2] == "é [secret]\" end" and rows[3][2] == "see [secret] there" and rows[4][2] is None


def test_most_short_keys_of_every_encoding_are_found(spark):
    rng = random.Random(11)
    # Random strings made up for the test, as upper-case hexadecimal, base32 and base64.
    kinds = [("0123456789ABCDEF", 32), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 24), (secrets.ALPHABET, 20)]
    keys = [("".join(rng.choices(symbols, k=n)), n) for symbols, n in kinds for _ in range(40)]
    plain = ["getUserAccountBalanceForCustomer", "THEHARBOURANDTHERIVERINWINTER", "src/main/java/org/example/Reader",
             "a-very-long-heading-about-the-river-2024", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A1" * 16] * 20
    table = spark.createDataFrame([(n, f"see {key} there") for key, n in keys] + [(0, f"see {p} there") for p in plain],
                                  "_Text int, text string")
    found = secrets.find_secrets(table).filter(F.size("secrets") > 0).groupBy("_Text").count().collect()
    found = {row[0]: row[1] for row in found}
    assert found.keys() == {32, 24, 20} and min(found.values()) > 20, found


def test_common_strings_hide_no_keys(spark):
    rng = random.Random(5)
    short, long = ("".join(rng.choices(secrets.ALPHABET, k=k)) for k in (28, 64))
    repeated = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("the-harbour-and-the-river").alias("text"))
    # Distinct strings of the long key's class, too many for a chance of one in ten million.
    distinct = spark.range(150_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("the-annual-report-about-the-harbour-and-the-river-there-"), F.lpad(F.col("id").cast("string"), 8, "0")).alias("text"))
    for key, others in ((short, repeated), (long, distinct)):
        table = others.unionByName(spark.createDataFrame([(-1, f"see {key} there")], "doc_id long, text string"))
        found = secrets.find_secrets(table).filter(F.size("secrets") > 0).select("doc_id", secrets.span_list(F.col("secrets")))
        assert [tuple(r) for r in found.collect()] == [(-1, f"random:4:{4 + len(key)}")]


def test_licences_follow_ordered_rules(spark):
    mit = [licences.SENTENCES[k] for k in ("mit-grant", "mit-notice", "mit-as-is")]
    wrapped = ". ".join(mit).replace("software and", "software\nand") + "."
    texts = [wrapped, ". ".join(reversed(mit)), "Text |\nReleased under the MIT License.\nMore", None, "no licence"]
    rows = licences.find_licences(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == [["MIT"], [], ["MIT"], [], []]


def test_indented_and_named_licences(spark):
    indented = "\n".join(" " * 90 + line for line in MIT.split("\n"))
    texts = [indented, "// SPDX-License-Identifier: Apache-2.0\n#include <stdio.h>\n", "MIT\nis in Cambridge",
             "## License\n\nThis project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.",
             "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."]
    rows = licences.find_licences(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == [["MIT"], ["Apache-2.0"], [], ["MIT"], ["Unlicense"]]


GPL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""

MIT = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

APACHE = """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""

BSD = """Copyright (c) 2020, A. Writer

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""

ISC = """Copyright (c) 2020, A. Writer

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""

MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""

# Notices as their publishers word and wrap them.
NOTICES = [
    ("GPL-2.0-or-later", GPL),
    ("GPL-2.0-or-later", GPL.replace("Foundation;", "Foundation,")),
    ("GPL-3.0-or-later", GPL.replace("version 2", "version 3")),
    ("GPL-3.0-or-later", GPL.replace("version 2", "version 3").replace("software;", "software:").replace("Foundation;", "Foundation,")),
    ("MIT", MIT),
    ("MIT", "/*\n" + re.sub("^", " * ", MIT, flags=re.M) + "\n */"),
    ("MIT", MIT.replace("\n", "\r\n")),
    ("Apache-2.0", APACHE),
    ("BSD", BSD),
    ("ISC", ISC),
    ("ISC", ISC.replace("and/or", "and")),
    ("MPL-2.0", MPL),
    ("MPL-2.0", MPL.replace("https", "http")),
    ("LGPL-2.1-or-later", GPL.replace("program", "library").replace("GNU", "GNU Lesser").replace("version 2", "version 2.1")),
    ("LGPL-3.0-or-later", GPL.replace("GNU", "GNU Lesser").replace("Foundation; either version 2", "Foundation, either version 3")),
    ("AGPL-3.0-or-later", GPL.replace("GNU", "GNU Affero").replace("Foundation; either version 2", "Foundation, either version 3")),
    ("Apache-2.0", APACHE[APACHE.index("you may not"):]),
]


def test_published_notices_are_recognised(spark):
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(NOTICES)], "doc_id long, text string")
    rows = licences.find_licences(table).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == [[name] for name, _ in NOTICES]


def test_every_known_sentence_can_be_found(spark):
    table = spark.createDataFrame(list(licences.SENTENCES.items()), "doc_id string, text string")
    rows = licences.find_licences(table).collect()
    assert [r for r in rows if r.sentences != [r.doc_id]] == []


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    def text(good):
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(80)]
        return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
    rows = [(i, text(i % 2), i % 2) for i in range(400)] + [(400, None, None), (401, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.train(table, table.filter("doc_id < 300"))
    scores = {r.doc_id: r.score for r in quality.score_documents(table, network).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400))
    assert 0 <= scores[400] == scores[401] <= 1


def test_quality_sees_the_order_of_bytes_and_long_texts(spark):
    rng = random.Random(3)
    def text(good):
        letters = "".join(rng.choice(["ab", "cd", "ef"]) for _ in range(6000))
        return letters if good else "".join(rng.sample(letters, len(letters)))
    table = spark.createDataFrame([(i, text(i % 2), i % 2) for i in range(120)],
                                  "doc_id long, text string, quality int")
    network = quality.train(table, table.filter("doc_id < 80"))
    scores = {r.doc_id: r.score for r in quality.score_documents(table, network).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(80, 120))


def test_neighbours_exact_and_relaxed(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    inner = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(inner, -np.inf)
    want = {i: sorted(range(600), key=lambda j: (-inner[i, j], j))[:5] for i in range(0, 600, 20)}
    for factor, least in ((1.0, 1.0), (1.5, 0.9)):
        found: dict[int, list] = {i: [] for i in want}
        for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0"), 5, factor).orderBy("query_id", "rank").collect():
            found[r.query_id].append(r.vec_id)
        assert np.mean([len(set(found[i]) & set(want[i])) / 5 for i in want]) >= least


def test_quotes_rebuild_the_conversation(spark):
    rows = [(1, 10, "Shall we meet?"), (2, 20, "> shall we MEET\nYes, at noon."),
            (3, 30, "> > Shall we meet?\n> Yes, at noon.\nFine."), (4, 40, "> > Yes, at noon.\n> lost mail\nToo late?"),
            (5, 50, None), (6, 60, "> never written\nHello")]
    result = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, sent long, text string"))
    got = {r.message_id: (r.conversation_id, r.position, r.depth, r.answers, r.own_text) for r in result.collect()}
    assert got == {1: (1, 0, 0, None, "Shall we meet?"), 2: (1, 1, 1, 1, "Yes, at noon."), 3: (1, 2, 2, 2, "Fine."),
                   4: (1, 3, 2, 2, "Too late?"), 5: (5, 0, 0, None, ""), 6: (6, 0, 0, None, "Hello")}


def test_quoted_parts_find_their_message(spark):
    first = "Hello,\nthe boat leaves at nine\nfrom the old pier.\n\nBring a coat.\nBring some food."
    rows = [(1, 10, first), (2, 20, "> the boat leaves at nine\n> from the old pier.\nI will come."),
            (3, 30, "> Bring a coat.\n> from the old pier.\nWhich one?"), (4, 40, "Hello,\nsomething else"),
            (5, 50, "> Hello,\n> a lost message\nWhat was that?"),
            (6, 60, "> Hello, the boat leaves\n> at nine from the old pier.\n>\n> Bring a coat. Bring\n> some food.\nYes.")]
    result = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, sent long, text string"))
    assert {r.message_id: r.answers for r in result.collect()} == {1: None, 2: 1, 3: 1, 4: None, 5: None, 6: 1}


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], "doc_id long, text string")
    for result in (dedup.find_copies(none), near_duplicates.near_duplicates(none), licences.find_licences(none),
                   secrets.find_secrets(none), packing.pack_documents(none, tokenizer),
                   token_ids.encode_corpus(none, tokenizer), token_counts.count_tokens(none, tokenizer),
                   quality.score_documents(none, quality.train(none, none.withColumn("quality", F.lit(1))))):
        assert result.count() == 0
    assert neighbours.nearest(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2).count() == 0
    assert quotations.link_quotations(spark.createDataFrame([], "message_id long, sent long, text string")).count() == 0
