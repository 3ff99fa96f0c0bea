"""Nearest vectors, archive audit, licence scan and the staged pipeline."""

import textwrap

import oracle
import pytest
from parley.llm import licenses, nearest, queries, warc
from pyspark.sql import functions as F

VECTORS = "vec_id long, embedding array<float>, rank int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_same_as_all_pairs(spark, scale):
    root = oracle.data_dir(scale)
    oracle.assert_same(queries.nearest_vectors(spark, root), oracle.duck(root), nearest.NEAREST_SQL)
    small = nearest.nearest(queries.table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, queries_per_block=2, candidates_per_block=60)
    oracle.assert_same(small, oracle.duck(root), nearest.NEAREST_SQL)


def test_nearest_with_ties_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (3, [0.0, 1.0], 1), (2, [0.0, 1.0], 1), (2, [1.0, 0.5], 1), (1, [1.0, 0.0], 1), (4, None, 1), (5, [0.0, 0.0], 1),
            (6, [1.0, None], 1), (7, [float("nan"), 1.0], 1), (8, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1), (9, [], 1)]
    got = nearest.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in got] == [(0, 1, 1, 0.0), (0, 2, 2, 0.5), (0, 3, 3, 1.414214)]
    assert nearest.nearest(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0


def test_records_read_back_as_pages():
    for uri, body in (("http://a.example/ü", "<p>\r\n\r\nü</p>"), (None, None), ("", "")):
        fields, text = warc.read_record(warc.record_bytes(uri, body))
        assert (fields["WARC-Target-URI"], text) == (uri or "", body or "")


def test_audit_finds_exactly_the_damaged_records(spark):
    # Made-up damage: one record changed, one lost, one added.
    pages = queries.table(spark, oracle.data_dir("odd"), "pages").repartition(3, "page_id")
    rows = warc.write_records(pages, file_bytes=100_000).collect()
    copy = {(r.warc_file, r.offset): bytes(r.record) for r in rows}
    assert len(copy) == len(rows) == pages.count()
    first = dict(copy)
    keys = sorted(copy)
    copy[keys[10]] = copy[keys[10]][:-1] + b"?"
    del copy[keys[50]]
    copy[("other.warc", 7)] = b"new"
    table = lambda records: spark.createDataFrame([(*k, v) for k, v in records.items()], "warc_file string, offset long, record binary")
    found = {(r.warc_file, r.offset): r.damage for r in warc.damaged_records(table(first), table(copy)).collect()}
    assert found == {keys[10]: "altered", keys[50]: "missing", ("other.warc", 7): "unexpected"}
    assert warc.damaged_records(table(first), table(first)).count() == 0
    assert warc.damaged_records(table({}), table({})).count() == 0


def test_licences_by_sentences(spark):
    text = licenses.SENTENCES
    bsd = ". ".join(text[k].capitalize() for k in ("bsd-permit", "bsd-source", "bsd-binary"))
    rows = [(1, "Some words\nReleased under the MIT License.\nMore", 0), (2, None, 0), (3, "", 0), (4, f"{bsd}. {text['bsd-endorse']}.", 0), (5, bsd, 0),
            (6, "Licensed under the Apache\n   license, Version 2.0.\nLicensed under CC BY-NC 4.0.", 0), (7, "no licence at all", 0), (None, "Released under the MIT License.", 0)]
    got = {r.doc_id: r.licenses for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string, licenses int")).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 4: ["BSD-3-Clause"], 5: ["BSD-2-Clause"], 6: ["Apache-2.0", "CC-BY-NC-4.0"], 7: [], None: ["MIT"]}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
ENDORSE = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
GPL = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
APACHE = 'Licensed under the Apache License, Version 2.0 (the "License");'
NOTICES = [
    ("BSD-3-Clause", f"{BSD}\n\n{ENDORSE}"), ("BSD-2-Clause", BSD),
    ("MIT", f"{MIT}\n\n{AS_IS}"), ("MIT", MIT), ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", f"{APACHE} you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", APACHE), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", GPL.format(";", ";", 2)), ("GPL-3.0-or-later", GPL.format(":", ",", 3)),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]


def test_official_notices_wrapped_and_in_comments(spark):
    assert [name for name, _ in NOTICES] == [name for name, _ in licenses.RULES]
    rows, expected = [], {}
    for name, notice in NOTICES:
        for width in (30, 57, 72, 10_000):
            lines = [line for part in notice.split("\n\n") for line in [*textwrap.wrap(part, width), ""]]
            for first, prefix, last in (("", "", ""), ("", "# ", ""), ("/*\n", " * ", "\n */"), ("", "// ", ""), ("", "dnl ", ""), ("@rem\n", "REM ", ""), ("<!--\n", "  ", "-->")):
                for end in ("\n", "\r\n"):
                    expected[len(rows)] = [name]
                    rows.append((len(rows), (first + "\n".join((prefix + line).rstrip() for line in ["Copyright (c) the authors", "", *lines]) + last).replace("\n", end)))
    got = {r.doc_id: r.licenses for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wrong = [(rows[i][1], found) for i, found in got.items() if found != expected[i]]
    assert len(got) == len(rows) and not wrong, wrong[:3]


def test_own_sentences_need_no_word_of_the_known_ones(spark):
    docs = spark.createDataFrame([(1, "(c) Someone. All rights reserved."), (2, "Released under the MIT License."), (3, "ÖFFENTLICHES GUT")], "doc_id long, text string")
    own = {"reserved": "all rights reserved", "public": "öffentliches gut"}
    got = licenses.license_scan(docs, own, [("Proprietary", ["reserved"]), ("Public domain", ["public"])]).collect()
    assert {r.doc_id: r.licenses for r in got} == {1: ["Proprietary"], 2: [], 3: ["Public domain"]}


def test_every_stated_licence_is_found(spark):
    root = oracle.data_dir("sf0.1")
    stated = queries.table(spark, root, "documents").where(F.col("text").rlike(r"(?m)^(Released under|Licensed under|This work is licensed)")).select("doc_id")
    found = queries.document_licenses(spark, root).where("size(licenses) > 0").select("doc_id")
    assert stated.count() > 200 and stated.exceptAll(found).isEmpty() and found.exceptAll(stated).isEmpty()


def test_pipeline_keeps_good_documents_once(spark):
    import corpus_pipeline
    docs = kept = queries.table(spark, oracle.data_dir("odd"), "documents")
    for _, stage in corpus_pipeline.STAGES[:4]:
        before, kept = kept, spark.createDataFrame(stage(spark, kept, oracle.data_dir("odd")).collect(), docs.schema)
        assert kept.columns == docs.columns and 0 < kept.count() <= before.count()
        assert kept.exceptAll(before).isEmpty()
    last = corpus_pipeline.STAGES[4][1](spark, kept, oracle.data_dir("odd"))
    assert last.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()


@pytest.mark.parametrize("stage", ["one_of_equal_texts", "one_of_near_duplicates"])
def test_documents_without_an_id_or_with_a_repeated_one(spark, scratch, stage):
    import corpus_pipeline
    a, b, c, d = "the cat sat on the mat all day", "rain fell over green hills and towns", "seven ships left port before dawn broke", "no one knew who had built the old bridge"
    rows = [(1, a), (1, a), (None, a), (1, b), (None, c), (None, c), (None, d), (3, d), (2, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{scratch}/docs")
    for table in (docs, spark.read.parquet(f"{scratch}/docs")):
        kept = getattr(corpus_pipeline, stage)(spark, table, "").collect()
        assert sorted(kept, key=lambda r: r.text) == sorted([(1, a), (1, b), (None, c), (2, d)], key=lambda r: r[1])


def test_repeated_vectors_are_one(spark):
    rows = [(0, [1.0, 0.0], 1)] * 50 + [(1, [1.0, 1.0], 1)] * 50 + [(2, [3.0, 1.0], 1)]
    vectors = spark.createDataFrame(rows, VECTORS)
    assert nearest.usable(vectors).count() == 3
    got = nearest.nearest(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 1), (2, 2)]
