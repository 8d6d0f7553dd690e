"""Text operators against brute force and round trips, on rows made up for the tests."""

import hashlib
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from siteprofile.llm import bpe, licenses, mixing, near_duplicates, pii, quality, repeats
from siteprofile.llm.common import text_chunks
from siteprofile.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key int, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 200), prose(2, 90)
    near = base.split()
    near[50] = "changed"
    return [
        base, " ".join(near), base, None, "", "  \n\t ", "One", "one", passage + " " + prose(3, 40), prose(4, 30) + " " + passage,
        "ü" * 700, prose(5, 3000), "mail a.b@c-d.org or 1.2.3.4, 300.1.1.1, +1 (724) 555-3457, 4111 1111 1111 1111.", "a@b@c.de x@y", "<|endoftext|> it's odd \U0001f600",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 3}", 0, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None, None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_equal_the_library_and_decode_to_the_text(docs, empty):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    want = []
    for r in docs.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        want.append((r["doc_id"], ids, hashlib.sha256((r["text"] or "").encode()).hexdigest()))
    got = [(r["doc_id"], r["ids"], r["decoded_sha256"]) for r in bpe.tokenize(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert bpe.tokenize(empty).count() == 0


def test_suffix_array_and_prefixes_match_sorting():
    rng = random.Random(0)
    for _ in range(300):
        text = bytes(rng.choices(b"ab\0" if rng.random() < 0.5 else b"abcd", k=rng.randint(1, 50))) * rng.randint(1, 3)
        order = suffix_array(np.frombuffer(text, np.uint8))
        assert list(order) == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.frombuffer(text, np.uint8), order)
        for a, b in zip(order, order[1:]):
            n = shared[b]
            assert text[a : a + n] == text[b : b + n] and text[a + n : a + n + 1] != text[b + n : b + n + 1]


@pytest.mark.parametrize("most_pieces", [2000, 1])
def test_repeated_passages_match_brute_force(docs, empty, monkeypatch, most_pieces):
    monkeypatch.setattr(repeats, "MOST_PIECES", most_pieces)
    rows, n = docs.collect(), repeats.LENGTH
    data = [(r["text"] or "").encode() for r in rows]
    seen = {}
    for t in data:
        for i in range(len(t) - n + 1):
            seen[t[i : i + n]] = seen.get(t[i : i + n], 0) + 1
    want = []
    for r, t in zip(rows, data):
        gone = {j for i in range(len(t) - n + 1) if seen[t[i : i + n]] > 1 for j in range(i, i + n)}
        want.append((r["doc_id"], len(gone), bytes(b for j, b in enumerate(t) if j not in gone)))
    got = [(r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in repeats.remove_repeats(docs, with_kept=True).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repeats.remove_repeats(empty).count() == 0


def test_passage_in_many_texts_is_compared_in_few_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_PIECES", 5)
    compare, rows_per_key = repeats.compare_parts, []

    def watched(parts):
        rows_per_key.append(parts.groupBy("key").count().agg(F.max("count")).first()[0])
        return compare(parts)

    monkeypatch.setattr(repeats, "compare_parts", watched)
    passage = prose(1, 150)
    # The letters around the passage are made up so that no two texts share a longer string.
    rows = [(i, f"{prose(100 + i, 90)}{chr(65 + i)}{passage}{chr(65 + i)}{prose(200 + i, 90)}") for i in range(40)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), with_kept=True).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in got} == {i: t.replace(passage, "") for i, t in rows}
    assert max(rows_per_key) <= 5


def test_near_duplicates_match_brute_force(docs, empty):
    def pairs(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)

    rows = [(r["doc_id"], pairs(r["text"])) for r in docs.collect()]
    got = {(r["doc_id"], r["n_shingles"]): (r["component_id"], r["kept"]) for r in near_duplicates.near_duplicate_groups(docs, width=2).collect()}
    for doc, own in rows:
        # No text here is linked through a third one, so a component is what a text is linked with.
        near = [d for d, other in rows if d is not None and own and 100 * len(own & other) >= 80 * len(own | other)]
        assert got[doc, len(own)] == ((min(near), doc == min(near)) if near else (doc, True))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14]


def test_registers_estimate_similarity():
    rng = np.random.default_rng(1)
    members = rng.integers(0, 1 << 63, 1500).astype(np.uint64)
    a, b = members[:1200], members[300:]
    sketch = near_duplicates.registers(np.concatenate([a, b, members]), np.array([0, 1200, 2400, 3900]))
    assert near_duplicates.estimated_similarity(sketch[:1], sketch[1:2], np.array([1200]), np.array([1200]))[0] == pytest.approx(0.6, abs=0.12)
    assert (np.maximum(sketch[0], sketch[1]) == sketch[2]).all()  # the sketch of a union


def test_personal_data_spans(docs, empty):
    got = {r["doc_id"]: r for r in pii.personal_data(docs).collect()}
    text = docs.where("doc_id = 12").first()["text"]
    found = {s.split(":")[0]: text[slice(*map(int, s.split(":")[1:]))] for s in got[12]["spans"].split(",")}
    assert found == {"email": "a.b@c-d.org", "ip": "1.2.3.4", "card": "4111 1111 1111 1111", "phone": "+1 (724) 555-3457"}
    assert got[13]["spans"] == "email:2:8" and got[3]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs).collect()}
    assert masked[12] == "mail [EMAIL] or [IP], 300.1.1.1, [PHONE], [CARD]." and masked[3] is None
    assert pii.personal_data(empty).count() == 0


@pytest.mark.parametrize("address", ["jane (AT) example (DOT) org", "jane ( at ) example.org", "jane [At] example.org"])
def test_spelled_out_emails_are_candidates(address):
    # The address is made up for the test.
    text = f"Write to {address} today"
    assert [text[a:b] for (_, a, b), _ in pii.candidates(text, [])] == [address]


def test_votes_accept_what_labelers_agree_on():
    def code(*votes):
        return sum(v * 3**k for k, v in enumerate(reversed(votes)))

    accepted = pii.accepted_votes({code(2, 2, 2, 2): 50, code(2, 2, 0, 2): 80, code(1, 1, 1, 1): 60, code(1, 1, 0, 1): 90, code(0, 2, 2, 2): 9, code(0, 1, 1, 1): 9})
    assert code(0, 2, 2, 2) in accepted and code(0, 1, 1, 1) not in accepted and pii.accepted_votes({}) == frozenset()


def test_quality_on_held_out_documents(spark, docs, empty):
    rows = [(i, prose(i, 80) if i % 3 else " ".join(["BUY!!"] * 40 + [prose(i, 40)]), "en", "s", 0, 0, "") for i in range(300)]
    made = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    forest = quality.learn_quality(made, labels)
    got = quality.score_quality(made, forest).withColumn("out", quality.held_out(F.col("doc_id"))).where("out").collect()
    assert len(got) > 50 and all((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in got)
    assert quality.score_quality(docs, forest).count() == docs.count()
    assert quality.drop_poor_documents(docs, labels.limit(0)).columns == docs.columns
    assert quality.drop_poor_documents(empty, labels).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, prose(i, 5 + i % 40), "en", "big" if i % 3 else f"s{i % 4}", 0, 0, "") for i in range(600)]
    made = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(made).toPandas()
    by_source = got.groupby("source").agg({"taken": "sum", "target": "max", "source_size": "max", "size": "sum"})
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 45 and (by_source["size"] == by_source["source_size"]).all()
    assert (got["taken"] <= 3 * got["size"]).all() and by_source["target"].max() <= 3 * by_source["source_size"].max()
    again = mixing.mix_sources(made).toPandas()
    assert dict(zip(got["doc_id"], got["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    drawn = mixing.draw_mix(made)
    assert drawn.columns == made.columns and drawn.count() == int((got["taken"] / got["size"]).sum())
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(empty).count() == 0


def test_licenses():
    notice = "x\nLicensed under the Apache License, Version 2.0.\nPermission is hereby granted, free of charge"
    assert licenses.matched_licenses(licenses.known_sentences(notice)) == ["Apache-2.0"]
    two = ["bsd-grant", "bsd-source", "bsd-binary"]
    assert licenses.matched_licenses(two) == ["BSD-2-Clause"] and licenses.matched_licenses([*two, "bsd-names"]) == ["BSD-3-Clause"]
    assert licenses.matched_licenses(two[::-1]) == [] and licenses.known_sentences("") == []


NOTICES = {
    "MIT": "Copyright (c) 2020 A\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.",
    "Apache-2.0": "you may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
}


@pytest.mark.parametrize("comment", ["", " * ", "# "])
@pytest.mark.parametrize("licence", NOTICES)
def test_standard_notices(licence, comment):
    text = "\n".join(comment + line for line in NOTICES[licence].split("\n"))
    assert licenses.matched_licenses(licenses.known_sentences(text)) == [licence]


GNU = "you can redistribute it and/or\n * modify it under the terms of the GNU {} as published by\n * the Free Software Foundation{} either version {} of the License, or\n * (at your option) any later version."


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Released under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("Licensed under the GNU General Public License, version 3", ["GPL-3.0-only"]),
        ("Released under GPL-3.0", ["GPL-3.0-only"]),
        ("Licensed under the GPLv2+.", ["GPL-2.0-or-later"]),
        ("This program is free software; " + GNU.format("General Public License", ";", "2"), ["GPL-2.0-or-later"]),
        ("This library is free software; " + GNU.format("Lesser General Public\n * License", ";", "2.1"), ["LGPL-2.1-or-later"]),
        ("This program is free software: " + GNU.format("Affero General Public License", ",", "3"), ["AGPL-3.0-or-later"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("// SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR BSD-3-Clause\nint x;", ["BSD-3-Clause", "GPL-2.0-only"]),
        ("# SPDX-License-Identifier: apache-2.0\n", ["Apache-2.0"]),
        ("<!-- SPDX-License-Identifier: MIT OR GPL-2.0+ -->", ["GPL-2.0-or-later", "MIT"]),
        ("The line SPDX-License-Identifier: MIT is in every file.", ["MIT"]),
        ("This project isn't licensed under the MIT License.", []),
        ("The code is never distributed under the GPL v3.", []),
        ("This was previously licensed under the GPL v2, but no longer is.", []),
        ("It was licensed under the GPL v2 but no longer is.", []),
        ("It was licensed under the GPL v2 and is now licensed under the MIT License.", ["MIT"]),
        ("No part of this work is licensed under the MIT License.", []),
        ("Is this licensed under the MIT License?", []),
        ("This file is not part of the core and is licensed under the MIT License.", ["MIT"]),
        ("// SPDX-License-Identifier: NONE", []),
        ("License: MIT", ["MIT"]),
        ('"name": "x",\n"license": "MIT OR Apache-2.0",\n"author": "y"', ["Apache-2.0", "MIT"]),
        ("Classifier: License :: OSI Approved :: MIT License", ["MIT"]),
        ("## Licence\n\nBSD 3-Clause © The Authors", ["BSD-3-Clause"]),
        ("MIT License\n\nCopyright (c) 2020 A B", ["MIT"]),
        ("The MIT License (MIT)\n=====\nCopyright (c) 2020 A B", ["MIT"]),
        ("We compare them.\n\nMIT License\n\nThis one is short, and many use it.", []),
        ("Partners under contract:\nMIT\nCopyright office", []),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>\nEveryone is permitted to copy", ["LGPL-3.0-only"]),
        ("Mozilla Public License Version 2.0\n=====\n\n1. Definitions\n-----\n\n1.1. \"Contributor\"\n means each", ["MPL-2.0"]),
        ("  Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n  TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n\n  1. Definitions.", ["Apache-2.0"]),
        ("This is free and unencumbered" + "\n#" * 3000 + " software released into the public domain.", ["Unlicense"]),
        ("This is not licensed under the MIT License.", []),
        ("The software was written at MIT under a grant.", []),
        ("This software is distributed by MIT.", []),
    ],
)
def test_common_wordings(text, found):
    assert licenses.matched_licenses(licenses.known_sentences(text)) == found


def test_every_rule_can_be_met():
    for licence, names in licenses.NOTICES:
        text = ".\n".join(licenses.SENTENCES[n][0] for n in names)
        assert licence in licenses.matched_licenses(licenses.known_sentences(text))


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    names = ["_id", "_score", "a.b", "row", "source_size", "new_text"]
    rows = given = docs.select("*", *[F.col("doc_id").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == given.columns
        assert all(len(set(r[7:] + r[:1])) == 1 for r in rows.collect())
    assert corpus_pipeline.STAGES[-1][1](spark, rows, str(tmp_path)).count() == rows.count()


@pytest.mark.parametrize("work", [quality.text_statistics, repeats.cut_pieces])
def test_work_on_texts_takes_little_memory(work):
    """Texts are worked on in small chunks, however many come in one batch."""
    batch = pa.record_batch({"text": [f"{i} made-up words of a plain text. " * 60 for i in range(3000)]})
    tracemalloc.start()
    for _, data, offsets in text_chunks(batch):
        work(data, offsets)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40e6


def test_remembered_words_take_little_memory():
    codec = bpe.Codec(Path(bpe.default_tokenizer()).read_text())
    text = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(15_000))  # made up
    codec.encode(text)
    tracemalloc.start()
    codec.words.clear()
    codec.encode(text)
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept / len(codec.words) < 180
