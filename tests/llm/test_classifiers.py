from pyspark.sql import functions as F

from rebill.llm import language, licences


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = language.identify_languages(docs, language.train(docs)).where("held_out").join(docs, "doc_id")
    assert got.where("lang = lang_pred").count() >= 0.98 * got.where("lang is not null").count()


def test_texts_without_letters_have_no_language(docs, no_docs):
    model = language.fit(["the cat and the dog", "der Hund und die Katze"] * 5, ["en", "de"] * 5)
    rows = language.identify_languages(docs, model).join(docs.select("doc_id", "text"), "doc_id").collect()
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or ""))), row
        assert 0 <= row.score <= 1
    assert language.identify_languages(no_docs, language.train(no_docs)).count() == 0
    kept = language.keep_identified(docs)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect() if any(map(str.isalpha, r.text or ""))}


def test_unlabelled_texts_stay(docs):
    kept = language.keep_identified(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect() if any(map(str.isalpha, r.text or ""))}


def test_rare_languages_are_learnt(spark):
    # Languages made up for the test: three common ones and a rare one.
    rows = [(i, "abc"[i % 3] * 3 + " word", "abc"[i % 3]) for i in range(6000)] + [(i, "ddd word", "d") for i in range(6000, 6008)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=64)
    assert model.languages == ["a", "b", "c", "d"]


def test_codewords_differ():
    for n in (2, 3, 4, 6, 7, 40):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes}) == n and (codes.min(axis=0) < codes.max(axis=0)).all()


def test_licence_notices(spark, docs, no_docs):
    # Documents made up for the test.
    texts = [
        "A story.\nLicensed under the Apache License, Version 2.0.\nThe end.",
        "This work is licensed under the GNU General Public License, version 3.",
        "You need a driving license.\nThe license of the bar was revoked.",
        "Été\nReleased under the MIT License, see the file.",
        "Photos are licensed under CC BY-NC 4.0.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licences.scan_licences(rows, licences.train(rows)).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(0, "Apache-2.0"), (1, "GPL"), (3, "MIT"), (4, "CC-BY-NC")}
    assert {texts[r.doc_id][r.start : r.end].split()[0] for r in got} == {"Licensed", "This", "Released", "Photos"}
    many = "Released under the MIT License\nété\n" * 3
    places = [many[start:end] for start, end, *_ in licences.train(rows).scan(many)]
    assert places == ["Released under the MIT License"] * 3
    model = licences.train(docs)
    assert licences.scan_licences(docs, model).count() == licences.scan_licences(no_docs, licences.train(no_docs)).count() == 0


def test_wrapped_licence_notices(spark):
    # Headers made up for the test, wrapped as in source files.
    gpl = (
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or"
    )
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    narrow = "Permission is hereby granted,\nfree of charge, to any\nperson obtaining a copy\nof this software"
    alone = "Released under the MIT License"
    texts = [
        f"Été\n# This program is free software: you can redistribute it and/or modify\n{gpl}\n# (at your option) any later version.\n",
        f"/*\n{bsd}\n * the following conditions are met:\n */",
        narrow,
        f"{gpl}\n{alone}\n{bsd}",
        gpl.replace("\n", "\n\n"),
        "The play was released under\nthe old bridge.\nThe license\nof the bar was revoked.",
    ]
    expected = {(0, "GPL", gpl), (1, "BSD", bsd), (2, "MIT", narrow), (3, "GPL", gpl), (3, "MIT", alone), (3, "BSD", bsd)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licences.scan_licences(rows, licences.train(rows)).collect()
    assert sorted((r.doc_id, r.licence, texts[r.doc_id][r.start : r.end]) for r in got) == sorted(expected)


def test_common_wordings_of_notices():
    """Sentences made up for the test, most of them in no list of notices."""
    found = {
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "Code released under the Apache License 2.0": "Apache-2.0",
        "The parser is released under the BSD 2-Clause license.": "BSD",
        "This tool is licensed under the GNU GPL v3": "GPL",
        "All of it is released under the ISC License.": "ISC",
        "made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
        "Distributed under the Boost Software License, Version 1.0. (See the file)": "BSL-1.0",
        "The data are released under the Unlicense": "Unlicense",
        "Maps are licensed under CC BY-ND 4.0": "CC-BY-ND",
        "Photos are licensed under CC BY-NC-SA 4.0, texts aren't": "CC-BY-NC-SA",
        "It was not released under the MIT license": None,
        "The players were released under the new rules": None,
    }
    model = licences.fit(["The play was long.\nNobody was released."] * 5)
    assert {text: next((f for _, _, f, *_ in model.scan(text)), None) for text in found} == found


def test_versions_of_licences():
    """Notices made up for the test."""
    gpl = "under the terms of the GNU General Public License as published by\nthe Free Software Foundation"
    found = {
        "SPDX-License-Identifier: GPL-2.0-or-later": ("GPL", "2.0"),
        "Version 7 of this tool is licensed under the GNU GPL v3": ("GPL", "3.0"),
        "It is released under the GPL license": ("GPL", None),
        f"{gpl}; either\nversion 2 of the License, or": ("GPL", "2.0"),
        f"{gpl}.\n\nversion 3 of the program": ("GPL", None),
        "Released under the BSD 2-Clause license.": ("BSD", "2-clause"),
        "SPDX-License-Identifier: BSD-3-Clause": ("BSD", "3-clause"),
        "Photos are licensed under CC BY-SA 3.0": ("CC-BY-SA", "3.0"),
        "Released under the MIT License 2 years ago, now at version 3": ("MIT", None),
    }
    model = licences.fit(["The play was long.\nNobody was released."] * 5)
    assert {text: next(((f, v) for _, _, f, _, _, v in model.scan(text)), None) for text in found} == found


def test_precision_and_recall_on_unseen_notices():
    """Sentences made up for the test; no list of notices holds any of them."""
    notices = {
        "Copyright the authors, licensed under the terms of the MIT license.": "MIT",
        "This package is released under the MIT License (MIT).": "MIT",
        "The source code is licensed under the Apache License, Version 2.0 (the License);": "Apache-2.0",
        "Everything here is licensed under the Apache License 2.0.": "Apache-2.0",
        "The library is licensed under the BSD license, see below": "BSD",
        "These tools are released under the 3-clause BSD license": "BSD",
        "You can use it under the terms of the GNU General Public License, version 3": "GPL",
        "The game is released under the GNU General Public License version 2": "GPL",
        "The module is licensed under the GNU Lesser General Public License version 3": "LGPL",
        "The server is licensed under the GNU Affero General Public License version 3": "AGPL-3.0",
        "This file is subject to the terms of the Mozilla Public License, version 2.0": "MPL-2.0",
        "Text is licensed under a Creative Commons Attribution-ShareAlike 3.0 License": "CC-BY-SA",
        "The pictures are licensed under the CC BY 4.0 license": "CC-BY",
        "All data are released under CC0 1.0": "CC0",
    }
    others = [
        "The hotel is licensed under the law of the state",
        "The film was released under the title The License",
        "She applied for a public license in general terms",
        "The software is distributed under a commercial license of the vendor",
        "Permission to enter the building is granted at the door",
        "The album was released under a new name, version 2.0 of the band",
        "The foundation published free software for the general public",
    ]
    model = licences.fit(["The play was long.\nNobody was released."] * 5)
    found = {text: next((f for _, _, f, *_ in model.scan(text)), None) for text in [*notices, *others]}
    right = sum(found[text] == family for text, family in notices.items())
    assert right >= 0.8 * len(notices), {t: found[t] for t in notices if found[t] != notices[t]}
    assert right >= 0.9 * sum(f is not None for f in found.values()), found
