"""Every corpus job on empty tables, clashing column names, missing ids, and the pipeline as a whole.

All texts, names and numbers are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clientele.llm import languages, leaks, licences, personal_data

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "ru", "te", "so"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


def table(spark, texts, **more):
    docs = spark.createDataFrame([(i, t, "xx", f"host{i % 3}", 0) for i, t in enumerate(texts)], DOCS)
    return docs.withColumns({name: F.lit(value) for name, value in more.items()})


def test_redaction_keeps_columns_with_the_names_it_uses(spark):
    docs = table(spark, ["write to ann@mail.example now", None], proposals="p", _email="e", _secret="s", row="r", **{"a.b": "dot"})
    found = personal_data.redact(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(0, "write to [EMAIL] now", "xx", "host0", 0, "p", "e", "s", "r", "dot"), (1, None, "xx", "host1", 0, "p", "e", "s", "r", "dot")]


def test_leaked_texts_go_whatever_their_id(spark):
    item = prose(1, 30)
    rows = [(None, f"{prose(2, 20)} {item}"), (None, prose(3, 50)), (5, item), (5, prose(4, 50)), (6, None), (7, f"seven {prose(5, 9)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "seven"), (3, None)], "item_id long, text string")
    assert sorted(str(tuple(r)) for r in leaks.drop_leaks(docs, benchmark).collect()) == sorted(str(r) for r in (rows[1], rows[3], rows[4], rows[5]))


def test_licence_files_are_known_by_title_opening_or_identifier(spark):
    texts = {
        "GPL-2.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Everyone is permitted to copy",
        "GPL-3.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n",
        "MPL-2.0": "Mozilla Public License Version 2.0\n==================================\n",
        "BSD-3-Clause": "Copyright (c) 2020, Someone\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n",
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0\nint main;", "ISC": "/* SPDX-License-Identifier: ISC */"}
    files = spark.createDataFrame([(i, f"{i}/LICENSE", t) for i, t in enumerate(texts.values())] + [(99, "9/x.py", "copyright someone, 2020, all rights reserved")],
                                  "file_id long, path string, text string")
    found = {r.file_id: r.own_licence for r in licences.file_licences(files).collect()}
    assert found == {**dict(enumerate(texts)), 99: None}


def test_pipeline_keeps_clean_texts_and_drops_the_rest(spark, tmp_path):
    folder, item = str(tmp_path), prose(50, 40)
    clean = [prose(i, 150) for i in range(12)]
    texts = [*clean, clean[3], clean[4] + " more", f"{prose(60, 80)} {item} {prose(61, 80)}", "too short", "again " * 200, f"{prose(70, 100)} bob@mail.example {prose(71, 20)}"]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == {*range(12), 17}
    docs = table(spark, texts)
    hidden = corpus_pipeline.hide_personal_data(spark, docs, folder)
    assert hidden.columns == docs.columns and "[EMAIL]" in hidden.where("doc_id = 17").first().text
