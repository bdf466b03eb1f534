"""Licence of every file in a tree, from its own notice or from the nearest licence file above it.

Lines that speak of licensing, alone and with the line below, are compared with the
notices, titles and opening lines of known licences by the cosine of their weighted words.  A file without a notice of its own takes
the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.store import keep

LEAST_COSINE = 0.6
SPEAKS_OF_LICENCE = r"(?i)licen[sc]|copyright|spdx|public domain|redistribut|permission (is hereby|to use)|unencumbered"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"

# Lines that name a licence, by SPDX name: header notices, titles and opening lines of licence texts.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "MIT": ("Released under the MIT License", "The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", "BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", "BSD 2-Clause License"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2", "GNU General Public License Version 2, June 1991"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007"),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License Version 3, 19 November 2007"),
    "MPL-2.0": ("Subject to the terms of the Mozilla Public License, version 2.0", "Mozilla Public License Version 2.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0", "CC0 1.0 Universal"),
    "ISC": ("Released under the ISC License", "ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "Unlicense": ("Released into the public domain under the Unlicense", "This is free and unencumbered software released into the public domain"),
}


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def match_notices(lines: DataFrame) -> DataFrame:
    """line, licence and cosine for every distinct ``line`` close enough to a notice.

    Word weights come from all lines and notices together: words in every
    notice tell little.  Only words that a notice has are joined.
    """
    spark = lines.sparkSession
    known = [(name, line) for name, lines_of in NOTICES.items() for line in (*lines_of, f"SPDX-License-Identifier: {name}")]
    notices = spark.createDataFrame(known, "licence string, notice string")
    counted = lambda df, key, text: df.select(key, F.explode(_terms(F.col(text))).alias("term")).groupBy(key, "term").agg(F.count("*").alias("tf"))
    of_notice = counted(notices, "notice", "notice")
    rarity = of_notice.groupBy("term").agg((F.log(F.lit(1.0 + len(known)) / F.count("*")) + 0.1).alias("rarity"))
    weighted = lambda df: df.join(rarity, "term", "left").withColumn("weight", F.col("tf") * F.coalesce("rarity", F.lit(1.0))).drop("tf", "rarity")
    norm = lambda df, key: df.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias(f"{key}_norm"))
    left, right = weighted(counted(lines, "line", "line")), weighted(of_notice)
    dots = left.withColumnRenamed("weight", "line_weight").join(right, "term").groupBy("line", "notice") \
        .agg(F.sum(F.col("line_weight") * F.col("weight")).alias("dot"))
    cosine = (F.col("dot") / (F.col("line_norm") * F.col("notice_norm"))).alias("cosine")
    scored = dots.join(norm(left, "line"), "line").join(norm(right, "notice"), "notice") \
        .join(F.broadcast(notices), "notice").select("line", "licence", cosine)
    best = scored.groupBy("line").agg(F.max(F.struct("cosine", "licence")).alias("best")).where(F.col("best.cosine") >= LEAST_COSINE)
    return best.select("line", "best.licence", "best.cosine")


def file_licences(files: DataFrame) -> DataFrame:
    """file_id, path, own_licence, licence and licence_dir of every file (file_id, path, text).

    ``licence`` is the file's own or else that of ``licence_dir``, the nearest
    directory above it with a licence file; null when there is neither.  With
    several notices the closest counts, then the name later in order.  Null
    and empty texts have no notice; a null path has no directory.  Repeated rows
    stay, and give the same answer.
    """
    every = F.split(F.coalesce("text", F.lit("")), "\n")
    # A title often has its version on the next line.
    titled = F.transform(every, lambda line, i: F.concat(line, F.lit(" "), F.coalesce(F.get(every, i + 1), F.lit(""))))
    lines = F.filter(F.concat(every, F.filter(titled, lambda line: F.length(line) < 200)), lambda line: line.rlike(SPEAKS_OF_LICENCE))
    found = keep(files.select("file_id", "path", F.array_distinct(lines).alias("lines")), "licence-lines")
    spoken = found.select("file_id", "path", F.explode("lines").alias("line"))
    known = keep(match_notices(spoken.select("line").distinct()), "known-notices")
    own = spoken.join(known, "line").groupBy("file_id", "path").agg(F.max(F.struct("cosine", "licence"))["licence"].alias("own_licence"))
    directory = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    own = keep(own, "own-licences")
    holders = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("licence_dir")).agg(F.min("own_licence").alias("inherited"))
    folders = found.where("path is not null").select(directory.alias("dir")).distinct()
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = folders.select("dir", F.explode(F.array_union(above, F.array(F.lit("")))).alias("licence_dir")).join(holders, "licence_dir") \
        .groupBy("dir").agg(F.max(F.struct(F.length("licence_dir").alias("depth"), "licence_dir", "inherited")).alias("near"))
    named = found.select("file_id", "path", directory.alias("dir"))
    mine = own.select(F.col("file_id").alias("_file"), F.col("path").alias("_path"), "own_licence")
    joined = named.join(mine, named["file_id"].eqNullSafe(mine["_file"]) & named["path"].eqNullSafe(mine["_path"]), "left").join(nearest, "dir", "left")
    inherited = F.col("own_licence").isNull()
    return joined.select("file_id", "path", "own_licence", F.coalesce("own_licence", "near.inherited").alias("licence"),
                         F.when(inherited, F.col("near.licence_dir")).alias("licence_dir"))
