"""Licence notices in documents, found paragraph by paragraph.

A sparse logistic regression over word n-grams names the licence family of each paragraph that
speaks of licensing; a calibrated threshold leaves the others unknown, and the family's
name and the likeness to its own notices confirm what it says.  A paragraph that names several
licences is read once for each.
"""

from __future__ import annotations

import json
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CC, _NC, _SA, _ND = r"(\bcc[- ]?by|commons attribution)\b", r"[- ]+(nc|non-?commercial)\b", r"[- ]+(sa|share-?alike)\b", r"[- ]+(nd|no-?deriv\w*)\b"
#: How licences are named, in lower case.  No name stands within that of another family.
NAMES = {
    "AGPL": r"\bagpl(v?\d|\b)|affero general public",
    "Apache": r"\bapache(v?\d|\b)",
    "BSD": r"\bbsd(v?\d|\b)|redistribution and use",
    "CC BY": f"{_CC}(?!{_NC}|{_SA}|{_ND})",
    "CC BY-NC": f"{_CC}{_NC}(?!{_SA}|{_ND})",
    "CC BY-NC-ND": _CC + _NC + _ND,
    "CC BY-NC-SA": _CC + _NC + _SA,
    "CC BY-ND": _CC + _ND,
    "CC BY-SA": _CC + _SA,
    "CC0": r"\bcc[- ]?(0|zero)\b|commons zero|public domain dedication",
    "EPL": r"\bepl(v?\d|\b)|eclipse public",
    "GPL": r"\bgpl(v?\d|\b)|(?<!affero |lesser |library )general public licen[cs]e",
    "ISC": r"\bisc\b|permission to use, copy, modify",
    "LGPL": r"\blgpl(v?\d|\b)|(lesser|library) general public",
    "MIT": r"\bmit\b|permission is hereby",
    "MPL": r"\bmpl(v?\d|\b)|mozilla public",
}
#: A paragraph speaks of licensing if it has one of these words, a licence's name or a grant under any terms.
#: All but the first start a word, with one of the letters given, so most places of a text are passed over fast.
SUBJECT = r"licen[cs]|\b(?=[a-gilmprs])(?:" + "|".join([
    "copyright|redistribution|public domain|spdx|creative commons", r"(released|distributed|published|provided|available) under\b", *NAMES.values()]) + ")"
#: Stands for the other licences that a paragraph names.
_OTHER = "otherlicence"
#: By family: the names of all others, each with its release and what joins it to its neighbours.
_JOIN = r"(\s*([/,|&]|\b(or|and)\b)\s*)?"
OTHERS = {family: f"{_JOIN}({'|'.join(n for f, n in NAMES.items() if f != family)})([- ]?v?\\d[\\d.]*)?{_JOIN}" for family in NAMES}


def _commons(short: str, long: str) -> list[str]:
    return [f"licensed under cc {short} 4.0", f"licensed under a creative commons {long} 4.0 international license",
            f"released under cc {short} 4.0", f"distributed under the terms of cc {short} 4.0"]


#: Short notices by which projects commonly name their licence.
NOTICES = {
    "AGPL": ["licensed under the gnu affero general public license, version 3", "spdx-license-identifier: agpl-3.0",
             "you can redistribute it and/or modify it under the terms of the gnu affero general public license",
             "released under agpl 3", "distributed under the terms of agpl 3", "released under the gnu agpl"],
    "Apache": ["licensed under the apache license, version 2.0", "spdx-license-identifier: apache-2.0",
               "released under apache 2.0", "distributed under the terms of apache 2.0"],
    "BSD": ["licensed under the bsd 3-clause license", "redistribution and use in source and binary forms, with or without modification, are permitted",
            "spdx-license-identifier: bsd-3-clause", "released under bsd", "distributed under the terms of bsd"],
    "CC BY": _commons("by", "attribution"),
    "CC BY-NC": _commons("by-nc", "attribution-noncommercial"),
    "CC BY-NC-ND": _commons("by-nc-nd", "attribution-noncommercial-noderivatives"),
    "CC BY-NC-SA": _commons("by-nc-sa", "attribution-noncommercial-sharealike"),
    "CC BY-ND": _commons("by-nd", "attribution-noderivatives"),
    "CC BY-SA": _commons("by-sa", "attribution-sharealike"),
    "CC0": ["licensed under cc0 1.0", "licensed under the creative commons zero 1.0 universal license", "released under cc0",
            "dedicated to the public domain under the cc0 1.0 universal public domain dedication"],
    "EPL": ["licensed under the eclipse public license, version 2.0", "released under epl 2.0", "distributed under the terms of epl 2.0",
            "made available under the terms of the eclipse public license"],
    "GPL": ["licensed under the gnu general public license, version 3", "spdx-license-identifier: gpl-3.0",
            "you can redistribute it and/or modify it under the terms of the gnu general public license",
            "released under gpl 3", "distributed under the terms of gpl 3", "released under the gnu gpl"],
    "ISC": ["licensed under the isc license", "released under isc", "distributed under the terms of isc",
            "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL": ["licensed under the gnu lesser general public license, version 3", "spdx-license-identifier: lgpl-3.0",
             "you can redistribute it and/or modify it under the terms of the gnu lesser general public license",
             "released under lgpl 3", "distributed under the terms of lgpl 3", "released under the gnu lgpl"],
    "MIT": ["licensed under the mit license", "permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "spdx-license-identifier: mit", "released under mit", "distributed under the terms of mit"],
    "MPL": ["licensed under the mozilla public license, version 2.0", "spdx-license-identifier: mpl-2.0",
            "released under mpl 2.0", "distributed under the terms of mpl 2.0"],
}
#: Short names, as in package descriptions: "License: MIT" or "MIT OR Apache-2.0".
SHORT = {"Apache": "apache 2.0", "BSD": "bsd-3-clause", "CC0": "cc0-1.0", "EPL": "epl-2.0", "GPL": "gpl-3.0", "LGPL": "lgpl-3.0", "AGPL": "agpl-3.0",
         "MPL": "mpl-2.0"}
#: Ways in which notices begin and end.
BEFORE = ["", "this work is ", "this file is ", "this software is released and ", "released and ", "the code is "]
AFTER = ["", " see the license file for details", " all rights reserved"]
#: Paragraphs that speak of licences without granting one.
UNKNOWN = ["a driving licence is required", "copyright all rights reserved", "you need a license to fish here", "the license fee is due in march",
           "our license terms have changed", "contact us for a commercial license", "the licensed premises close at ten", "license plate",
           "he lost his licence in the accident", "copyright notice", "no license is granted", "the software license expired last year",
           "this is in the public domain", "licensed under a proprietary license", "licensed under the terms of the contract",
           "under the version of events", "released under the old name", "the general public has access to this work",
           "she studied at mit", "students at the mit", "an apache helicopter", "the apache web server", "a port to bsd", "available under the counter",
           "distributed under the terms of the contract", "the creative commons movement", "a debate about the gpl",
           f"a debate about the gpl {_OTHER}", f"a debate about {_OTHER} mit", f"students at {_OTHER} mit", f"how {_OTHER} bsd differ",
           f"the choice between mit {_OTHER} for a project", f"an argument of {_OTHER} gpl users", f"people who prefer {_OTHER} apache", f"the history of bsd {_OTHER}",
           "permission to use the hall was granted", "the eclipse was public"]
_WIDTH = 1 << 10


def _short_notices(family: str) -> list[str]:
    name = SHORT.get(family, family.lower())
    return [f"license: {name}", f"{name} license", f"license {name}", f"{name} {_OTHER}", f"{_OTHER} {name}", f"spdx-license-identifier: {name}",
            f"licensed under {name} {_OTHER}", f"licensed under {_OTHER} {name}", f"licensed under either of the {name} license {_OTHER} license at your option",
            f"licensed under either of {_OTHER} license or the {name} license at your option"]


def _readings(text: Column) -> Column:
    """The paragraph in lower case; if it names several licences, once for each, the others' names replaced."""
    own = F.array_compact(F.array(*[F.when(text.rlike(name), F.lit(family)) for family, name in NAMES.items()]))
    each = F.array_compact(F.array(*[F.when(text.rlike(name), F.regexp_replace(text, OTHERS[family], f" {_OTHER} ")) for family, name in NAMES.items()]))
    return F.when(F.size(own) > 1, each).otherwise(F.array(text))


def _words(paragraph: Column) -> Column:
    """Words and numbers; releases of one licence differ in their numbers only, so these become 0, as in GPLv3."""
    text = F.regexp_replace(F.lower(paragraph), r"v?\d+(\.\d+)*", " 0 ")
    return F.filter(F.split(text, r"[^\p{L}0]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
                                        lambda i: F.concat_ws(" ", F.slice(words, i, 2))))


def _rows(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    # One literal for all rows keeps the plan small.
    lines = F.split(F.lit("\n".join(f"{label}\t{text}" for text, label in rows)), "\n")
    part = F.split("line", "\t")
    return spark.range(0, 1, 1, 1).select(F.explode(lines).alias("line")).select(_words(part[1]).alias("words"), part[0].cast("double").alias("label"))


def fit(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The classifier, and the lowest probability at which it names a family.

    Label 0 is unknown; the others follow NOTICES.  The threshold lies above what any of the
    unknown paragraphs reaches for a family when it was left out of learning.
    """
    known = [(b + n + a, float(i)) for i, notices in enumerate(NOTICES.values(), 1) for b, n, a in product(BEFORE, notices, AFTER)]
    known += [(n, float(i)) for i, family in enumerate(NOTICES, 1) for n in _short_notices(family) for _ in BEFORE]
    unknown = [(b + text + a, 0.0) for b, text, a in product(BEFORE[:3], UNKNOWN, AFTER[:2])]
    terms = [NGram(n=n, inputCol="words", outputCol=f"words_{n}") for n in (2, 3)]
    counts = [HashingTF(inputCol=c, outputCol=f"{c}_counts", numFeatures=_WIDTH, binary=True) for c in ("words", "words_2", "words_3")]
    stages = [*terms, *counts, VectorAssembler(inputCols=[c.getOutputCol() for c in counts], outputCol="features"),
              LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=25)]
    half = Pipeline(stages=stages).fit(_rows(spark, known + unknown[::2]))
    reached = half.transform(_rows(spark, unknown[1::2])).select(F.array_max(F.slice(vector_to_array("probability"), 2, len(NOTICES))).alias("p"))
    threshold = reached.agg(F.percentile("p", F.lit(0.95))).first()[0]
    return Pipeline(stages=stages).fit(_rows(spark, known + unknown)), min(0.9, max(0.5, threshold))


def _notice_pairs(spark: SparkSession) -> list[list[list[str]]]:
    """By family, the word pairs of each of its notices."""
    rows = [(n, float(i)) for i, (family, notices) in enumerate(NOTICES.items()) for n in [*notices, *_short_notices(family)]]
    found = _rows(spark, rows).groupBy("label").agg(F.collect_list(_pairs(F.col("words"))).alias("pairs")).orderBy("label")
    return [r.pairs for r in found.collect()]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", likeness: float = 0.5) -> DataFrame:
    """The licence notices of every document, as (id_col, notices, families).

    Paragraphs are lines.  `notices` has a struct for each paragraph that speaks of licensing, or for each licence that one names: its
    number from 0, its text, the family (null if unknown), the family's probability and the share of the
    word pairs of one of its notices that the paragraph holds; a family needs `likeness` of
    them and its own name in the paragraph.  `families` are the distinct families found.  Both are empty for documents without
    such paragraphs, null and empty texts included.
    """
    model, threshold = fit(docs.sparkSession)
    names = F.array(*[F.lit(n) for n in NOTICES])
    own = F.from_json(F.lit(json.dumps(_notice_pairs(docs.sparkSession))), "array<array<array<string>>>")
    lines = F.filter(F.transform(F.split(F.col(text_col), "\n"), lambda line, i: F.struct(i.alias("paragraph"), line.alias("text"))),
                     lambda x: F.lower(x["text"]).rlike(SUBJECT))
    # Most texts have nothing of the kind and are not split.
    found = docs.where(F.lower(F.col(text_col)).rlike(SUBJECT)).select(F.col(id_col), F.explode(lines).alias("line"))
    found = found.select(id_col, "line.*").select("*", F.explode(_readings(F.lower("text"))).alias("reading")).withColumn("words", _words(F.col("reading")))
    own_name = F.array(*[F.col("reading").rlike(name) for name in NAMES.values()])
    named = model.transform(found).select(id_col, "paragraph", "text", own_name.alias("has_name"), _pairs(F.col("words")).alias("pairs"),
                                          F.slice(vector_to_array("probability"), 2, len(NOTICES)).alias("chances"))
    named = named.withColumn("probability", F.array_max("chances")).withColumn("best", F.array_position("chances", F.col("probability")).cast("int"))
    named = named.withColumn("likeness", F.array_max(F.transform(
        F.element_at(own, F.col("best")), lambda pairs: F.size(F.array_intersect(pairs, F.col("pairs"))) / F.size(pairs))))
    sure = (F.col("probability") >= threshold) & (F.col("likeness") >= likeness) & F.element_at("has_name", F.col("best"))
    notices = named.withColumn("family", F.when(sure, F.element_at(names, F.col("best")))).groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct("paragraph", "text", "family", "probability", "likeness"))).alias("notices"))
    both = docs.select(id_col).join(notices, id_col, "left")
    kind = notices.schema["notices"].dataType.simpleString()
    both = both.withColumn("notices", F.coalesce("notices", F.array().cast(kind)))
    return both.withColumn("families", F.array_sort(F.array_distinct(F.filter(F.col("notices.family"), lambda f: f.isNotNull()))))
