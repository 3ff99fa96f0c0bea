"""Licence recognition by sentences.

Texts are reduced to words and the places where a sentence may end. Sentences that known licences
and licence notices consist of are found from one such place to another, whatever places lie
between: wrapped lines, comment signs, colons and abbreviations do not break them. What remains of
a text is a short sequence of identifiers; ordered rules say which sequences make which licence. A
rule uses up the sentences it matches, so a longer licence is not also reported as the shorter one
that it contains.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier and normalised form (lower case, words only) of known licence sentences.
SENTENCES = {
    "mit-release": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "apache-2": "licensed under the apache license version 2 0",
    "apache-2-the": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "gpl-2": "this work is licensed under the gnu general public license version 2",
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "gpl-2-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-3-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "bsd-permit": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-long": "this work is licensed under a creative commons attribution 4 0 international license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

#: Licence and the sentences that make it, in order. Earlier rules go first.
RULES = [
    ("BSD-3-Clause", ["bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-permit", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-licensed"]),
    ("Apache-2.0", ["apache-2-the", "apache-comply"]),
    ("Apache-2.0", ["apache-2-the"]),
    ("Apache-2.0", ["apache-2"]),
    ("GPL-2.0-only", ["gpl-2"]),
    ("GPL-3.0-only", ["gpl-3"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("MPL-2.0", ["mpl-2"]),
]

#: After a full stop or the like, at an empty line, and at a line that does not go on in lower case.
SENTENCE_END = r"(?<=[.!?:;])\s+|\n\s*\n|\n(?!\s*[a-z])"
#: Words that begin a comment line in m4 and batch files; other comment signs are not words.
COMMENT_WORD = r"(?im)^[ \t@]*(?:dnl|rem)\b"


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def marked_words(text: Column) -> Column:
    """The normalised words of a text, with ``|`` in place of the space where a sentence may end."""
    parts = F.filter(F.transform(F.split(F.regexp_replace(text, COMMENT_WORD, "#"), SENTENCE_END), normalised), lambda s: s != "")
    return F.concat(F.lit("|"), F.array_join(parts, "|"), F.lit("|"))


def license_scan(docs: DataFrame, sentences: dict[str, str] | None = None, rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, sentence_ids (known sentences in order), licenses.

    Each licence is named once, in the order of the rules. Null and empty texts, and texts
    without known sentences, have two empty arrays. ``sentences`` and ``rules`` default to the
    lists of this module; sentences are given in normalised form.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    known = F.create_map(*(F.lit(x) for name, text in sentences.items() for x in (text, name)))
    # Longest first, so that a sentence is not taken for a shorter one that it begins with.
    any_known = "|".join("[ |]".join(map(re.escape, text.split())) for text in sorted(sentences.values(), key=len, reverse=True))
    # A text without the longest word of any sentence has none of them and is not cut up.
    hint = "|".join(sorted({re.escape(max(text.split(), key=len)) for text in sentences.values()}))
    hits = F.when(F.lower("text").rlike(hint), F.regexp_extract_all(marked_words(F.col("text")), F.lit(rf"(?<=\|)(?:{any_known})(?=\|)"), F.lit(0)))
    found = docs.select("doc_id", F.coalesce(hits, F.array().cast("array<string>")).alias("hits")).select(
        "doc_id", F.transform("hits", lambda s: F.element_at(known, F.translate(s, "|", " "))).alias("sentence_ids"))
    ordered = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in ids)).alias("ids")) for name, ids in rules))
    start = F.struct(F.array_join(F.transform("sentence_ids", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "").alias("rest"),
                     F.array().cast("array<string>").alias("licenses"))
    use = lambda state, rule: F.when(F.contains(state["rest"], rule["ids"]), F.struct(
        F.replace(state["rest"], rule["ids"], F.lit("|")).alias("rest"), F.array_append(state["licenses"], rule["name"]).alias("licenses"))).otherwise(state)
    return found.select("doc_id", "sentence_ids", F.array_distinct(F.aggregate(ordered, start, use, lambda s: s["licenses"])).alias("licenses"))
