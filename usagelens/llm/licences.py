"""Finding licence statements in texts by known sentences and ordered rules, without Python on the executors.

A text is cut into sentences, each is normalised and looked up among known licence sentences.
What remains of a text is a sequence of sentence names.  Rules, the most specific first, name
the licence that a run of sentences stands for and use the run up, so that the short form of a
licence is not reported again within its long form.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.storage import documents

# The GNU licences by the names that their notices use, with the versions that there are.
_GNU = {
    "GPL": ("gnu general public license", ("2", "3")),
    "LGPL": ("gnu lesser general public license", ("2.1", "3")),
    "AGPL": ("gnu affero general public license", ("3",)),
}
_GNU_GRANT = "you can redistribute it and or modify it under the terms of the {} as published by the free software foundation"
_LATER = "either version {} of the license or at your option any later version"
# Licences by the identifiers that source files carry.
_IDENTIFIERS = {
    x: x
    for x in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "Unlicense")
} | {
    f"{family}-{version}{ending}": f"{family}-{version}{'-or-later' if ending == '-or-later' else ''}"
    for family, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
    for ending in ("", "-only", "-or-later")
}


def _plain(words: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", words.lower())


# Known sentences, normalised: lower case, every run of other characters than letters and digits a single space.
SENTENCES = {
    "released under the mit license": "mit-name",
    "licensed under the mit license": "mit-name",
    "this project is licensed under the mit license": "mit-name",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation the"
    " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
    " persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of"
    " the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "licensed under the apache license version 2 0": "apache-2-name",
    "licensed under the apache license version 2 0 the license": "apache-2-name",
    "you may not use this file except in compliance with the license": "apache-2-compliance",
    "you may obtain a copy of the license at": "apache-2-copy",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following"
    " disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
    " following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission": "bsd-endorse",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-name",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work has been released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SENTENCES |= {
    f"{opening} cc {terms.replace('-', ' ')} {version.replace('.', ' ')}": f"cc-{terms}-{version}"
    for opening in ("licensed under", "this work is licensed under")
    for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    for version in ("3.0", "4.0")
}

# The notice of some versions has a semicolon before "either", which ends a sentence here; that of others has a comma.
for _family, (_name, _versions) in _GNU.items():
    SENTENCES[_GNU_GRANT.format(_name)] = f"{_family}-grant"
    for _version in _versions:
        _later = _LATER.format(_plain(_version))
        SENTENCES[_later] = f"version-{_version}-later"
        SENTENCES[f"{_GNU_GRANT.format(_name)} {_later}"] = f"{_family}-{_version}-later"

SENTENCES |= {
    f"{verb} under the {licence}": name
    for verb in ("licensed", "this work is licensed", "released", "distributed", "available")
    for licence, name in {
        "mit license": "mit-name",
        "isc license": "isc-name",
        "bsd 2 clause license": "bsd-2-name",
        "bsd 3 clause license": "bsd-3-name",
        "apache license version 2 0": "apache-2-name",
        "apache license 2 0": "apache-2-name",
        "apache 2 0 license": "apache-2-name",
        "mozilla public license 2 0": "mpl-2-name",
        "mozilla public license version 2 0": "mpl-2-name",
        "gnu general public license v3 0": "GPL-3-name",
        **{f"{x} version {_plain(v)}": f"{family}-{v}-name" for family, (x, versions) in _GNU.items() for v in versions},
    }.items()
} | {"the asf licenses this file to you under the apache license version 2 0 the license": "apache-2-name"}
SENTENCES |= {f"spdx license identifier {_plain(x)}": f"spdx-{licence}" for x, licence in _IDENTIFIERS.items()}

# What may stand before and after a known sentence, normalised.
_OPENING = (
    r"^(?:(?:\d+|[a-z]) (?=redistribution|neither)|this (?:program|library|software|file) is free software (?=you can)"
    r"|(?:this|the) (?:project|software|library|package|program|module|code|source code|repository|work|file) is"
    r" (?=licensed|released|distributed|available))"
)
_REFERENCE = r" see (?:the )?(?:accompanying )?(?:licen[cs]e|copying)(?: (?:licen[cs]e|copying|md|txt|rst|file)){0,5}(?: for (?:more |full )?(?:details|information))?$"
# Whoever holds the copyright may be named in the clause on endorsement.
_HOLDER = r"^neither the names? of .{1,200}? nor the names of (?:its|their|any|other|the)(?: other)? contributors"
_ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"
# An identifier ends where the next word begins, unless that makes it part of an expression.
_IDENTIFIER = r"(?s)^.*(SPDX-License-Identifier:\s*[\w.-]++)(?!\s+(?:OR|AND|WITH)\b).*$"

# The first rule that fits wins its sentences; several fit one after the other.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-name", "apache-2-compliance", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-name"]),
    ("BSD-2-Clause", ["bsd-2-name"]),
    ("BSD-3-Clause", ["bsd-3-name"]),
    *(
        (f"{family}-{version if '.' in version else version + '.0'}{ending}", run)
        for family, (_, versions) in _GNU.items()
        for version in versions
        for ending, run in (
            ("-or-later", [f"{family}-grant", f"version-{version}-later"]),
            ("-or-later", [f"{family}-{version}-later"]),
            ("", [f"{family}-{version}-name"]),
        )
    ),
    ("MPL-2.0", ["mpl-2-name"]),
    ("Unlicense", ["unlicense"]),
    ("Public-Domain", ["public-domain"]),
    *((x, [f"spdx-{x}"]) for x in dict.fromkeys(_IDENTIFIERS.values())),
    *((f"CC-{x[3:].upper()}", [x]) for x in dict.fromkeys(SENTENCES.values()) if x.startswith("cc-")),
    ("All-Rights-Reserved", ["all-rights-reserved"]),
]

_LEGAL = r"(?i)licen[cs]ed?\b|copyright|warranty|\bpermission|redistribut|rights reserved|public domain"
# A sentence ends after a stop and white space (but not within "v. 2.0" or "Foo Inc. nor"), at an empty line, and before a line that opens
# like a licence sentence.  Comment marks at the start of a line count as white space.
_MARGIN = r"""[\s#*/;%!<>|~"'-]*"""
_BREAK = (
    rf"(?<=[.!?;:])(?<!\b[vV]\.)(?<!License-Identifier:)(?!(?<=\b(?:Inc|Ltd|Corp|Co)\.)\s+[a-z])\s+|\n{_MARGIN}\n"
    rf"|\n(?={_MARGIN}(?:Licensed|Released|This|Copyright|All rights|Permission|Redistribution|Neither|You may|SPDX)\b)"
)


def licence_sentences(text: Column) -> Column:
    """The sentences with legal words: array of (place, name); an unknown one has a NULL name."""
    known = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))

    def named(sentence: Column, place: Column) -> Column:
        identifier = F.regexp_replace(F.regexp_replace(sentence, r"(\.0|\.1)\+", "$1-or-later"), _IDENTIFIER, "$1")
        plain = F.when(sentence.contains("SPDX-License-Identifier:"), identifier).otherwise(sentence)
        plain = F.trim(F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " "))
        # List marks such as "1." or "(c)" before a sentence do not belong to it, nor does an opening that may stand alone.
        plain = F.regexp_replace(F.regexp_replace(plain, _OPENING, ""), _REFERENCE, "")
        plain = F.regexp_replace(plain, _HOLDER, _ANY_HOLDER)
        return F.struct(place.alias("place"), F.element_at(known, plain).alias("name"), sentence.alias("sentence"))

    numbered = F.transform(F.split(text, _BREAK), lambda s, i: F.struct(s.alias("s"), i.alias("i")))
    legal = F.filter(numbered, lambda x: x["s"].rlike(_LEGAL))
    return F.transform(legal, lambda x: named(x["s"], x["i"]))


def licences_of(names: Column) -> Column:
    """The licences that a sequence of sentence names stands for, in the order of the rules."""
    rules = F.array(
        *(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{x}>" for x in run)).alias("run")) for name, run in RULES)
    )
    sequence = F.concat(F.lit(""), F.array_join(F.transform(names, lambda n: F.concat(F.lit("<"), n, F.lit(">"))), ""))
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))

    def applied(state: Column, rule: Column) -> Column:
        fits = state["left"].contains(rule["run"])
        return F.struct(
            F.when(fits, F.replace(state["left"], rule["run"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"),
        )

    return F.array_distinct(F.aggregate(rules, start, applied, lambda state: state["found"]))


def scan_licences(rows: DataFrame, text: str = "text") -> DataFrame:
    """Rows whose text holds legal sentences, with ``licences``, ``sentences`` and ``unknown_sentences``.

    ``sentences`` lists the known ones (place in the text, name, wording) and
    ``unknown_sentences`` counts those with legal words that no known sentence equals.  NULL
    and empty texts, and texts without legal words, give no row.  Each row is judged alone:
    there is no exchange, and repeated rows give repeated results.  An identifier that is part of an
    expression, such as ``MIT OR Apache-2.0``, counts as unknown.
    """
    added = ("licences", "sentences", "unknown_sentences")
    legal = rows.drop(*added).where(F.col(text).rlike(_LEGAL)).withColumn("_legal", licence_sentences(F.col(text)))
    known = F.filter("_legal", lambda x: x["name"].isNotNull())
    return (
        legal.where(F.size("_legal") > 0)
        .withColumn("sentences", known)
        .withColumn("licences", licences_of(F.transform("sentences", lambda x: x["name"])))
        .withColumn("unknown_sentences", F.size("_legal") - F.size("sentences"))
        .drop("_legal")
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of all documents: licences found, their sentences, and unknown legal sentences."""
    found = scan_licences(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "licences", "sentences", "unknown_sentences")
