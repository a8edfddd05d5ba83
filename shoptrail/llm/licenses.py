"""Recognise licence notices in texts with built-in functions only.

Sentences are normalised and looked up among known licence sentences; the
identifiers found, in order, are then matched against licence rules, the most
specific first. Matched sentences are used up, so a later rule cannot claim
them again. Short notices ("licensed under the ...") and SPDX lines name their
licence; the name is reduced to its telling words and looked up. Copyright lines
are skipped, as they differ in every notice, and so is "All rights reserved"
where a grant follows it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def normalised(text: str) -> str:
    """Lower-case words of letters and digits, joined by single blanks."""
    return re.sub("[^a-z0-9]+", " ", text.lower()).strip()


# Sentences of common licence texts and notices, by identifier. Colons and
# semicolons end a sentence too.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-2-grant": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-2-use": "you may not use this file except in compliance with the License",
    "apache-2-short": "Licensed under the Apache License, Version 2.0",
    "mit-short": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "gpl-redistribute": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-redistribute-any": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl-2-later": "either version 2 of the License, or (at your option) any later version",
    "gpl-3-short": "This work is licensed under the GNU General Public License, version 3",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-4-short": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-sa-4-short": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-4-short": "Licensed under CC BY-NC 4.0",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "boost": "Distributed under the Boost Software License, Version 1.0",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "public-domain": "This is free and unencumbered software released into the public domain",
    "all-rights": "All rights reserved",
}

# Licence and the sentences, in order, that make its notice; first match first.
RULES = [
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2-grant", "apache-2-use")),
    ("Apache-2.0", ("apache-2-short",)),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-or-later", ("gpl-redistribute",)),
    ("GPL-2.0-or-later", ("gpl-redistribute-any", "gpl-2-later")),
    ("GPL-3.0-only", ("gpl-3-short",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-4.0", ("cc-by-4-short",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-short",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-short",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSL-1.0", ("boost",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("public-domain",)),
    ("Proprietary", ("all-rights",)),
]

def _add_gnu_headers() -> None:
    """The GNU headers; their version is part of the sentence or one of its own."""
    grant = SENTENCES["gpl-redistribute-any"]
    for short, family, versions in (("GPL", "", ("2", "3")), ("AGPL", "Affero ", ("3",)),
                                    ("LGPL", "Lesser ", ("2.1", "3")), ("LGPL", "Library ", ("2",))):
        name = f"{short}-{family.strip()}-any".lower() if family else "gpl-redistribute-any"
        SENTENCES[name] = grant.replace("General", f"{family}General")
        for version in versions:
            licence = f"{short}-{version if '.' in version else version + '.0'}"
            later = f"either version {version} of the License, or (at your option) any later version"
            for kind, end in (("or-later", later), ("or-later", later.removeprefix("either ")),
                              ("only", f"version {version} of the License"), ("only", f"version {version}")):
                part = next((key for key, known in SENTENCES.items() if known == end),
                            normalised(end).replace(" ", "-"))
                SENTENCES[part] = end
                whole = f"{SENTENCES[name]}, {end}"
                if whole not in SENTENCES.values():
                    SENTENCES[f"{name}-{part}"] = whole
                    RULES.append((f"{licence}-{kind}", (f"{name}-{part}",)))
                RULES.append((f"{licence}-{kind}", (name, part)))


_add_gnu_headers()


def _licence_names() -> dict[str, str]:
    """SPDX identifiers by the telling words of the licences' usual names."""
    names = {"mit": "MIT", "expat": "MIT", "mit expat": "MIT", "isc": "ISC", "zlib": "Zlib",
             "unlicense": "Unlicense", "boost 1 0": "BSL-1.0", "boost": "BSL-1.0",
             "0bsd": "0BSD", "wtfpl": "WTFPL", "cc0": "CC0-1.0", "cc0 1 0": "CC0-1.0",
             "cc0 1 0 universal": "CC0-1.0", "creative commons zero 1 0 universal": "CC0-1.0",
             "artistic 2 0": "Artistic-2.0", "apache 1 1": "Apache-1.1"}
    for count, words in (("2", "simplified freebsd"), ("3", "new modified revised")):
        names |= {name: f"BSD-{count}-Clause" for name in (
            f"bsd {count} clause", f"{count} clause bsd", f"bsd {count}",
            *(f"{word} bsd" for word in words.split()))}
    names["freebsd"] = "BSD-2-Clause"
    for word in ("apache", "asl", "al"):
        names |= {f"{word} 2": "Apache-2.0", f"{word} 2 0": "Apache-2.0"}
    for short, long, versions in (("mpl", "mozilla public", ("1.1", "2.0")),
                                  ("epl", "eclipse public", ("1.0", "2.0"))):
        for version in versions:
            names |= {f"{name} {number}": f"{short.upper()}-{version}" for name in (short, long)
                      for number in (normalised(version), version.removesuffix(".0"))
                      if "." not in number}
    for short, long, versions in (("gpl", "general public", "123"), ("agpl", "affero general public", "3"),
                                  ("lgpl", "lesser general public", ("2.1", "3")),
                                  ("lgpl", "library general public", "2")):
        for version in versions:
            spdx = f"{short.upper()}-{version if '.' in version else version + '.0'}"
            for name in (short, long, f"{long} {short}"):
                for number in {normalised(version), normalised(spdx.split("-")[1])}:
                    names |= {f"{name} {number}": f"{spdx}-only",
                              f"{name} {number} or later": f"{spdx}-or-later"}
    for short, long in (("by", "attribution"), ("by sa", "attribution sharealike"),
                        ("by sa", "attribution share alike"), ("by nc", "attribution noncommercial"),
                        ("by nc", "attribution non commercial"), ("by nd", "attribution noderivatives"),
                        ("by nd", "attribution noderivs"), ("by nd", "attribution no derivatives"),
                        ("by nc sa", "attribution noncommercial sharealike"),
                        ("by nc sa", "attribution non commercial share alike"),
                        ("by nc nd", "attribution noncommercial noderivatives"),
                        ("by nc nd", "attribution noncommercial noderivs")):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            spdx = f"CC-{short.upper().replace(' ', '-')}-{version}"
            names |= {f"{name} {normalised(version)}": spdx for name in (
                f"cc {short}", f"creative commons {long}", f"creative commons {short}", f"cc {long}")}
    return names


NAMES = _licence_names()
# "... is licensed under the terms of the <names>, see LICENSE for details", in normalised words.
_GRANT = (r"(?:^| )(?:licen[sc]ed|released|distributed|available|provided|published|covered|shared)"
          r" (?:to you )?(?:under|by) (?=.)")
_NOTICE = (_GRANT + r"(?:(?:an?|the|both|either|of|terms|and|conditions) )*+"
           r"(.+?)(?: (?:see|for (?:details|more)|which|a copy|as (?:found|described|stated|published)|"
           r"(?:that can be )?found in|you (?:can|may)|unless|at your option$|https?|"
           r"in the licen[sc]e file) ?.*)?$")
# What is denied, past or conditional before it grants nothing.
_DENIED = (r"(?:^| )(?:not|never|no|if|unless|until|was|were|formerly|previously|cannot|whether)"
           r"(?: |$)")
_FILLERS = (r"\b(?:the|an?|gnu|licen[sc]es?|version|v|international|unported|generic|software|"
            r"opensource|open source|style)\b|\bv(?=[0-9])|(?<=gpl)v?(?=[0-9])")
_OR_LATER = r"\bor (?:at your option )?(?:any )?(?:later|newer|above|higher)\b"
_NAMED = "notice:"  # begins the identifier of a notice that names its licence
_SPDX_LINE = r"(?i)SPDX-License-Identifier:[\x20\t]*([A-Za-z0-9.+()\x20-]+)"


def _named_licences(name: Column) -> Column:
    """SPDX identifiers of the licences that a notice names; none if one is unknown."""
    plain = F.regexp_replace(F.regexp_replace(name, _FILLERS, " "), " +", " ")
    plain = F.regexp_replace(plain, _OR_LATER, "or later")
    names = F.create_map(*(F.lit(word) for pair in NAMES.items() for word in pair))
    found = F.transform(F.split(plain, r" (?:and|or)(?! later\b) "),
                        lambda part: F.try_element_at(names, F.trim(part)))
    return F.when(F.exists(found, lambda licence: licence.isNull()),
                  F.array().cast("array<string>")).otherwise(found)


def _spdx_licences(text: Column) -> Column:
    """The licences of SPDX lines, without exceptions; old GNU identifiers are renewed."""
    lines = F.regexp_extract_all(text, F.lit(_SPDX_LINE), F.lit(1))
    parts = F.flatten(F.transform(lines, lambda line: F.split(
        F.regexp_replace(line, r"(?i)\bWITH\s+[A-Za-z0-9.-]+|[()]", " "), r"(?i)\s(?:AND|OR)\s")))
    parts = F.transform(parts, lambda part: F.regexp_extract(
        part, r"^\s*([A-Za-z0-9.+-]*[A-Za-z0-9+])", 1))
    parts = F.transform(parts, lambda part: F.regexp_replace(F.regexp_replace(
        part, r"^([AL]?GPL-[0-9.]+)\+$", "$1-or-later"), r"^([AL]?GPL-[0-9.]+)$", "$1-only"))
    return F.filter(parts, lambda part: part != "")


# Every known sentence holds one of these words.
ANY_NOTICE = (r"(?i)licen|\b[al]?gpl|(?:under|by)\s+(?:the\s+)?(?:cc|mit)\b|permission|permitted"
              r"|redistribut|warranty|endorse|public\s+domain|rights\s+reserved")
# A sentence ends at these marks before white space; "2.0" does not end one,
# nor does "v." before its number or "Inc." before "nor".
# The search begins with the first of several marks, so a long row of them is read once.
_SENTENCE_END = r"(?<!\bv)(?<!(?<!\bv)[.!?:;])[.!?:;]++(?=\s|$)(?![^A-Za-z0-9]*+nor\b)"
# So does it at a line without words, such as the bare "#" of a comment.
_PARAGRAPH_END = r"\n[^A-Za-z0-9\n]*(?=\n)"
# Who holds the copyright, up to the end of the line or a reservation of rights.
# Wrapped clauses may begin a line with "copyright notice" or "copyright holder".
_COPYRIGHT = (r"(?im)^[^a-z0-9\n(©]*(?:copyright\b(?!\s+(?:notice|holder|owner|law|and\s+permission))"
              r"|(?:\(c\)|©)\s*[0-9]{4}).*?(?=all\x20rights\x20reserved|$)")
_RESERVED_BEFORE_GRANT = (
    r"(?i)all\s+rights\s+reserved(?=[^a-z0-9]*(?:permission\s+(?:is|to)\b|redistribution\s+and\s+use"
    r"|(?:licensed|released)\s+under|this\s+(?:program|library|software|file|source|work)\b))"
)
# These clauses name the holder, who differs in every notice.
_ENDORSE = (r"^(?:neither )?the names? of .+ may (?:not )?be used to endorse or promote products "
            r"derived from this software without (?:specific )?(?:prior )?written permission$")


def _sentence_ids(text: Column, pattern: str) -> Column:
    """Identifiers of the known sentences among the parts of ``text``, in order."""
    plain = F.transform(F.split(text, pattern), lambda part: F.regexp_replace(F.trim(
        F.regexp_replace(F.lower(part), "[^a-z0-9]+", " ")),
        _ENDORSE, normalised(SENTENCES["bsd-endorse"])))
    known = F.create_map(*(F.lit(value) for name, sentence in SENTENCES.items()
                           for value in (normalised(sentence), name)))
    def identifiers(sentence: Column) -> Column:
        name = F.when(F.get(F.split(sentence, _GRANT, 2), 0).rlike(_DENIED), "").otherwise(
            F.regexp_extract(sentence, _NOTICE, 1))
        return (F.when(F.map_contains_key(known, sentence), F.array(F.try_element_at(known, sentence)))
                .when(name != "", F.transform(_named_licences(name),
                                              lambda licence: F.concat(F.lit(_NAMED), licence)))
                .otherwise(F.array().cast("array<string>")))

    return F.flatten(F.transform(plain, identifiers))


def _matched_licences(ids: Column) -> Column:
    """Licences whose rules the identifiers satisfy."""
    rules = F.array(*(F.struct(F.lit(licence).alias("licence"),
                               F.lit("".join(f"<{name}>" for name in names)).alias("names"))
                      for licence, names in RULES))

    def step(state: Column, rule: Column) -> Column:
        return F.when(F.contains(state["left"], rule["names"]), F.struct(
            F.replace(state["left"], rule["names"], F.lit("|")).alias("left"),
            F.array_append(state["found"], rule["licence"]).alias("found"))).otherwise(state)

    start = F.struct(F.array_join(F.transform(ids, lambda name: F.concat(
        F.lit("<"), name, F.lit(">"))), "").alias("left"),
        F.transform(F.filter(ids, lambda name: name.startswith(_NAMED)),
                    lambda name: F.substring(name, F.lit(len(_NAMED) + 1), F.length(name))).alias("found"))
    return F.aggregate(rules, start, step, lambda state: state["found"])


def with_licences(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``licence_sentences`` and ``licences``.

    Notices are read both line by line and with the lines of a paragraph
    joined, as licence texts are wrapped. Texts may be of any length. The identifiers of the sentences are
    in order, those found only in joined lines last. Null and empty texts have
    neither; existing columns of these names are replaced.
    """
    text = F.col("text")
    none = F.array().cast("array<string>")
    plain = F.regexp_replace(F.regexp_replace(text, _COPYRIGHT, "\n\n"), _RESERVED_BEFORE_GRANT, "")
    joined, by_line = (F.when(text.rlike(ANY_NOTICE), _sentence_ids(plain, pattern)).otherwise(none)
                       for pattern in (rf"{_SENTENCE_END}|{_PARAGRAPH_END}", rf"{_SENTENCE_END}|\n"))
    spdx = F.when(text.rlike(ANY_NOTICE), F.transform(
        _spdx_licences(text), lambda licence: F.concat(F.lit(_NAMED), licence))).otherwise(none)
    found = docs.withColumns({"licence_sentences": F.concat(by_line, spdx), "licences": joined})
    return found.withColumns({
        "licence_sentences": F.concat("licence_sentences",
                                      F.array_except("licences", "licence_sentences")),
        "licences": F.array_sort(F.array_distinct(F.concat(
            _matched_licences(F.col("licences")), _matched_licences(F.col("licence_sentences")))))})
