"""Find licence notices: known sentences first, then ordered rules over them.

A text is cut into sentences, and each is normalised and given the identifier
of the licence sentence that it is. What remains is a short sequence of
identifiers, which is matched against rules. A rule names a licence and the
identifiers that must follow one another for it; nothing else names a licence.

Many sentences differ only in the licence that they name. Their identifiers
hold its name: ``placed:MIT`` (licensed under it), ``denied:MIT`` (not, or no
longer), ``spdx:MIT`` (an SPDX line), ``title:MIT`` ("MIT License" by itself)
and ``name:MIT`` ("MIT" by itself). ``other`` stands for unknown text between
known sentences. No rule has ``denied:``, and a title counts only
beside a copyright line, a heading such as "License", or the licence's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from siteprofile.llm.common import read

#: Sentences of common notices and texts, by identifier. Those that texts are cut within get an identifier for each part.
SENTENCES = {
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software", "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software"],
    "apache2-use": ["you may not use this file except in compliance with the License"],
    "apache2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0"],
    "apache2-terms": ["Terms and conditions for use, reproduction, and distribution"],
    "gnu-verbatim": ["Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed"],
    "gnu-template": ["How to apply these terms to your new programs", "How to apply these terms to your new libraries"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "isc-grant": [f"Permission to use, copy, modify, {word} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies" for word in ("and", "and/or")],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"],
    "boost-grant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following"],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "mpl2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "definitions": ["Definitions"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "label": ["License", "Licence", "Licenses", "Licensing", "License type", "OSI Approved"],
}

#: Licence and the sentences that must come in this order, others between them allowed.
NOTICES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache2-use", "apache2-copy"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("CC0-1.0", ["cc0"]),
    ("MPL-2.0", ["mpl2"]),
    ("Unlicense", ["unlicense"]),
]


def _licence_names() -> dict[str, str]:
    """Patterns of licence names in normalised sentences; of two that fit, the earlier counts."""
    version = " ?(?:version )?v?"
    later = "(?: of the licen[sc]e)?(?: as published by the free software foundation)? or (?:at your option )?(?:any )?(?:later|newer)"
    names = {}
    for short, long in (("AGPL", "affero general"), ("LGPL", "(?:lesser|library) general"), ("GPL", "general")):
        family = f"(?:gnu )?(?:{long} public licen[sc]e(?: {short.lower()})?|{short.lower()})(?: as published by the free software foundation)?(?: either)?"
        for number in ("2.1", "2.0", "3.0", "1.0"):
            pattern = family + version + (number.replace(".", " ") if number == "2.1" else f"{number[0]}(?: 0)?(?! [0-9]\\b)")
            names |= {f"{short}-{number}-or-later": pattern + later, f"{short}-{number}-only": pattern}
    for parts in ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY"):
        words = {"BY": "attribution", "NC": "non ?commercial", "SA": "share ?alike", "ND": "no ?deriv(?:ative)?s?(?: works)?"}
        long = " ".join(words[p] for p in parts.split("-"))
        for number in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            names[f"CC-{parts}-{number}"] = f"(?:cc {parts.lower().replace('-', ' ')}|creative commons {long})(?: licen[sc]e)?{version}{number.replace('.', ' ')}"
    return names | {
        "Apache-2.0": f"apache(?: software)?(?: licen[sc]e)?{version}2(?: 0)?(?! [0-9]\\b)",
        "MPL-2.0": f"(?:mozilla public licen[sc]e|mpl){version}2(?: 0)?",
        "MPL-1.1": f"(?:mozilla public licen[sc]e|mpl){version}1 1",
        "EPL-2.0": f"(?:eclipse public licen[sc]e|epl){version}2(?: 0)?",
        "EPL-1.0": f"(?:eclipse public licen[sc]e|epl){version}1(?: 0)?",
        "BSL-1.0": f"boost software licen[sc]e(?:{version}1(?: 0)?)?|bsl 1 0",
        "Artistic-2.0": f"artistic(?: licen[sc]e)?{version}2(?: 0)?",
        "BSD-2-Clause": "bsd 2 clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd",
        "BSD-3-Clause": "bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd",
        "CC0-1.0": "(?:creative commons )?cc0(?: 1 0)?(?: universal)?|creative commons zero",
        "MIT-0": "mit 0|mit no attribution",
        "MIT": "mit|expat",
        "0BSD": "0bsd|zero clause bsd",
        "ISC": "isc",
        "Zlib": "zlib(?: libpng)?",
        "Unlicense": "unlicense",
        "WTFPL": "wtfpl|do what the fuck you want to public licen[sc]e",
    }


NAMES = _licence_names()
#: One group for each of ``NAMES``, after words that may stand before a name or between two.
NAME = re.compile(r"(?:(?:the|a|an|either|both|of|terms|and|conditions|or|licen[sc]es?|at|your|option|dual) )*(?:" + "|".join(f"({p})" for p in NAMES.values()) + r")\b ?")
PLACED = re.compile(r"\b(?:(?:licen[sc]ed|released|distributed|redistributed|available|published|provided|covered|shared|modify it|modify them)(?: (?!not )[a-z0-9]+){0,6}?|but) under ")
#: Words before such a verb that deny it, put it in the past or make it a condition.
DENIED = re.compile(
    r"\b(?:(?:not|never|cannot|no longer|neither|nor|previously|formerly|originally|once|used to)(?: (?:be|been|being|is|was|yet|currently|now|itself|ever))*"
    r"|(?:none|no part) of(?: [a-z0-9]+){1,5}|if (?:it|they|(?:a|an|the|this|that|your) [a-z0-9]+) (?:is|are|was|were)) $"
)
#: Words after the names that put them in the past.
ENDED = re.compile(r"(?:(?:licen[sc]e|but|and|though|although|which|it|this|that|is|are) )*(?:no longer|not any ?more|until|in the past|before|prior to)\b")
PAST = re.compile(r"\b(?:was|were|been) $")
#: What may follow the name in a title.
TITLE_END = re.compile(r"(?:(?:licen[sc]e|mit|isc|international|unported|generic|universal|(?:[0-9]{1,2} )?(?:january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{4})(?: |$))*$")
LONGEST_TITLE = 150
RIGHTS = re.compile(r"copyright|\(c\)|©", re.I)
SPDX_TERM = r"[( \t]*[A-Za-z0-9.+-]*[A-Za-z0-9+](?:[ \t]+WITH[ \t]+[A-Za-z0-9.-]+)?[) \t]*"
SPDX = re.compile(rf"SPDX-License-Identifier:({SPDX_TERM}(?:\b(?:AND|OR)\b{SPDX_TERM})*)")
#: Further licences that SPDX lines name.
SPDX_ONLY = """
    AFL-3.0 Apache-1.1 BlueOak-1.0.0 BSD-4-Clause BUSL-1.1 CDDL-1.0 CDDL-1.1 CPL-1.0 curl ECL-2.0 EUPL-1.1 EUPL-1.2
    HPND LPPL-1.3c Libpng MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL PSF-2.0
    Python-2.0 Ruby SSPL-1.0 Unicode-3.0 UPL-1.0 Vim W3C X11 ZPL-2.1
""".split()
SPDX_IDS = {n.lower(): n for n in [*NAMES, *SPDX_ONLY]}

#: The full stop of "v. 2.0" ends no sentence, nor does the semicolon before a version of the GNU licences.
SENTENCE_END = re.compile(r"(?<=[.!?;:])(?<!\bv\.)(?![\s#*/>;-]*either version)[\"')]*\s+|\n\s*\n")
#: Notices name the holder of the rights here.
HOLDER = re.compile(r"^neither the names? of .{1,200}? nor the names of")
LINE_START = re.compile(r"\n[\s#*/>;-]*")


def normalised(sentence: str) -> str:
    """Lower-case letters and digits, with single spaces for all else."""
    words = " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))
    return HOLDER.sub("neither the name of the copyright holder nor the names of", words)


class Rule(NamedTuple):
    """``sentences`` must come in this order; if ``close``, with nothing but other names and titles between them."""

    licence: str
    sentences: list[str]
    close: bool = False


def _cut_notices() -> tuple[dict[str, str], list[Rule]]:
    """Identifiers by known sentence, and the rules over them, with the notices cut where texts are cut."""
    known, forms = {}, {}
    for name, group in SENTENCES.items():
        for notice in group:
            parts = [p for p in map(normalised, SENTENCE_END.split(notice)) if p]
            ids = [known.setdefault(p, name if len(parts) == 1 else f"{name}-{k}") for k, p in enumerate(parts, 1)]
            forms.setdefault(name, set()).add(tuple(ids))
    return known, [Rule(licence, [*chain(*form)]) for licence, names in NOTICES for form in product(*(sorted(forms[n]) for n in names))]


def _name_rules() -> Iterator[Rule]:
    """Rules over sentences that name their licence."""
    for n in SPDX_IDS.values():
        yield Rule(n, [f"spdx:{n}"])
    for n in NAMES:
        yield Rule(n, [f"placed:{n}"])
        yield Rule(n, ["label", f"name:{n}"], close=True)
        yield Rule(n, ["label", f"title:{n}"], close=True)
        yield Rule(n, [f"title:{n}", "rights"], close=True)
        yield Rule(n, [f"title:{n}", "definitions"], close=True)
        if "GPL" in n and n.endswith("-only"):
            # The full texts end with a sample notice, which places no work under a later version.
            yield Rule(n, [f"title:{n}", "gnu-verbatim"])
            yield Rule(n, [f"title:{n}", "gnu-verbatim", "gnu-template", f"placed:{n.removesuffix('only')}or-later"])
    yield Rule("Apache-2.0", ["title:Apache-2.0", "apache2-terms"])


KNOWN, _notice_rules = _cut_notices()
#: Longest first, since a sentence counts for one rule only.
RULES = sorted([*_notice_rules, *_name_rules()], key=lambda rule: -len(rule.sentences))
#: The names of holders, which normalising takes out of known sentences, have up to 200 characters.
LONGEST = max(map(len, KNOWN)) + 200
#: Every notice has one of these; texts without any need no closer look.
HINTS = ("license", "licence", "copyright", "permission", "redistribut", "cc0", "under", "domain", "licensing", "software")


def _hinted(text: str) -> bool:
    text = text.lower()
    return any(h in text for h in HINTS)


def _names_from(words: str, at: int) -> tuple[list[str], int]:
    """Licences named one after another from position ``at`` on, and where they end."""
    names = []
    while name := NAME.match(words, at):
        names.append([*NAMES][name.lastindex - 1])
        at = name.end()
    return names, at


def placements(sentence: str) -> Iterator[str]:
    """Identifiers for the licences under which a sentence places a work, or says that it does not."""
    plain = re.sub(r"n['’]t\b", " not", re.sub(r"(?<=[0-9])\+", " or later", sentence))
    words = normalised(plain)
    for placed in PLACED.finditer(words):
        names, end = _names_from(words, placed.end())
        if names:
            before = words[max(0, placed.start() - 100) : placed.start()]
            gone = ENDED.match(words, end) or PAST.search(before) and re.search(r"\bnow\b", words[end:])
            denied = gone or DENIED.search(before) or sentence.rstrip().endswith("?")
            yield from (f"{'denied' if denied else 'placed'}:{n}" for n in names)


def title(words: str) -> list[str]:
    """Identifiers of a normalised line that holds names of licences and nothing else."""
    if len(words) > LONGEST_TITLE:
        return []
    names, end = _names_from(words, 0)
    if not names or not TITLE_END.match(words, end):
        return []
    if words.startswith(("license ", "licence ")):
        return ["label", *(f"name:{n}" for n in names)]
    return [f"{'title' if re.search('licen[sc]e', words) else 'name'}:{n}" for n in names]


def spdx_licenses(text: str) -> Iterator[str]:
    """Licences of SPDX lines; exceptions after WITH are left out, and old GNU identifiers get their present form."""
    for line in SPDX.finditer(text):
        for name in re.findall(r"[A-Za-z0-9.+-]*[A-Za-z0-9+]", re.sub(r"\bWITH\s+\S+", " ", line[1])):
            if re.fullmatch(r"[AL]?GPL-[0-9.]+\+?", name, re.I):
                name = name[:-1] + "-or-later" if name[-1] == "+" else name + "-only"
            if name.lower() in SPDX_IDS:
                yield SPDX_IDS[name.lower()]


def _line_sentences(lines: list[str]) -> Iterator[str]:
    """Identifiers of one sentence by its ``lines``, ``other`` for unknown ones.

    A sentence may run over several lines, and may follow lines that end without
    a full stop. So the rest of a sentence from each of its lines on is looked
    up too, and each line by itself. A title may take two lines.
    """
    plain = [normalised(line) for line in lines]
    rest = sum(map(len, plain)) + len(plain)
    k = 0
    while k < len(plain):
        if rest <= LONGEST and (whole := KNOWN.get(normalised(" ".join(filter(None, plain[k:]))))):
            yield whole
            return
        mark = RIGHTS.search(lines[k])
        two = [] if mark or k + 1 == len(plain) or not plain[k] else title(f"{plain[k]} {plain[k + 1]}".strip())
        if mark:
            yield from title(normalised(lines[k][: mark.start()]))
            yield "rights"
        elif two:
            yield from two
            rest -= len(plain[k]) + 1
            k += 1
        elif line := KNOWN.get(plain[k]):
            yield line
        elif plain[k] and not plain[k].isdigit():
            yield from title(plain[k]) or ["other"]
        rest -= len(plain[k]) + 1
        k += 1


def known_sentences(text: str) -> list[str]:
    """Identifiers of the known sentences of ``text``, in order, after those of its SPDX lines."""
    if not _hinted(text):
        return []
    found = [f"spdx:{n}" for n in spdx_licenses(text)]
    gap = bool(found)
    for sentence in SENTENCE_END.split(text):
        named = [*placements(sentence)] if "under" in sentence.lower() else []
        for one in chain(named, _line_sentences(LINE_START.split(sentence))):
            if one == "other":
                gap = True
                continue
            if gap and found:
                found.append("other")
            found.append(one)
            gap = False
    return found


def matched_licenses(sentences: list[str]) -> list[str]:
    """Licences whose rules the sequence satisfies. Longer rules go first, and a sentence counts for one rule only."""
    rest, found = list(sentences), set()
    left = set(rest)
    for licence, rule, close in RULES:
        if not left.issuperset(rule):
            continue
        at = []
        for k, one in enumerate(rest):
            if close and at and one != rule[len(at)] and not (one or "").startswith(("name:", "title:")):
                at = []
            if one == rule[len(at)]:
                at.append(k)
            if len(at) == len(rule):
                found.add(licence)
                for used in at:
                    if rule[0] != "label":  # a label may stand before several names
                        rest[used] = None
                at = []
        left = set(rest)
    return sorted(found)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences of every text: ``doc_id``, ``licenses``, and the identifiers of its known ``sentences`` in order.

    Texts without any, null texts among them, have empty lists; repeated rows each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.list_(pa.string())
        for batch in batches:
            found = [known_sentences(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(matched_licenses, found), names), pa.array(found, names)], ["doc_id", "licenses", "sentences"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, licenses array<string>, sentences array<string>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read(spark, folder, "documents"))
