"""Signatures of licenses, written for texts cut into lower-case words with one space between them.

Every row names a label, the words that a text must hold before the pattern is
tried at all, and the pattern.  ``NAMES`` also lists the versions of a license
(``2 1`` stands for 2.1); ``rules`` makes an identifier, a grant and a plain
mention from every name and version.
"""

from __future__ import annotations

import re
from typing import NamedTuple

CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

NAMES = [
    # label, words that must occur, name, versions
    ("gpl", "gnu general public", r"gnu (?:general public licen[sc]e|gpl)", ("1", "2", "3")),
    ("gpl", "gpl", r"(?:gnu )?gpl", ("1", "2", "3")),
    ("gpl-2.0", "gplv2", r"gplv2", ()),
    ("gpl-3.0", "gplv3", r"gplv3", ()),
    ("lgpl-3.0", "lgplv3", r"lgplv3", ()),
    ("agpl-3.0", "agplv3", r"agplv3", ()),
    ("lgpl", "lesser general public", r"(?:gnu )?lesser general public licen[sc]e", ("2 1", "3")),
    ("lgpl", "library general public", r"(?:gnu )?library general public licen[sc]e", ("2",)),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ("2", "2 1", "3")),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", ("1", "3")),
    ("agpl", "agpl", r"(?:gnu )?agpl", ("1", "3")),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e", ("1 1", "1 2", "1 3")),
    ("gfdl", "gfdl", r"gfdl", ("1 1", "1 2", "1 3")),
    ("apache", "apache", r"apache(?: software)? licen[sc]e", ("1 0", "1 1", "2 0")),
    ("apache", "apache", r"apache(?= v?2 0 )", ("2 0",)),
    ("mpl", "mozilla public", r"mozilla public licen[sc]e", ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", r"mpl", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse public", r"eclipse public licen[sc]e", ("1 0", "2 0")),
    ("epl", "epl", r"epl", ("1 0", "2 0")),
    ("edl", "eclipse distribution", r"eclipse distribution licen[sc]e", ("1 0",)),
    ("cddl", "common development distribution", r"common development and distribution licen[sc]e", ("1 0", "1 1")),
    ("cddl", "cddl", r"cddl", ("1 0", "1 1")),
    ("cpl", "common public license", r"common public license", ("1 0",)),
    ("ipl", "ibm public", r"ibm public licen[sc]e", ("1 0",)),
    ("eupl", "european union public", r"european union public licen[sc]e", ("1 0", "1 1", "1 2")),
    ("eupl", "eupl", r"eupl", ("1 0", "1 1", "1 2")),
    ("cc-by", "cc by", r"cc by", CC_VERSIONS),
    ("cc-by-sa", "cc by sa", r"cc by sa", CC_VERSIONS),
    ("cc-by-nd", "cc by nd", r"cc by nd", CC_VERSIONS),
    ("cc-by-nc", "cc by nc", r"cc by nc", CC_VERSIONS),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa", CC_VERSIONS),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd", CC_VERSIONS),
    ("cc-by", "creative commons attribution", r"creative commons attribution", CC_VERSIONS),
    ("cc-by-sa", "commons attribution sharealike", r"creative commons attribution sharealike", CC_VERSIONS),
    ("cc-by-sa", "commons attribution share alike", r"creative commons attribution share alike", CC_VERSIONS),
    ("cc-by-nd", "commons attribution noderivatives", r"creative commons attribution noderivatives", CC_VERSIONS),
    ("cc-by-nc", "commons attribution noncommercial", r"creative commons attribution noncommercial", CC_VERSIONS),
    ("cc-by-nc", "commons attribution non commercial", r"creative commons attribution non commercial", CC_VERSIONS),
    ("cc-by-nc-sa", "attribution noncommercial sharealike", r"creative commons attribution noncommercial sharealike", CC_VERSIONS),
    ("cc-by-nc-nd", "attribution noncommercial noderivatives", r"creative commons attribution noncommercial noderivatives", CC_VERSIONS),
    ("cc0", "cc0", r"cc0", ("1 0",)),
    ("cc0", "cc zero", r"cc zero", ("1 0",)),
    ("cc0", "creative commons zero", r"creative commons zero", ("1 0",)),
    ("cc-pdm", "public domain mark", r"public domain mark", ("1 0",)),
    ("mit", "mit", r"mit licen[sc]ed?", ()),
    ("mit", "expat", r"expat licen[sc]e", ()),
    ("mit-0", "mit no attribution", r"mit no attribution(?: licen[sc]e)?", ()),
    ("x11", "x11", r"x11 licen[sc]e", ()),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e", ()),
    ("bsd-0-clause", "bsd", r"(?:bsd zero clause|zero clause bsd|0bsd)(?: licen[sc]e)?", ()),
    ("bsd-2-clause", "bsd", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: licen[sc]e)?", ()),
    ("bsd-3-clause", "bsd", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)(?: licen[sc]e)?", ()),
    ("bsd-4-clause", "bsd", r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: licen[sc]e)?", ()),
    ("isc", "isc", r"isc licen[sc]e", ()),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", ()),
    ("libpng", "libpng", r"libpng licen[sc]e", ("2",)),
    ("boost", "boost", r"boost software licen[sc]e", ("1 0",)),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ()),
    ("wtfpl", "wtfpl", r"wtfpl", ("1", "2")),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[sc]e", ()),
    ("afl", "academic free", r"academic free licen[sc]e", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("osl", "open software license", r"open software license", ("1 0", "2 0", "2 1", "3 0")),
    ("artistic", "artistic", r"artistic licen[sc]e", ("1 0", "2 0")),
    ("lppl", "latex project public", r"latex project public licen[sc]e", ("1 0", "1 1", "1 2", "1 3")),
    ("lppl", "lppl", r"lppl", ("1 0", "1 1", "1 2", "1 3")),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e", ("1 0", "1 1")),
    ("php", "php", r"php licen[sc]e", ("3 0", "3 01")),
    ("python", "python software foundation", r"python software foundation licen[sc]e", ("2",)),
    ("python", "psf", r"psf licen[sc]e", ("2",)),
    ("ruby", "ruby", r"ruby licen[sc]e", ()),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", ()),
    ("openssl", "openssl", r"openssl licen[sc]e", ()),
    ("openldap", "openldap", r"openldap public licen[sc]e", ("2 0", "2 8")),
    ("sleepycat", "sleepycat", r"sleepycat licen[sc]e", ()),
    ("vim", "vim", r"vim licen[sc]e", ()),
    ("curl", "curl", r"curl licen[sc]e", ()),
    ("icu", "icu", r"icu licen[sc]e", ()),
    ("json", "json", r"json licen[sc]e", ()),
    ("w3c", "w3c", r"w3c(?: software)?(?: notice and)? licen[sc]e", ()),
    ("zend", "zend", r"zend(?: engine)? licen[sc]e", ("2 0",)),
    ("zope", "zope", r"zope public licen[sc]e", ("1 1", "2 0", "2 1")),
    ("qpl", "q public", r"q public licen[sc]e", ("1 0",)),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e", ()),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e", ()),
    ("apsl", "apple public source", r"apple public source licen[sc]e", ("1 0", "1 1", "1 2", "2 0")),
    ("upl", "universal permissive", r"universal permissive licen[sc]e", ("1 0",)),
    ("ecl", "educational community", r"educational community licen[sc]e", ("1 0", "2 0")),
    ("mulan-psl", "mulan permissive", r"mulan permissive software licen[sc]e", ("1", "2")),
    ("cecill", "cecill", r"cecill", ("1 0", "1 1", "2 0", "2 1")),
    ("freetype", "freetype", r"freetype(?: project)? licen[sc]e", ()),
    ("blue-oak", "blue oak model", r"blue oak model licen[sc]e", ("1 0 0",)),
    ("odbl", "open database license", r"open database license", ("1 0",)),
    ("odbl", "odbl", r"odbl", ("1 0",)),
    ("odc-by", "open data commons attribution", r"open data commons attribution licen[sc]e", ("1 0",)),
    ("pddl", "public domain dedication", r"public domain dedication and licen[sc]e", ("1 0",)),
    ("cdla-permissive", "community data permissive", r"community data licen[sc]e agreement permissive", ("1 0", "2 0")),
    ("cdla-sharing", "community data sharing", r"community data licen[sc]e agreement sharing", ("1 0",)),
    ("ogl-uk", "open government", r"open government licen[sc]e", ("1 0", "2 0", "3 0")),
    ("etalab", "licence ouverte", r"licence ouverte", ("1 0", "2 0")),
    ("sspl", "server side public", r"server side public licen[sc]e", ("1",)),
    ("busl", "business source", r"business source licen[sc]e", ("1 0", "1 1")),
    ("elastic", "elastic", r"elastic licen[sc]e", ("1 0", "2 0")),
    ("polyform-noncommercial", "polyform noncommercial", r"polyform noncommercial licen[sc]e", ("1 0 0",)),
    ("polyform-small-business", "polyform small business", r"polyform small business licen[sc]e", ("1 0 0",)),
    ("commons-clause", "commons clause", r"commons clause(?: licen[sc]e)?(?: condition)?", ("1 0",)),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?: m)?", ()),
]

TEXTS = [
    # label, words that must occur, sentence of the license itself
    ("mit", "hereby granted charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby granted fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "contributors endorse promote", r"neither the name of (?:\S+ ){1,12}nor the names of (?:\S+ ){1,4}contributors may be used to endorse or promote"),
    ("bsd-4-clause", "advertising acknowledgement", r"all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("gpl", "redistribute gnu general", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute gnu lesser", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "redistribute affero", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gfdl", "invariant cover texts", r"with no invariant sections no front cover texts and no back cover texts"),
    ("apache-2.0", "compliance apache", r"you may not use this file except in compliance with the license you may obtain a copy of the license at (?:https? )?www apache org licenses license 2 0"),
    ("mpl-2.0", "source subject mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl", "accompanying eclipse", r"the accompanying materials are made available under the terms of the eclipse public license"),
    ("zlib", "altered plainly marked", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered released", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "just want", r"you just do what the fuck you want to"),
    ("boost-1.0", "organization accompanying documentation", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("json", "good evil", r"the software shall be used for good not evil"),
    ("public-domain", "placed public domain", r"(?:is|was|are|been|hereby) placed in the public domain"),
    ("public-domain", "dedicated public domain", r"dedicated to the public domain"),
    ("all-rights-reserved", "rights reserved", r"all rights reserved"),
]

#: Kinds of detections, the surest first, with the score that one of them gives.
KINDS = {"text": 1.0, "identifier": 0.95, "grant": 0.9, "name": 0.6}

IDENTIFIER = r"spdx license identifier "
GRANT = (r"(?:licen[sc]ed|released|distributed|redistributed|available|published|provided|covered|shared) (?:under|by) "
         r"(?:an? |the )?(?:terms (?:and conditions )?of )?(?:an? |the )?")


class Rule(NamedTuple):
    label: str
    kind: int
    words: frozenset[bytes]
    pattern: re.Pattern[bytes]


def whole_words(pattern: str) -> re.Pattern[bytes]:
    """A pattern that begins and ends at the borders of words."""
    return re.compile(f"(?<= )(?:{pattern})(?= )".encode())


def rules(names=NAMES, texts=TEXTS) -> list[Rule]:
    """All rules in the order of their priority.

    A version may follow a name after a few linking words; the version then
    belongs to the label, as in ``gpl-3.0``.
    """
    found = []

    def add(label: str, kind: str, words: str, pattern: str) -> None:
        found.append(Rule(label, list(KINDS).index(kind), frozenset(words.encode().split()), whole_words(pattern)))

    for label, words, pattern in texts:
        add(label, "text", words, pattern)
    for label, words, name, versions in names:
        for version in ("", *versions):
            full, named, extra = name, label, ""
            if version:
                first, *rest = version.split()
                tail = "".join(f" {r}" if r != "0" or len(rest) > 1 else "(?: 0)?" for r in rest) or "(?: 0)?"
                full = rf"(?:{name})(?: licen[sc]e)?(?: version | v | v| )(?:{first}){tail}(?: international| unported| generic)?"
                named = f"{label}-{'.'.join([first, *(rest or ['0'])])}"
            add(named, "identifier", f"{words} spdx", IDENTIFIER + full)
            add(named, "grant", words, GRANT + full)
            add(named, "name", words, full)
    return sorted(found, key=lambda r: r.kind)
