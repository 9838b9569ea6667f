"""Signatures of licence and copyright statements.

Each rule has a keyword, one word or less, that a text must contain before its pattern is tried. A
space in a pattern stands for any white space. Patterns apply to lower-case text.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """``priority`` decides between rules that cover the same words; ``certainty`` is how sure a match is, up to 1."""

    keyword: str
    pattern: str
    label: str
    priority: int
    certainty: float


#: Label and pattern of licences known by name; each is tried after words of licensing and before "license".
NAMED = {
    "0bsd": r"(?:0bsd|bsd zero[- ]clause)", "afl-3.0": r"academic free license(?:,? v(?:ersion)? ?3\.0)?", "apache-1.1": r"apache (?:software )?license,? v(?:ersion)? ?1\.1", "apache-2.0": r"(?:apache (?:software )?license,? \(?v(?:ersion)? ?2(?:\.0)?\)?|apache[- ]2(?:\.0)?)", "apache": r"apache (?:software )?license",
    "apsl-2.0": r"apple public source license", "artistic-1.0": r"artistic license 1\.0", "artistic-2.0": r"artistic license(?: 2\.0)?", "beerware": r"beer-?ware license", "blueoak-1.0.0": r"blue oak model license",
    "bsd-2-clause": r"(?:(?:simplified|freebsd) bsd license|bsd[- ]2[- ]clause|2-clause bsd)", "bsd-3-clause": r"(?:(?:new|modified|revised) bsd license|bsd[- ]3[- ]clause|3-clause bsd)", "bsd-4-clause": r"(?:original bsd license|bsd[- ]4[- ]clause|4-clause bsd)", "bsd": r"bsd(?:-style)? licen[sc]e",
    "bsl-1.0": r"boost software license", "busl-1.1": r"business source license", "cddl-1.0": r"common development and distribution license", "cecill-2.1": r"cecill(?:[- ][bc])?", "cpal-1.0": r"common public attribution license", "cpl-1.0": r"common public license",
    "ecl-2.0": r"educational community license", "elastic-2.0": r"elastic license", "epl-1.0": r"eclipse public license(?:,? v(?:ersion)?)? ?1\.0", "epl-2.0": r"eclipse public license(?:(?:,? v(?:ersion)?)? ?2\.0)?", "eupl-1.2": r"european union public licen[sc]e",
    "fsl": r"functional source license", "gfdl": r"gnu free documentation license", "hpnd": r"historical permission notice and disclaimer", "ipl-1.0": r"ibm public license", "isc": r"isc license",
    "jrl": r"java research license", "lppl-1.3c": r"latex project public license", "mit": r"(?:mit|expat|x11) licen[sc]e", "mit-0": r"mit no attribution", "mpl-1.1": r"mozilla public license,? v(?:ersion|\.)? ?1\.1", "mpl-2.0": r"mozilla public license(?:,? v(?:ersion|\.)? ?2\.0)?",
    "ms-pl": r"microsoft public license", "ms-rl": r"microsoft reciprocal license", "mulanpsl-2.0": r"mulan permissive software license", "ncsa": r"university of illinois/ncsa open source license", "npl-1.1": r"netscape public license",
    "odbl-1.0": r"open (?:data commons open )?database license", "odc-by-1.0": r"open data commons attribution license", "ofl-1.1": r"(?:sil )?open font license", "ogl-uk-3.0": r"open government licen[sc]e", "openssl": r"openssl license", "osl-3.0": r"open software license",
    "pddl-1.0": r"public domain dedication and license", "php-3.01": r"php license", "postgresql": r"postgresql licen[sc]e", "psf-2.0": r"python software foundation license", "qpl-1.0": r"q public license", "ruby": r"ruby(?:'s)? license", "sspl-1.0": r"server side public license",
    "sleepycat": r"sleepycat license", "unicode-dfs-2016": r"unicode license agreement", "unlicense": r"(?:the )?unlicense", "upl-1.0": r"universal permissive license", "vim": r"vim license", "w3c": r"w3c software (?:notice and )?license", "wtfpl": r"do what the f\w+ you want to public license", "zlib": r"zlib(?:/libpng)? license", "zpl-2.1": r"zope public license",
}

#: Keyword, pattern, label and certainty of sentences that state a right or a licence without naming it.
SENTENCES = [
    ("permission", r"permission is hereby granted,? free of charge,? to any person obtaining a copy", "mit", 1.0),
    ("permission", r"permission to use,? copy,? modify,? and(?:/or)? distribute this software for any purpose", "isc", 0.95),
    ("redistribution", r"redistribution and use in source and binary forms,? with or without modification", "bsd", 0.95),
    ("endorse", r"neither the name of .{1,80}? nor the names of its contributors may be used to endorse", "bsd-3-clause", 1.0),
    ("altered", r"altered source versions must be plainly marked as such", "zlib", 1.0),
    ("unencumbered", r"this is free and unencumbered software released into the public domain", "unlicense", 1.0),
    ("domain", r"(?:released|dedicated|placed) (?:in)?to the public domain", "public-domain", 0.8),
    ("domain", r"(?:is|are) in the public domain", "public-domain", 0.7),
    ("warrant", r"provided [\"'“]?as is[\"'”]?,? without warrant(?:y|ies)", "warranty-disclaimer", 0.5),
    ("warrant", r"without any warranty; without even the implied warranty", "gpl", 0.9),
    ("redistribute", r"you can redistribute it and/or modify it under the terms of", "gpl", 0.8),
    ("copyright", r"copyright (?:\(c\)|©)? ?(?:19|20)[0-9]{2}", "copyright", 0.7),
    ("copyright", r"copyright (?:\(c\)|©)", "copyright", 0.7),
    ("©", r"© ?(?:19|20)[0-9]{2}", "copyright", 0.7),
    ("reserved", r"all rights (?:are )?reserved", "reserved", 0.8),
    ("reserved", r"some rights reserved", "some-rights-reserved", 0.8),
    ("reserved", r"no rights reserved", "cc0-1.0", 0.8),
    ("reproduc", r"(?:may not be|no part of .{1,60}? may be) reproduced", "reserved", 0.8),
    ("permission", r"(?:used|reprinted|reproduced) (?:with|by) permission", "by-permission", 0.6),
    ("proprietary", r"proprietary and confidential", "proprietary", 0.8),
    ("mpl", r"\bmpl[- ]2\.0\b", "mpl-2.0", 0.9),
    ("wtfpl", r"\bwtfpl\b", "wtfpl", 0.9),
    ("secret", r"trade secrets? of", "proprietary", 0.6),
    ("licen", r"terms of (?:the|this) (?:end[- ]user )?licen[sc]e agreement", "eula", 0.6),
]

#: Creative Commons terms and versions, and GNU licences with theirs.
CC_TERMS = {"by": "attribution", "by-sa": "attribution[- ]share ?alike", "by-nc": "attribution[- ]non-?commercial", "by-nd": "attribution[- ]no ?deriv(?:ative)?s", "by-nc-sa": "attribution[- ]non-?commercial[- ]share ?alike", "by-nc-nd": "attribution[- ]non-?commercial[- ]no ?deriv(?:ative)?s"}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
GNU = {"gpl": (r"(?:gnu )?general public licen[sc]e", ("1.0", "2.0", "3.0")), "lgpl": (r"(?:gnu )?(?:lesser|library) general public licen[sc]e", ("2.0", "2.1", "3.0")), "agpl": (r"(?:gnu )?affero general public licen[sc]e", ("1.0", "3.0"))}


#: A named licence's keyword is the first of these in its pattern; every way to match the pattern needs it.
KEYWORDS = ("apache", "bsd", "cecill", "permission", "attribution", "licen")


def rules() -> list[Rule]:
    """Every rule; where two match the same words, the more exact one has the higher priority."""
    found = [Rule(keyword, pattern, label, 50, sure) for keyword, pattern, label, sure in SENTENCES]
    for label, name in NAMED.items():
        found.append(Rule(next(x for x in KEYWORDS if x in name), rf"\b{name}\b", label, 60, 0.9))
        short = label.replace(".", "[.]").replace("-", "[- ]")
        found.append(Rule("licen", rf"licensed under (?:the )?(?:terms of the )?(?:{name}|{short})\b", label, 70, 1.0))
        found.append(Rule("spdx", rf"spdx-license-identifier: ?{label.replace('.', '[.]')}\b", label, 90, 1.0))
    for terms, words in CC_TERMS.items():
        short = terms.replace("-", "[- ]")
        found.append(Rule("cc", rf"\bcc[- ]{short}\b", f"cc-{terms}", 60 + len(terms), 0.9))
        found.append(Rule("commons", rf"creative commons {words}", f"cc-{terms}", 60 + len(terms), 0.9))
        for version in CC_VERSIONS:
            number = version.replace(".", "[.]")
            found.append(Rule("cc", rf"\bcc[- ]{short}[- ]v?{number}", f"cc-{terms}-{version}", 80 + len(terms), 1.0))
            found.append(Rule("commons", rf"creative commons {words} {number}", f"cc-{terms}-{version}", 80 + len(terms), 1.0))
            found.append(Rule("creativecommons.org", rf"creativecommons[.]org/licenses/{terms}/{number}", f"cc-{terms}-{version}", 90, 1.0))
    found += [Rule("cc0", r"\bcc0(?:[- ]1\.0)?\b", "cc0-1.0", 80, 1.0), Rule("commons", r"creative commons (?:zero|licen[sc]e)", "cc", 50, 0.7)]
    for label, (words, versions) in GNU.items():
        found += [Rule("licen", rf"\b{words}", label, 60, 0.9), Rule(label, rf"\b{label}\b", label, 55, 0.7)]
        for version in versions:
            number = version.removesuffix(".0").replace(".", "[.]")
            found.append(Rule("licen", rf"\b{words},? \(?v(?:ersion)? ?{number}(?:[.]0)?", f"{label}-{version}", 80, 1.0))
            found.append(Rule(label, rf"\b{label}[- ]?v?{number}(?:[.]0)?\b", f"{label}-{version}", 80, 1.0))
    return [x._replace(pattern=x.pattern.replace("[- ]", r"[-\s]").replace(" ", r"\s+").replace(r"\s+?", r"\s*")) for x in found]
