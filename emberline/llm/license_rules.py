"""Signature rules for license detection.

Patterns are regular expressions matched against normalized text: lowercase words joined by single
spaces, so "v2.0" becomes "v2 0". A rule's keyword must appear in every match of its pattern.
Labels use SPDX identifiers where available.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. `priority` (0-100) also serves as the match confidence."""

    label: str
    priority: int
    keyword: str
    pattern: str


_VERSION_PREFIX = "(?:version |v ?)?"
_LICENSE = "licen[cs]e"
_UNDER = (
    "(?:licen[cs]ed|released|distributed|available|published) under "
    "(?:the terms of )?(?:the |an? )?"
)
_FSF = "as published by the free software foundation (?:either )?"
_LATER = "(?:of the license )?or (?:at your option )?(?:any )?later"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_LGPL = f"(?:gnu )?lesser general public {_LICENSE}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_SPDX = "spdx license identifier"

# Unversioned names of the three most common license families.
FAMILY_PHRASES = [
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
]

_SPDX_TAGS = [
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
]

_CLAUSES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of (?:\S+ ){1,20}?may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "mpl-2.0",
        "mozilla",
        f"code form is subject to the terms of the mozilla public {_LICENSE}",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"file are subject to the mozilla public license {_VERSION_PREFIX}1 1",
    ),
    ("gpl-3.0", "copyleft", f"{_GPL} is a free copyleft license for software"),
    (
        "gpl-2.0",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "agpl-3.0",
        "remotely",
        "all users interacting with it remotely through a computer network",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("ofl-1.1", "font", "with reserved font names?"),
    ("commons-clause", "clause", "commons clause license condition"),
    (
        "classpath-exception",
        "linking",
        "linking this library statically or dynamically with other",
    ),
]

_GRANTS = [
    (
        "gpl-2.0-or-later",
        "general",
        f"{_GPL} (?:{_FSF})?{_VERSION_PREFIX}2(?: 0)? {_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"{_GPL} (?:{_FSF})?{_VERSION_PREFIX}3(?: 0)? {_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"{_LGPL} (?:{_FSF})?{_VERSION_PREFIX}2 1 {_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"{_LGPL} (?:{_FSF})?{_VERSION_PREFIX}3(?: 0)? {_LATER}",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_AGPL} (?:{_FSF})?{_VERSION_PREFIX}3(?: 0)? {_LATER}",
    ),
    ("mit", "mit", f"{_UNDER}mit(?: {_LICENSE})?(?! 0| no attribution)"),
    ("mit", "mit", f"governed by an? mit style {_LICENSE}"),
    ("bsd", "bsd", f"governed by a bsd style {_LICENSE}"),
    (
        "apache-2.0",
        "apache",
        f"{_UNDER}apache (?:{_LICENSE} )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("isc", "isc", f"{_UNDER}isc(?: {_LICENSE})?"),
    ("artistic-1.0-perl", "perl", "under the same terms as (?:the )?perl"),
    ("ruby", "ruby", "under the same terms as ruby"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "us-government",
        "government",
        "a work of the (?:u ?s|united states) (?:federal )?government",
    ),
]

_URLS = [
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl", "gnu", r"gnu org (?:licenses lgpl|copyleft lesser)(?! \d)"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
]

_NAMES = [
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("gpl-1.0", "general", f"{_GPL} (?:{_FSF})?(?:version |v ?)1"),
    ("gpl-2.0", "general", f"{_GPL} (?:{_FSF})?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL} (?:{_FSF})?{_VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library general public {_LICENSE}(?: {_VERSION_PREFIX}2(?: 0)?)?",
    ),
    ("lgpl-2.1", "lesser", f"{_LGPL} (?:{_FSF})?{_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lesser", f"{_LGPL} (?:{_FSF})?{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl", "lesser", _LGPL),
    ("agpl-3.0", "affero", f"{_AGPL}(?: (?:{_FSF})?{_VERSION_PREFIX}3(?: 0)?)?"),
    (
        "gfdl-1.2",
        "documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("mit-0", "mit", "mit no attribution"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "simplified", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"bsd (?:4|four) clause|original bsd {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl-1.1", "netscape", f"netscape public {_LICENSE}"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cddl", "development", f"common development and distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "artistic-1.0",
        "artistic",
        f"artistic {_LICENSE} {_VERSION_PREFIX}1(?: 0)?|perl artistic {_LICENSE}",
    ),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE} {_VERSION_PREFIX}[123]"),
    ("ecl-2.0", "educational", f"educational community {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE} {_VERSION_PREFIX}3"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:notice and |and document )?{_LICENSE}",
    ),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("mulanpsl-2.0", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|small business|shield|strict|perimeter)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("rail", "responsible", f"responsible ai {_LICENSE}"),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"community data {_LICENSE} agreement permissive",
    ),
    ("cdla-sharing", "sharing", f"community data {_LICENSE} agreement sharing"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("etalab-2.0", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("cc-by", "attribution", _CC),
    ("cc-by-sa", "attribution", f"{_CC} {_SA}"),
    ("cc-by-nd", "attribution", f"{_CC} {_ND}"),
    ("cc-by-nc", "attribution", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", f"{_CC} {_NC} {_ND}"),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0)"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{_CC}|attribution) pas d[ ’]utilisation commerciale",
    ),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    ("cc-by-sa", "atribución", "(?:creative commons )?atribución compartir ?igual"),
    ("cc-by-nc", "atribución", "(?:creative commons )?atribución no ?comercial"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "mit", "(?:sous (?:la )?licence|bajo (?:la )?licencia) mit"),
    ("apache", "apache", "apache lizenz|licence apache|licencia apache"),
    ("gpl", "générale", "licence publique générale"),
    ("gpl", "pública", "licencia pública general"),
]

_ABBREVIATIONS = [
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl-3.0", "agpl", f"agpl(?: {_VERSION_PREFIX}3(?: 0)?)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl", "gfdl", "gfdl"),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    ("mit", "mit", "mit (?:licence|licen[cs]ed)"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("cddl", "cddl", f"cddl (?:{_VERSION_PREFIX}1 [01]|{_LICENSE})"),
    ("eupl", "eupl", f"eupl {_VERSION_PREFIX}1 [012]"),
    (
        "cecill",
        "cecill",
        f"cecill (?:[bc]|{_VERSION_PREFIX}2|{_LICENSE})|licence cecill",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("odbl-1.0", "odbl", "odbl"),
    ("rail", "openrail", "openrail"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
]

_RESERVATIONS = [
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("no-copying", "prohibited", r"unauthori[sz]ed copying (?:\S+ ){0,12}?prohibited"),
    (
        "no-copying",
        "reproduction",
        r"reproduction (?:\S+ ){0,12}?is (?:strictly )?prohibited",
    ),
    ("no-copying", "reproduced", r"no part of this \S+ may be reproduced"),
    ("no-copying", "redistributed", r"may not be (?:\S+ ){0,5}?redistributed"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "research-only",
        "only",
        "for (?:academic|research|educational) (?:use|purposes) only",
    ),
    (
        "no-training",
        "train",
        r"not be used to train (?:\S+ ){0,3}?(?:ai|models?|artificial)",
    ),
    (
        "no-training",
        "mining",
        r"text and data mining (?:\S+ ){0,8}?(?:prohibited|reserved)",
    ),
]

RULES = tuple(
    Rule(label, priority, keyword, pattern)
    for priority, rules in (
        (60, FAMILY_PHRASES),
        (100, _SPDX_TAGS),
        (95, _CLAUSES),
        (90, _GRANTS),
        (85, _URLS),
        (75, _NAMES),
        (65, _ABBREVIATIONS),
        (50, _RESERVATIONS),
    )
    for label, keyword, pattern in rules
)
