"""Licence detection rules, in order of precedence.

Patterns are matched against a text's words, lowercased and joined by single spaces, so
"Apache-2.0" becomes ``apache 2 0``. Matches start and end at word boundaries. A rule's keyword must
appear in every match and acts as a prefilter: the rule only runs on texts that contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum


class Evidence(IntEnum):
    """The strength of a match. When matches overlap, stronger evidence takes precedence."""

    HINT = 1
    NAME = 2
    WORDING = 3
    TAG = 4


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule. Matches of a ``pinned`` rule neither suppress others nor are suppressed."""

    label: str
    keyword: str
    pattern: str
    evidence: Evidence = Evidence.NAME
    pinned: bool = False


# Entries below are (label, keyword, pattern) tuples.

_PINNED_PATTERNS = [
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
]

# Excerpts from the licence texts.
_LICENSE_TEXT_PATTERNS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software",
    ),
    (
        "mit",
        "portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "isc",
        "fee",
        "with or without fee is hereby granted provided that the above copyright notice",
    ),
    ("0bsd", "fee", "with or without fee is hereby granted the software is provided"),
    (
        "hpnd",
        "documentation",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "cddl", "include this cddl header (?:notice )?in each file"),
    ("gpl-3", "copyleft", "the gnu general public license is a free copyleft license"),
    (
        "agpl-3",
        "remote",
        "remote network interaction use with the gnu general public license",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "psf",
        "python",
        "this license agreement is between the python software foundation",
    ),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "tcl",
        "verbatim",
        "and that this notice is included verbatim in any distributions",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|document|work|website) may be reproduced",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|distribution)(?: \S+){0,8} is (?:strictly "
        r")?prohibited",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
]

# Licence names and URLs. Versioned ones are in _VERSIONED_PATTERNS.
_LICENSE_NAME_PATTERNS = [
    ("mit-0", "mit", "mit (?:0|no attribution)(?: licen[cs]e)?"),
    ("mit", "mit", "mit (?:style )?licen[cs]ed?"),
    ("mit", "mit", "licen[cs]e(?:d under(?: the)?|s)? mit"),
    ("mit", "expat", "expat licen[cs]e"),
    ("x11", "x11", "x11 licen[cs]e"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)(?: licen[cs]e)?"),
    (
        "bsd-2-clause",
        "bsd",
        "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: licen[cs]e)?",
    ),
    ("bsd-2-clause", "freebsd", "freebsd licen[cs]e"),
    ("bsd-3-clause-clear", "bsd", "(?:bsd 3 clause clear|clear bsd)(?: licen[cs]e)?"),
    (
        "bsd-3-clause",
        "bsd",
        "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?",
    ),
    ("bsd-3-clause", "bsd", "(?:new|revised|modified) bsd licen[cs]e"),
    (
        "bsd-4-clause",
        "bsd",
        "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: licen[cs]e)?",
    ),
    ("bsd", "bsd", "bsd (?:style )?licen[cs]ed?"),
    ("isc", "isc", "isc licen[cs]ed?"),
    ("zlib", "zlib", "zlib (?:libpng )?licen[cs]e"),
    ("libpng", "libpng", "libpng licen[cs]e"),
    ("curl", "curl", "curl licen[cs]e"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa (?:open source )?licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("openldap", "openldap", "openldap public licen[cs]e"),
    ("psf", "python", "python software foundation licen[cs]e"),
    ("psf", "psf", "psf licen[cs]e"),
    ("php", "php", "php licen[cs]e"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("vim", "vim", "vim licen[cs]e"),
    ("icu", "icu", "icu licen[cs]e"),
    ("json", "json", "the json licen[cs]e"),
    ("ftl", "freetype", "freetype (?:project )?licen[cs]e"),
    ("imagemagick", "imagemagick", "imagemagick licen[cs]e"),
    ("sleepycat", "sleepycat", "sleepycat licen[cs]e"),
    ("unicode", "unicode", "unicode (?:inc )?licen[cs]e(?: agreement)?"),
    (
        "w3c",
        "w3c",
        "w3c (?:software |document )(?:and document )?(?:notice and )?licen[cs]e",
    ),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("blue-oak", "oak", "blue oak model licen[cs]e"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware"),
    ("beerware", "ware", "beer ware licen[cs]e"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "government",
        "work of the (?:us|u s|united states) (?:federal )?government",
    ),
    ("pddl", "dedication", "public domain dedication and licen[cs]e"),
    ("odc-by", "commons", "open data commons attribution licen[cs]e"),
    ("odc-by", "odc", "odc by"),
    ("odbl", "odbl", "odbl"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:cdla|community data license agreement) sharing"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", "free art licen[cs]e|licence art libre"),
    ("open-game", "game", "open game licen[cs]e"),
    ("open-publication", "publication", "open publication licen[cs]e"),
    ("openrail", "openrail", "openrail"),
    ("openrail", "rail", "(?:creativeml|bigscience|bigcode) (?:open )?rail"),
    ("llama", "llama", "llama (?:[0-9]+ ){0,2}community licen[cs]e"),
    ("commons-clause", "clause", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("prosperity", "prosperity", "prosperity public licen[cs]e"),
    ("parity", "parity", "parity public licen[cs]e"),
    ("hippocratic", "hippocratic", "hippocratic licen[cs]e"),
    ("fsl", "functional", "functional source licen[cs]e"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("eula", "agreement", "end user licen[cs]e agreement"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrze[żz]one"),
    ("all-rights-reserved", "защищены", "все права защищены"),
]

# Licence names that take an optional version, with their published versions.
_VERSIONED_PATTERNS = [
    ("apache", "apache", "apache (?:software )?licen[cs]e", "1.0 1.1 2.0"),
    ("apache", "apache", "apache org licenses license", "1.0 1.1 2.0"),
    ("agpl", "affero", "(?:gnu )?affero (?:general public licen[cs]e|gpl)", "1.0 3.0"),
    ("agpl", "agpl", "agpl", "1.0 3.0"),
    (
        "lgpl",
        "lesser",
        "(?:gnu )?lesser (?:general public licen[cs]e|gpl)",
        "2.0 2.1 3.0",
    ),
    ("lgpl", "library", "gnu library general public licen[cs]e", "2.0"),
    ("lgpl", "lgpl", "lgpl", "2.0 2.1 3.0"),
    ("gpl", "gnu", "gnu (?:general )?public licen[cs]e", "1.0 2.0 3.0"),
    ("gpl", "gpl", "gpl", "1.0 2.0 3.0"),
    ("gpl", "publique", "licence publique g[ée]n[ée]rale gnu", "2.0 3.0"),
    ("gpl", "licencia", "licencia p[úu]blica general (?:de )?gnu", "2.0 3.0"),
    ("gfdl", "gnu", "gnu (?:free documentation licen[cs]e|fdl)", "1.1 1.2 1.3"),
    ("gfdl", "gfdl", "gfdl", "1.1 1.2 1.3"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mpl", "mozilla org mpl", "1.1 2.0"),
    ("npl", "netscape", "netscape public licen[cs]e", "1.0 1.1"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e", "1.0"),
    ("cpl", "common", "common public licen[cs]e", "1.0"),
    ("cpal", "attribution", "common public attribution licen[cs]e", "1.0"),
    (
        "cddl",
        "development",
        "common development and distribution licen[cs]e",
        "1.0 1.1",
    ),
    ("cddl", "cddl", "cddl", "1.0 1.1"),
    ("eupl", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("eupl", "eupl", "eupl", "1.0 1.1 1.2"),
    ("cecill", "cecill", "cecill", "1.1 2.0 2.1"),
    (
        "artistic",
        "artistic",
        "(?:perl|under the|terms of the) artistic licen[cs]e",
        "1.0 2.0",
    ),
    ("afl", "academic", "academic free licen[cs]e", "2.0 2.1 3.0"),
    ("osl", "software", "open software licen[cs]e", "2.0 2.1 3.0"),
    ("ecl", "educational", "educational community licen[cs]e", "1.0 2.0"),
    ("apsl", "apple", "apple public source licen[cs]e", "1.2 2.0"),
    ("bsl", "boost", "boost software licen[cs]e", "1.0"),
    ("busl", "business", "business source licen[cs]e", "1.1"),
    ("sspl", "server", "server side public licen[cs]e", "1.0"),
    ("elastic", "elastic", "elastic licen[cs]e", "2.0"),
    ("upl", "permissive", "universal permissive licen[cs]e", "1.0"),
    ("zpl", "zope", "zope public licen[cs]e", "2.0 2.1"),
    ("lppl", "latex", "latex project public licen[cs]e", "1.2 1.3"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("odbl", "database", "open database licen[cs]e", "1.0"),
    ("ogl", "government", "open government licen[cs]e", "1.0 2.0 3.0"),
    ("mulan-psl", "mulan", "mulan (?:psl|permissive software licen[cs]e)", "1.0 2.0"),
    ("rpl", "reciprocal", "reciprocal public licen[cs]e", "1.1 1.5"),
]

# Abbreviations that identify a licence only when followed by a version.
_VERSIONS_BY_ABBREVIATION = {
    "apache": "1.1 2.0",
    "mpl": "1.1 2.0",
    "epl": "1.0 2.0",
    "afl": "2.1 3.0",
    "osl": "2.1 3.0",
    "artistic": "1.0 2.0",
    "bsl": "1.0",
    "busl": "1.1",
    "sspl": "1.0",
    "ofl": "1.1",
    "upl": "1.0",
    "zpl": "2.1",
}

# Creative Commons condition abbreviations, mapped to patterns for their full names.
_CC_CONDITIONS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
_CC_COMBINATIONS = ["nc sa", "nc nd", "nc", "sa", "nd", ""]

# SPDX licence identifiers that need no version.
_PLAIN_SPDX_TAGS = (
    "mit-0 mit isc zlib x11 0bsd bsd-2-clause bsd-3-clause bsd-4-clause unlicense cc0"
)

_HINT_PATTERNS = [
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "in the public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio p[úu]blico"),
    (
        "non-commercial",
        "only",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:prohibited|not permitted)",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "no-mining",
        "mining",
        "text and data mining (?:rights )?(?:is |are )?(?:expressly )?(?:prohibited|reserved)",
    ),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
]

_VERSION_PREFIX_PATTERN = (
    "(?:as published by the free software foundation (?:either )?)?(?:version |v ?)?"
)


def _format_label(family: str, version: str) -> str:
    return f"{family}-{version.removesuffix('.0')}"


def _build_versioned_rules() -> Iterator[LicenseRule]:
    for family, keyword, name, versions in _VERSIONED_PATTERNS:
        for version in versions.split():
            major, minor = version.split(".")
            version_pattern = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
            yield LicenseRule(
                _format_label(family, version),
                keyword,
                f"{name} {_VERSION_PREFIX_PATTERN}{version_pattern}",
            )
        yield LicenseRule(family, keyword, name)
    for family, versions in _VERSIONS_BY_ABBREVIATION.items():
        for version in versions.split():
            yield LicenseRule(
                _format_label(family, version),
                family,
                f"{family} v?{version.replace('.', ' ')}",
            )
    for name in ("gplv2", "gplv3", "lgplv2.1", "lgplv2", "lgplv3", "agplv3"):
        yield LicenseRule(
            name.replace("v", "-"), name.split(".")[0], name.replace(".", " ")
        )


def _build_creative_commons_rules() -> Iterator[LicenseRule]:
    for conditions in map(str.split, _CC_COMBINATIONS):
        label = "-".join(["cc-by", *conditions])
        short_form = " ".join(["by", *conditions])
        long_form = " ".join(["attribution", *map(_CC_CONDITIONS.get, conditions)])
        yield LicenseRule(label, "cc", f"cc {short_form}")
        yield LicenseRule(
            label, "commons", f"creative commons (?:{long_form}|{short_form})"
        )
        yield LicenseRule(
            label, "creativecommons", f"creativecommons org licenses {short_form}"
        )


def _build_spdx_rules() -> Iterator[LicenseRule]:
    tags_by_label = {tag: tag for tag in _PLAIN_SPDX_TAGS.split()}
    for family, _, _, versions in _VERSIONED_PATTERNS:
        tags_by_label |= {
            _format_label(family, v): f"{family}-{v}" for v in versions.split()
        }
    for label, tag in tags_by_label.items():
        words = tag.replace("-", " ").replace(".", " ")
        yield LicenseRule(
            label, "spdx", f"spdx license identifier {words}", Evidence.TAG
        )


RULES = [
    *(LicenseRule(*entry, pinned=True) for entry in _PINNED_PATTERNS),
    *_build_spdx_rules(),
    *(LicenseRule(*entry, Evidence.WORDING) for entry in _LICENSE_TEXT_PATTERNS),
    *(LicenseRule(*entry) for entry in _LICENSE_NAME_PATTERNS),
    *_build_versioned_rules(),
    *_build_creative_commons_rules(),
    *(LicenseRule(*entry, Evidence.HINT) for entry in _HINT_PATTERNS),
]
