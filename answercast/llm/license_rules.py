"""Regex rules for license detection.

Patterns are Java regexes over lowercase words joined by single spaces, so "GPL-2.0" becomes `gpl 2 0`.
They match whole words, and every match must contain one of its rule's keywords. The `LICENSE` placeholder
expands to both spellings of that word, and `VERSION` to an optional "version" or "v".
"""

from collections.abc import Iterator
from dataclasses import dataclass

# Rule priorities: the confidence of each kind of match, as a percentage.
HINT = 30
NAME = 60
WORDING = 80
VERSIONED = 90
VARIANT = 95
DENIAL = 99


@dataclass(frozen=True)
class Rule:
    """A license detection rule. Detections from a `pinned` rule are never suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int = NAME
    pinned: bool = False


# Entries in the pattern tables below are (label, keywords, pattern).

# Rights statements that do not name a specific license.
_HINT_PATTERNS = [
    ("copyright-notice", "copyright", r"copyright (?:c |© )?(?:19|20)\d\d"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eé]serv[eé]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "prawa", "wszelkie prawa zastrze[zż]one"),
    (
        "all-rights-reserved",
        "rättigheter",
        "alla rättigheter (?:förbehållna|reserverade)",
    ),
    (
        "all-rights-reserved",
        "rettigheder rettigheter",
        "alle rettighe[dt]er (?:forbeholdes|forbeholdt|reservert)",
    ),
    ("all-rights-reserved", "oikeudet", "kaikki oikeudet pidätetään"),
    ("all-rights-reserved", "vyhrazena", "všechna práva vyhrazena"),
    ("all-rights-reserved", "fenntartva", "minden jog fenntartva"),
    ("all-rights-reserved", "drepturile", "toate drepturile (?:sunt )?rezervate"),
    ("all-rights-reserved", "saklıdır", "tüm hakları saklıdır"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|distribution)(?: \S+){0,9} prohibited",
    ),
    ("proprietary", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement", "end user LICENSE agreement"),
    (
        "proprietary",
        "proprietary",
        "LICENSE (?:identifier )?(?:licenseref )?proprietary",
    ),
    ("proprietary", "sold", "(?:software|product) is LICENSEd not sold"),
    ("proprietary", "secrets", "contains? (?:valuable )?trade secrets"),
    (
        "proprietary",
        "unpublished",
        "unpublished (?:proprietary )?(?:source code|work) of",
    ),
    (
        "proprietary",
        "decompile",
        "may not (?:reverse engineer )?decompile (?:or )?disassemble",
    ),
    ("proprietary", "internal", "for internal use only"),
    ("no-redistribution", "redistribute", "(?:do|may) not redistribute"),
    (
        "no-redistribution",
        "redistribution",
        "redistribution is (?:strictly )?(?:prohibited|not permitted)",
    ),
    (
        "by-permission",
        "permission",
        "(?:reprinted|reproduced|republished) (?:with|by) (?:kind )?permission",
    ),
    ("personal-use", "personal", "for personal (?:non ?commercial )?use only"),
    ("educational-use", "educational", "for educational (?:use|purposes) only"),
    ("evaluation-use", "evaluation", "for evaluation (?:use|purposes) only"),
    ("editorial-use", "editorial", "editorial use only"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "us-government-work",
        "government",
        "work of the (?:u s|us|united states) (?:federal )?government",
    ),
    ("no-known-copyright", "restrictions", "no known copyright restrictions"),
    ("no-machine-learning", "noai noimageai", "noai|noimageai"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not (?:be used )?for commercial (?:use|purposes)",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-machine-learning",
        "train",
        "not be used to train (?:any )?(?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-machine-learning",
        "mining",
        "text and data mining (?:is prohibited|rights (?:are )?reserved)",
    ),
    ("creative-commons", "commons", "creative commons"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
]

# Licenses referenced by name.
_NAME_PATTERNS = [
    ("mit", "mit expat", "(?:mit|expat) (?:style )?LICENSEd?"),
    ("mit", "mit", "LICENSE (?:identifier )?mit|LICENSEd under (?:the )?mit"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("apache", "apache", "apache (?:software )?LICENSE"),
    ("bsd", "bsd", "bsd (?:style )?LICENSEd?"),
    ("isc", "isc", "isc LICENSE|LICENSE (?:identifier )?isc"),
    ("zlib", "zlib", "zlib (?:libpng )?LICENSE|LICENSE (?:identifier )?zlib"),
    ("x11", "x11", "x11 LICENSE"),
    (
        "unlicense",
        "unlicense",
        "the unlicense|unlicense org|LICENSE (?:identifier )?unlicense",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", "beer ?ware LICENSE"),
    ("postgresql", "postgresql", "postgresql LICENSE"),
    ("openssl", "openssl", "openssl LICENSE"),
    ("curl", "curl", "curl LICENSE"),
    ("libpng", "libpng", "libpng LICENSE"),
    ("ncsa", "ncsa", "ncsa (?:open source )?LICENSE"),
    ("ruby", "ruby", "ruby (?:s )?LICENSE"),
    ("vim", "vim", "vim LICENSE"),
    ("icu", "icu", "icu LICENSE"),
    ("json", "json", "json LICENSE"),
    ("imagemagick", "imagemagick", "imagemagick LICENSE"),
    ("ftl", "freetype", "freetype (?:project )?LICENSE"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?LICENSE"),
    ("unicode", "unicode", "unicode (?:inc )?LICENSE"),
    ("w3c", "w3c", "w3c (?:software |document )(?:notice and |and document )?LICENSE"),
    ("aal", "assurance", "attribution assurance LICENSE"),
    ("aladdin", "aladdin", "aladdin free public LICENSE"),
    ("apl", "adaptive", "adaptive public LICENSE"),
    ("arphic", "arphic", "arphic public LICENSE"),
    ("bitstream-vera", "bitstream", "bitstream vera (?:fonts? )?LICENSE"),
    ("bittorrent", "bittorrent", "bittorrent open source LICENSE"),
    ("bzip2", "bzip2", "bzip2 (?:and libbzip2 )?LICENSE"),
    ("cal", "autonomy", "cryptographic autonomy LICENSE"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data LICENSE agreement) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:cdla|community data LICENSE agreement) sharing"),
    ("cern-ohl", "cern", "cern (?:ohl|open hardware LICENSE)"),
    ("cnri-python", "cnri", "cnri (?:python|open source) LICENSE"),
    ("condor", "condor", "condor public LICENSE"),
    ("cpol", "project", "code project open LICENSE"),
    ("c-uda", "computational", "computational use of data agreement"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("efl", "eiffel", "eiffel forum LICENSE"),
    ("entessa", "entessa", "entessa public LICENSE"),
    ("erlpl", "erlang", "erlang public LICENSE"),
    ("etalab", "ouverte etalab", "licence ouverte|etalab open LICENSE"),
    ("fair-source", "fair", "fair source LICENSE"),
    ("freeimage", "freeimage", "freeimage public LICENSE"),
    ("fsl", "functional", "functional source LICENSE"),
    ("gsoap", "gsoap", "gsoap public LICENSE"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("idpl", "developer", "initial developer s public LICENSE"),
    ("info-zip", "zip", "info zip LICENSE"),
    ("interbase", "interbase", "interbase public LICENSE"),
    ("ipa", "ipa", "ipa font LICENSE"),
    ("ipl", "ibm", "ibm public LICENSE"),
    ("lal", "art", "free art LICENSE|licence art libre"),
    ("lpl", "lucent", "lucent public LICENSE"),
    ("miros", "miros", "miros LICENSE"),
    ("motosoto", "motosoto", "motosoto (?:open source )?LICENSE"),
    ("ms-rsl", "microsoft", "microsoft reference source LICENSE"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("naumen", "naumen", "naumen public LICENSE"),
    ("ngpl", "nethack", "nethack general public LICENSE"),
    ("nlod", "norwegian", "norwegian LICENSE for open government data"),
    ("nokia", "nokia", "nokia open source LICENSE"),
    ("npl", "netscape", "netscape public LICENSE"),
    ("npsl", "nmap", "nmap public source LICENSE"),
    ("ntp", "ntp", "ntp LICENSE"),
    ("oclc", "oclc", "oclc research public LICENSE"),
    ("odc-by", "commons odc", "open data commons attribution LICENSE|odc by"),
    ("oldap", "openldap", "openldap public LICENSE"),
    ("opl", "publication", "open publication LICENSE"),
    ("o-uda", "agreement", "open use of data agreement"),
    ("parity", "parity", "parity public LICENSE"),
    ("php", "php", "php LICENSE"),
    ("prosperity", "prosperity", "prosperity public LICENSE"),
    ("qpl", "q", "q public LICENSE"),
    ("rpl", "reciprocal", "reciprocal public LICENSE"),
    ("rpsl", "realnetworks", "realnetworks public source LICENSE"),
    ("rsal", "redis", "redis source available LICENSE"),
    ("sendmail", "sendmail", "sendmail LICENSE"),
    ("sgi-b", "sgi", "sgi free software LICENSE b"),
    ("shl", "solderpad", "solderpad hardware LICENSE"),
    ("sissl", "standards", "sun industry standards source LICENSE"),
    ("spl", "sun", "sun public LICENSE"),
    ("tapr-ohl", "tapr", "tapr open hardware LICENSE"),
    ("tcl", "tcl", "tcl (?:tk )?LICENSE"),
    ("ubuntu-font", "ubuntu", "ubuntu font LICENSE"),
    ("vsl", "vovida", "vovida software LICENSE"),
    ("watcom", "watcom", "open watcom public LICENSE"),
    ("wxwindows", "wxwindows", "wxwindows (?:library )?LICENSE"),
    ("xfree86", "xfree86", "xfree86 (?:1 1 )?LICENSE"),
    ("ypl", "yahoo", "yahoo public LICENSE"),
    ("zend", "zend", "zend (?:engine )?LICENSE"),
    ("zimbra", "zimbra", "zimbra public LICENSE"),
    ("ms-pl", "microsoft ms", "microsoft public LICENSE|ms pl"),
    ("ms-rl", "microsoft ms", "microsoft reciprocal LICENSE|ms rl"),
    ("perl", "perl", "same terms as perl itself"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", "hippocratic LICENSE"),
    ("openrail", "openrail rail", "(?:creativeml |bigscience |bigcode )?open ?rail m"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero"),
    ("public-domain", "publicdomain", "creativecommons org publicdomain mark"),
    ("public-domain", "domain", "public domain mark"),
]

# Excerpts from the license texts.
_LICENSE_TEXT_PATTERNS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "bsl-1",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    ("openssl", "openssl", "software developed by the openssl project"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl-2",
        "licenses",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3",
        "copyleft",
        "a free copyleft license for software and other kinds of works(?! specifically)",
    ),
    (
        "agpl-3",
        "cooperation",
        "to ensure cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "mpl-2",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    ("mpl", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "eupl",
        "eupl",
        "approved by the european commission subsequent versions of the eupl",
    ),
    (
        "artistic",
        "semblance",
        "maintains some semblance of artistic control over the development",
    ),
    ("ofl", "font", "with reserved font names?"),
    (
        "psf",
        "psf",
        "this license agreement is between the python software foundation psf",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "openssl",
        "cryptographic",
        "this product includes cryptographic software written by",
    ),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    ("ogl", "sector", "contains public sector information licensed"),
    (
        "cc0",
        "affirmer",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
]

# Variants and exceptions whose name or text contains or overlaps that of a more common license.
_VARIANT_PATTERNS = [
    (
        "mit-0",
        "mit",
        "mit no attribution(?: LICENSE)?|LICENSE (?:identifier )?mit 0|mit 0 LICENSE",
    ),
    ("0bsd", "0bsd bsd", "0bsd|(?:zero clause bsd|bsd zero clause)(?: LICENSE)?"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", "(?:simplified bsd|freebsd) LICENSE"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd LICENSE"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear|clear bsd LICENSE"),
    (
        "bsd-4-clause",
        "bsd",
        "bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LICENSE",
    ),
    ("apache-2-llvm", "llvm", "apache (?:LICENSE )?VERSION2 0 with llvm exceptions?"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("nposl", "profit", "non profit open software LICENSE"),
    ("clarified-artistic", "clarified", "clarified artistic LICENSE"),
    ("autoconf-exception", "autoconf", "autoconf (?:configure script )?exception"),
    (
        "bison-exception",
        "bison",
        "bison exception|part or all of the bison parser skeleton",
    ),
    ("linux-syscall-note", "syscall", "linux syscall note"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc (?:runtime library )?exception"),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
]

# Statements that a license does not apply. These suppress the overlapping match on the license name.
_NEGATION_PATTERNS = [
    (
        "license-denied",
        "licensed licenced",
        r"(?:not|no longer) LICENSEd under(?: \S+){1,3}",
    ),
]

# Versioned license families: (abbreviation, keywords from the full name, full name pattern, versions).
_FAMILIES = [
    ("mpl", "mozilla", "mozilla public LICENSE", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public LICENSE", "1.0 2.0"),
    ("eupl", "european", "european union public LICENSE", "1.0 1.1 1.2"),
    ("cddl", "development", "common development and distribution LICENSE", "1.0 1.1"),
    ("cpl", "common", "common public LICENSE", "1.0"),
    ("cpal", "attribution", "common public attribution LICENSE", "1.0"),
    ("afl", "academic", "academic free LICENSE", "2.0 2.1 3.0"),
    ("osl", "software", "open software LICENSE", "2.0 2.1 3.0"),
    ("artistic", "artistic", "artistic LICENSE", "1.0 2.0"),
    ("bsl", "boost", "boost software LICENSE", "1.0"),
    ("busl", "business", "business source LICENSE", "1.1"),
    ("sspl", "server", "server side public LICENSE", "1.0"),
    ("elastic", "elastic", "elastic LICENSE", "2.0"),
    ("ecl", "educational", "educational community LICENSE", "1.0 2.0"),
    ("apsl", "apple", "apple public source LICENSE", "2.0"),
    ("lppl", "latex", "latex project public LICENSE", "1.2 1.3 1.3c"),
    ("ofl", "font", "open font LICENSE", "1.0 1.1"),
    ("upl", "permissive", "universal permissive LICENSE", "1.0"),
    ("zpl", "zope", "zope public LICENSE", "2.0 2.1"),
    ("psf", "python", "python software foundation LICENSE", "2.0"),
    ("cecill", "cecill", "cecill (?:free software )?LICENSE(?: agreement)?", "2.0 2.1"),
    ("mulanpsl", "mulan", "mulan (?:psl|permissive software LICENSE)", "1.0 2.0"),
    ("blueoak", "oak", "blue oak model LICENSE", "1.0"),
    ("odbl", "database", "open database LICENSE", "1.0"),
    ("pddl", "dedication", "public domain dedication (?:and )?LICENSE", "1.0"),
    ("ogl", "government", "open government LICENSE", "1.0 2.0 3.0"),
]
_GNU_FAMILIES = [
    ("gpl", "general", "(?:gnu )?general public LICENSE", "1.0 2.0 3.0"),
    (
        "lgpl",
        "lesser library",
        "(?:gnu )?(?:lesser|library) general public LICENSE",
        "2.0 2.1 3.0",
    ),
    ("agpl", "affero", "(?:gnu )?affero (?:gnu )?general public LICENSE", "1.0 3.0"),
    ("gfdl", "documentation", "(?:gnu )?free documentation LICENSE", "1.1 1.2 1.3"),
]

# Creative Commons: the full name of each condition, the valid combinations, and an optional version suffix.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
_CC_LICENSES = ["by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"]
_CC_VERSION = "(?: [1-4] [05])?"


def _make_rule(label: str, keywords: str, pattern: str, priority: int) -> Rule:
    pattern = pattern.replace("LICENSE", "licen[cs]e").replace(
        "VERSION", "(?:version |v ?)?"
    )
    return Rule(label, tuple(keywords.split()), pattern, priority)


def _version_label_and_pattern(version: str) -> tuple[str, str]:
    """Return the label suffix and regex for a version. The regex for "2.0" also matches "2", but not "2.1"."""
    major, minor = version.split(".")
    return (
        (major, rf"{major}(?: 0|(?! \d ))")
        if minor == "0"
        else (version, f"{major} {minor}")
    )


def _family_rules(
    abbrev: str, keywords: str, name: str, versions: str
) -> Iterator[Rule]:
    yield _make_rule(abbrev, keywords, name, NAME)
    for suffix, version_re in map(_version_label_and_pattern, versions.split()):
        yield _make_rule(
            f"{abbrev}-{suffix}",
            keywords,
            f"{name} (?:{abbrev} )?VERSION{version_re}",
            VERSIONED,
        )
        abbrev_re = f"(?:identifier|LICENSEs?|under(?: the)?) {abbrev} VERSION{version_re}|{abbrev} VERSION{version_re} LICENSE"
        yield _make_rule(f"{abbrev}-{suffix}", abbrev, abbrev_re, VERSIONED)


def _gnu_rules(abbrev: str, keywords: str, name: str, versions: str) -> Iterator[Rule]:
    yield _make_rule(
        abbrev,
        f"{keywords} {abbrev}",
        f"{name}|gnu {abbrev}|under (?:the )?{abbrev}|{abbrev} LICENSEd?",
        NAME,
    )
    for suffix, version_re in map(_version_label_and_pattern, versions.split()):
        all_keywords = f"{keywords} {abbrev} {abbrev}v{suffix[0]} {abbrev}{suffix[0]}"
        notice_re = f"{name} (?:{abbrev} )?(?:as published by the free software foundation )?(?:either )?"
        license_re = f"(?:{notice_re}|{abbrev} ?)VERSION{version_re}"
        or_later_re = (
            "(?: of the LICENSE)? or (?:at your option )?(?:any )?(?:later|newer)"
        )
        yield _make_rule(
            f"{abbrev}-{suffix}",
            all_keywords,
            f"{license_re}|version {version_re} of the {name}",
            VERSIONED,
        )
        yield _make_rule(
            f"{abbrev}-{suffix}-or-later",
            all_keywords,
            license_re + or_later_re,
            VARIANT,
        )


def _apache_rules() -> Iterator[Rule]:
    for suffix, version_re in map(_version_label_and_pattern, ("1.0", "1.1", "2.0")):
        for pattern in (
            f"apache (?:software )?LICENSE VERSION{version_re}",
            f"(?:identifier|LICENSE|under(?: the)?) apache VERSION{version_re}|apache VERSION{version_re} LICENSEd?",
            f"apache org licenses license {version_re}",
        ):
            yield _make_rule(f"apache-{suffix}", "apache", pattern, VERSIONED)


def _creative_commons_rules() -> Iterator[Rule]:
    for conditions in _CC_LICENSES:
        label = "-".join(["cc", *conditions.split()])
        full_name = " ".join(
            _CC_CONDITIONS[condition] for condition in conditions.split()
        )
        yield _make_rule(label, "cc", f"cc {conditions}{_CC_VERSION}", VERSIONED)
        yield _make_rule(
            label,
            "commons",
            f"creative commons (?:{full_name}|{conditions}){_CC_VERSION}",
            VERSIONED,
        )
        yield _make_rule(
            label,
            "creativecommons",
            f"creativecommons org licenses {conditions}{_CC_VERSION}",
            VERSIONED,
        )


def _all_rules() -> Iterator[Rule]:
    tables = {
        DENIAL: _NEGATION_PATTERNS,
        VARIANT: _VARIANT_PATTERNS,
        WORDING: _LICENSE_TEXT_PATTERNS,
        NAME: _NAME_PATTERNS,
        HINT: _HINT_PATTERNS,
    }
    for priority, table in tables.items():
        yield from (_make_rule(*entry, priority) for entry in table)
    yield from _apache_rules()
    yield from _creative_commons_rules()
    for family in _GNU_FAMILIES:
        yield from _gnu_rules(*family)
    for family in _FAMILIES:
        yield from _family_rules(*family)


# Sorted by descending priority. If two rules of equal priority match the same span, the earlier one wins.
RULES = tuple(sorted(_all_rules(), key=lambda rule: -rule.priority))
