"""License detection signatures, in order of precedence.

Patterns are regular expressions over normalized text: lowercase words joined by single spaces, so
"CC BY-NC 4.0" becomes ``cc by nc 4 0``. Matches start and end at word boundaries. Each signature
has a keyword that appears in all its matches, and runs only on texts containing that keyword.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Strength of evidence for each signature type. A detection's score is this value / 100."""

    HINT = 30
    FAMILY = 50
    NAME = 80
    NOTICE = 90
    WORDING = 100


class Signature(NamedTuple):
    """A license detection rule. Matches of a ``firm`` rule are never suppressed."""

    label: str
    keyword: str
    pattern: str
    priority: int
    firm: bool = False


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_BY_FSF = "(?:as published by the free software foundation (?:either )?)?"
_GPL = f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}"
_AGPL = (
    f"(?:gnu )?affero general public {_LICENSE} (?:agpl )?{_BY_FSF}{_VERSION_PREFIX}"
)
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_VERSION = "(?: [1-4] [05])?"

# Excerpts from license texts, as (label, keyword, pattern).
_LICENSE_TEXTS = (
    (
        "mit",
        "free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "bsl-1",
        "free of charge",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("ofl-1.1", "font software", "to any person obtaining a copy of the font software"),
    (
        "unicode",
        "unicode data files",
        "to any person obtaining a copy of the unicode data files",
    ),
    ("ncsa", "deal with the software", "to deal with the software without restriction"),
    (
        "x11",
        "x consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "with or without fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "with or without fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "without fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "written agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "source and binary forms",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse or promote",
        r"neither the name of (?:\S+ ){1,12}?nor the names of (?:its|their) contributors"
        " may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising materials",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent rights",
        f"no express or implied {_LICENSE}s to any party s patent rights are granted",
    ),
    (
        "apache-2",
        "use reproduction and",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2",
        "apache software foundation",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache software foundation",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "gpl-3",
        "free copyleft",
        f"the gnu general public {_LICENSE} is a free copyleft {_LICENSE} for software",
    ),
    (
        "agpl-3",
        "network server software",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "lgpl-3",
        "incorporates the terms",
        f"incorporates the terms and conditions of version 3 of the gnu general public {_LICENSE}",
    ),
    (
        "lgpl-2.1",
        "specially designated",
        "applies to some specially designated software packages typically libraries",
    ),
    ("gfdl", "invariant sections", "with no invariant sections no front cover texts"),
    (
        "mpl-2",
        "copy of the mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "epl",
        "accompanying program",
        f"the accompanying program is provided under the terms of this eclipse public {_LICENSE}",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1",
        "neighboring rights",
        "has (?:waived|dedicated) all copyright and related (?:or|and) neighboring rights",
    ),
    ("beerware", "a beer", "you can buy me a beer in return"),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("blessing", "good and not evil", "may you do good and not evil"),
    (
        "fsfap",
        "without royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited permission",
        "free software foundation gives unlimited permission to copy",
    ),
    ("artistic-1", "artistic control", "maintains some semblance of artistic control"),
    (
        "perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    (
        "openssl",
        "openssl project",
        "this product includes software developed by the openssl project",
    ),
    ("php-3", "php software", "this product includes php software"),
    ("ijg", "jpeg group", "based in part on the work of the independent jpeg group"),
    (
        "fair",
        "this instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "classpath-exception",
        "independent modules",
        "give you permission to link this library with independent modules",
    ),
)

# Licensing notices and license URLs.
_NOTICES = (
    ("mit", "the mit", f"under the terms of the mit {_LICENSE}"),
    ("mit", "mit", f"(?:spdx {_LICENSE} identifier|licen[cs]ed under) mit(?! 0)"),
    ("mit", "opensource org", "opensource org licenses? mit(?! 0)"),
    ("isc", "isc", f"(?:spdx {_LICENSE} identifier|opensource org licenses?) isc"),
    ("zlib", "zlib", f"(?:spdx {_LICENSE} identifier|opensource org licenses?) zlib"),
    ("unlicense", "unlicense", f"spdx {_LICENSE} identifier unlicense|unlicense org"),
    ("apache-2", "apache org", "apache org licenses license 2 0"),
    ("gpl-3", "version 3 of", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-2", "version 2 of", f"version 2 of the gnu general public {_LICENSE}"),
    ("mpl-2", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2", "eclipse org", "eclipse org legal epl (?:v20|2 0)"),
    ("bsl-1", "boost org", "boost org license 1 0"),
    ("ofl-1.1", "sil org", "scripts sil org ofl"),
    ("odbl-1", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1", "opendatacommons", "opendatacommons org licenses by"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0-1", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "us-government-work",
        "government",
        "work of the (?:united states|u s|us) (?:federal )?government",
    ),
    (
        "proprietary",
        "strictly prohibited",
        r"unauthori[sz]ed (?:copying|use|distribution) (?:\S+ ){0,8}?is strictly prohibited",
    ),
    (
        "proprietary",
        "may be reproduced",
        "no part of this (?:book|document|publication|site|software|work) may be reproduced",
    ),
    ("proprietary", "not sold", "is licen[cs]ed not sold"),
    (
        "proprietary",
        "rewritten or",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-model-training",
        "not be used",
        "(?:may|must|shall) not be used (?:to train|for training) (?:any )?"
        "(?:ai|artificial intelligence|machine learning|language models?)",
    ),
    (
        "no-model-training",
        "data mining",
        "rights (?:for|to) text and data mining (?:are )?reserved",
    ),
)

# Names of specific licenses.
_NAMES = (
    ("agpl-3-or-later", "affero", f"{_AGPL}3(?: 0)?{_OR_LATER}"),
    ("agpl-3", "affero", f"{_AGPL}3(?: 0)?"),
    ("agpl-1", "affero", f"{_AGPL}1(?: 0)?"),
    ("agpl-3-or-later", "agpl", f"agpl ?{_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("agpl-3", "agpl", f"agpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3-or-later", "general public", f"{_LGPL}3(?: 0)?{_OR_LATER}"),
    ("lgpl-3", "general public", f"{_LGPL}3(?: 0)?"),
    ("lgpl-2.1-or-later", "general public", f"{_LGPL}2 1{_OR_LATER}"),
    ("lgpl-2.1", "general public", f"{_LGPL}2 1"),
    ("lgpl-2-or-later", "general public", f"{_LGPL}2(?: 0)?{_OR_LATER}"),
    ("lgpl-2", "general public", f"{_LGPL}2(?: 0)?"),
    ("lgpl-3-or-later", "lgpl", f"lgpl ?{_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("lgpl-3", "lgpl", f"lgpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1-or-later", "lgpl", f"lgpl ?{_VERSION_PREFIX}2 1{_OR_LATER}"),
    ("lgpl-2.1", "lgpl", f"lgpl ?{_VERSION_PREFIX}2 1"),
    ("lgpl-2", "lgpl", f"lgpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3-or-later", "general public", f"{_GPL}3(?: 0)?{_OR_LATER}"),
    ("gpl-3", "general public", f"{_GPL}3(?: 0)?"),
    ("gpl-2-or-later", "general public", f"{_GPL}2(?: 0)?{_OR_LATER}"),
    ("gpl-2", "general public", f"{_GPL}2(?: 0)?"),
    ("gpl-1", "general public", f"{_GPL}1(?: 0)?"),
    ("gpl-3-or-later", "gpl", f"gpl ?{_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("gpl-3", "gpl", f"gpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2-or-later", "gpl", f"gpl ?{_VERSION_PREFIX}2(?: 0)?{_OR_LATER}"),
    ("gpl-2", "gpl", f"gpl ?{_VERSION_PREFIX}2(?: 0)?"),
    (
        "gfdl-1.3",
        "free documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "free documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "free documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    ("gfdl-1.3", "gfdl", f"gfdl {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "gfdl", f"gfdl {_VERSION_PREFIX}1 2"),
    ("gcc-exception", "runtime library", "gcc runtime library exception"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?|(?:{_LICENSE}|identifier|under) apache {_VERSION_PREFIX}2 0",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mit-0", "mit ", f"mit no attribution|mit 0 {_LICENSE}|identifier mit 0"),
    ("mit", "mit licen", f"mit {_LICENSE}d?"),
    ("mit", "licen", "(?:sous licence|bajo la licencia|con licenza) mit"),
    ("mit", "mit lizenz", "(?:der|die) mit lizenz"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc licen", f"isc {_LICENSE}"),
    ("0bsd", "bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("bsd-1-clause", "bsd", "bsd (?:1|one) clause|(?:1|one) clause bsd"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("mpl-2", "mozilla public", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla public", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-1", "mozilla public", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mpl-2", "mpl ", f"mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mpl ", f"mpl {_VERSION_PREFIX}1 1"),
    ("npl", "netscape public", f"netscape public {_LICENSE}"),
    ("epl-2", "eclipse public", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1", "eclipse public", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2", "epl ", f"epl {_VERSION_PREFIX}2 0"),
    ("epl-1", "epl ", f"epl {_VERSION_PREFIX}1 0"),
    ("edl-1", "eclipse distribution", f"eclipse distribution {_LICENSE}"),
    ("cpl-1", "common public", f"common public {_LICENSE}"),
    ("cpal-1", "common public", f"common public attribution {_LICENSE}"),
    ("ipl-1", "ibm public", f"ibm public {_LICENSE}"),
    (
        "cddl-1.1",
        "common development",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1",
        "common development",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 0",
    ),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cddl-1", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    (
        "eupl-1.2",
        "union public",
        f"european union public {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "union public",
        f"european union public {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 1",
    ),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2", "cecill", f"cecill {_VERSION_PREFIX}2(?: [01])?"),
    ("artistic-2", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    (
        "afl-3",
        "academic free",
        f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "afl-2.1",
        "academic free",
        f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}2 1",
    ),
    (
        "osl-3",
        "open software",
        f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "osl-2.1",
        "open software",
        f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}2 1",
    ),
    ("ecl-2", "educational community", f"educational community {_LICENSE}"),
    ("bsl-1", "boost software", f"boost software {_LICENSE}"),
    ("ms-pl", "microsoft public", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("ms-rsl", "microsoft reference", f"microsoft reference source {_LICENSE}"),
    ("apsl", "apple public", f"apple public source {_LICENSE}"),
    ("spl-1", "sun public", f"sun public {_LICENSE}"),
    ("sissl", "sun industry", f"sun industry standards source {_LICENSE}"),
    ("qpl-1", "q public", f"q public {_LICENSE}"),
    ("rpl", "reciprocal public", f"reciprocal public {_LICENSE}"),
    ("lpl", "lucent public", f"lucent public {_LICENSE}"),
    ("erlpl-1.1", "erlang public", f"erlang public {_LICENSE}"),
    ("zpl", "zope public", f"zope public {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("lppl", "latex project", f"latex project public {_LICENSE}"),
    ("upl-1", "universal permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1", "blue oak", f"blue oak model {_LICENSE}"),
    ("mulanpsl-2", "mulan", f"mulan ?psl|mulan permissive software {_LICENSE}"),
    ("cal-1", "cryptographic autonomy", f"cryptographic autonomy {_LICENSE}"),
    ("nasa-1.3", "nasa open", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("psf-2", "python software", f"python software foundation {_LICENSE}"),
    ("php-3", "php licen", f"php {_LICENSE}"),
    ("ruby", "ruby licen", f"ruby {_LICENSE}"),
    ("vim", "vim licen", f"vim {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("beerware", "beer", f"beer ?ware {_LICENSE}"),
    ("ofl-1.1", "open font", f"(?:sil )?open font {_LICENSE}"),
    ("ufl-1", "ubuntu font", f"ubuntu font {_LICENSE}"),
    ("ipa", "ipa font", f"ipa font {_LICENSE}"),
    ("busl-1.1", "business source", f"business source {_LICENSE}"),
    ("sspl-1", "server side public", f"server side public {_LICENSE}"),
    ("elastic-2", "elastic licen", f"elastic {_LICENSE}"),
    ("fsl-1.1", "functional source", f"functional source {_LICENSE}"),
    ("commons-clause", "commons clause", "commons clause"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("prosperity", "prosperity public", f"prosperity public {_LICENSE}"),
    ("parity", "parity public", f"parity public {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "rail", f"openrail(?: m)?|open rail m {_LICENSE}"),
    ("odbl-1", "open database", f"open database {_LICENSE}"),
    ("odbl-1", "odbl", "odbl"),
    ("odc-by-1", "open data commons", f"open data commons attribution {_LICENSE}"),
    ("odc-by-1", "odc by", "odc by"),
    ("pddl-1", "dedication and", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("ogl-canada", "open government", f"open government {_LICENSE} canada"),
    ("ogl-uk", "open government", f"open government {_LICENSE}"),
    ("opl-uk", "open parliament", f"open parliament {_LICENSE}"),
    ("etalab-2", "licence ouverte", "licence ouverte"),
    ("dl-de-by-2", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2", "datenlizenz", "datenlizenz deutschland zero"),
    ("nlod", "norwegian licen", f"norwegian {_LICENSE} for open government data"),
    ("opub-1", "open publication", f"open publication {_LICENSE}"),
    ("open-game-1", "open game", f"open game {_LICENSE}"),
    ("lal-1.3", "art li", f"free art {_LICENSE}|licence art libre"),
    ("cc-by-nc-nd", "cc by", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", "cc by", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", "cc by", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", "cc by", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", "cc by", f"cc by sa{_CC_VERSION}"),
    ("cc-by", "cc by", f"cc by{_CC_VERSION}"),
    ("cc-by-nc-nd", "creative commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "creative commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "creative commons", f"{_CC} {_NC}"),
    ("cc-by-nd", "creative commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "creative commons", f"{_CC} {_SA}"),
    ("cc-by", "creative commons", _CC),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc-nd",
        "commerciale",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "pas de modification",
        "(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-sa",
        "partage dans",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc-nd",
        "comercial",
        "(?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?",
    ),
    (
        "cc-by-nc-sa",
        "comercial",
        "(?:atribución|reconocimiento) no ?comercial compartir ?igual",
    ),
    ("cc-by-nc", "comercial", "(?:atribución|reconocimiento) no ?comercial"),
    ("cc-by-sa", "compartir", "(?:atribución|reconocimiento) compartir ?igual"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?"),
    ("cc0-1", "creative commons", "creative commons zero"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

# License family names that do not specify a version or variant.
_FAMILIES = (
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
    ("agpl", "agpl", "agpl"),
    (
        "lgpl",
        "general public",
        f"(?:gnu )?(?:lesser|library) general public {_LICENSE}",
    ),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "general public", f"(?:gnu )?general public {_LICENSE}"),
    ("gpl", "gpl", "gpl"),
    ("gfdl", "free documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("mpl", "mozilla public", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse public", f"eclipse public {_LICENSE}"),
    ("cddl", "common development", f"common development and distribution {_LICENSE}"),
    ("eupl", "union public", f"european union public {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"(?:perl|clarified|under the) artistic {_LICENSE}"),
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("osl", "open software", f"open software {_LICENSE}"),
    ("creative-commons", "creative commons", "creative commons"),
    ("eula", "end user", f"end user {_LICENSE} agreement"),
)

# Phrases that are only weak indicators of licensing terms.
_HINTS = (
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "non-commercial",
        "commercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-redistribution",
        "distribut",
        "do not (?:re)?distribute|not for (?:re)?distribution",
    ),
    ("some-rights-reserved", "rights reserved", "some rights reserved"),
    ("public-domain", "public domain", "is in the public domain"),
    ("crown-copyright", "crown copyright", "crown copyright"),
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)[0-9]{2}"),
)

# Literal phrases that are always reported, regardless of overlapping detections.
UNSUPPRESSIBLE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_RULES_BY_PRIORITY = {
    Priority.WORDING: _LICENSE_TEXTS,
    Priority.NOTICE: _NOTICES,
    Priority.NAME: _NAMES,
    Priority.FAMILY: _FAMILIES,
    Priority.HINT: _HINTS,
}

SIGNATURES = (
    *(
        Signature(label, phrase, phrase, Priority.NAME, True)
        for phrase, label in UNSUPPRESSIBLE_PHRASES.items()
    ),
    *(
        Signature(*rule, priority)
        for priority, rules in _RULES_BY_PRIORITY.items()
        for rule in rules
    ),
)
