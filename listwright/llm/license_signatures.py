"""Signatures of well-known licenses and rights notices, in descending order of confidence.

Patterns match whole words in normalized text, which is lowercased with each run of ASCII punctuation or
whitespace collapsed to one space: "Apache-2.0" becomes "apache 2 0". Each entry is (label, keywords, pattern),
and every match must contain at least one of the keywords. Labels follow SPDX identifiers where available.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule. `confidence` also sets its priority when detections overlap."""

    label: str
    keywords: str
    pattern: str
    confidence: float


LICENSE = "licen[cs]e"
VERSION = "(?:version |ver |v |v)?"
PUBLISHED = "(?:as published by the free software foundation )?(?:either )?"
ATTRIBUTION = "creative commons attribution"
NON_COMMERCIAL = "non ?commercial"
SHARE_ALIKE = "share ?alike"
NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"
SPDX = "spdx license identifier"

MACHINE_READABLE_TAGS = (
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("afl-3.0", "spdx", f"{SPDX} afl 3 0"),
    ("agpl-3.0", "spdx", f"{SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-1.1", "spdx", f"{SPDX} apache 1 1"),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("artistic-2.0", "spdx", f"{SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{SPDX} bsd 4 clause"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{SPDX} busl 1 1"),
    ("cc-by", "spdx", f"{SPDX} cc by [1-4] [05]"),
    ("cc-by-nc", "spdx", f"{SPDX} cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", "spdx", f"{SPDX} cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "spdx", f"{SPDX} cc by nc sa [1-4] [05]"),
    ("cc-by-nd", "spdx", f"{SPDX} cc by nd [1-4] [05]"),
    ("cc-by-sa", "spdx", f"{SPDX} cc by sa [1-4] [05]"),
    ("cc0-1.0", "spdx", f"{SPDX} cc0 1 0"),
    ("cddl", "spdx", f"{SPDX} cddl 1 [01]"),
    ("epl-1.0", "spdx", f"{SPDX} epl 1 0"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("eupl", "spdx", f"{SPDX} eupl 1 [0-2]"),
    ("gfdl", "spdx", f"{SPDX} gfdl 1 [1-3](?: only| or later)?"),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0(?: only| or later)?"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mpl-1.1", "spdx", f"{SPDX} mpl 1 1"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("ms-pl", "spdx", f"{SPDX} ms pl"),
    ("odbl-1.0", "spdx", f"{SPDX} odbl 1 0"),
    ("ofl", "spdx", f"{SPDX} ofl 1 [01]"),
    ("psf", "spdx", f"{SPDX} (?:psf|python) 2 0"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("wtfpl", "spdx", f"{SPDX} wtfpl"),
    ("zlib", "spdx", f"{SPDX} zlib"),
)

LICENSE_URLS = (
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", "opensource org licenses? apache 2 0"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cecill", "cecill", "cecill info licences"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

LICENSE_PASSAGES = (
    (
        "agpl-3.0",
        "remotely",
        "users interacting with it remotely through a computer network",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "governing",
        "see the license for the specific language governing permissions and limitations",
    ),
    (
        "artistic",
        "perl",
        "under the same terms as (?:perl|the perl 5 programming language system) itself",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:[^ ]{1,40} ){1,20}may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("cddl", "cddl", "include this cddl header (?:notice )?in each file"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "hpnd",
        "hereby",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ofl", "font", "this font software is licensed under the sil open font license"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    ("public-domain", "blessing", "in place of a legal notice here is a blessing"),
    (
        "public-domain",
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

PRECISE_NAMES = (
    ("0bsd", "bsd 0bsd", "bsd zero clause|zero clause bsd|0bsd"),
    ("afl-2.1", "academic", f"academic free {LICENSE} {VERSION}2 1"),
    ("afl-3.0", "academic", f"academic free {LICENSE} {VERSION}3 0"),
    (
        "agpl-3.0",
        "affero",
        f"affero general public {LICENSE} {PUBLISHED}{VERSION}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl agpl3 agplv3", f"agpl {VERSION}3(?: 0)?|agplv?3"),
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    (
        "apache-2.0",
        "apache",
        f"apache {VERSION}2(?: 0)? {LICENSE}d?|under (?:the )?apache {VERSION}2(?: 0)?",
    ),
    ("apsl-2.0", "apple", f"apple public source {LICENSE} {VERSION}2 0"),
    ("artistic-1.0", "artistic", f"artistic {LICENSE} {VERSION}1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION}2(?: 0)?"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {LICENSE}|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE}",
    ),
    ("busl-1.1", "business", f"business source {LICENSE} {VERSION}1 1"),
    ("cc-by", "attribution", ATTRIBUTION),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{LICENSE})"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by",
        "reconocimiento atribución",
        "creative commons (?:reconocimiento|atribución)",
    ),
    ("cc-by-nc", "attribution", f"{ATTRIBUTION} {NON_COMMERCIAL}"),
    ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-nc", "kommerziell", "creative commons namensnennung nicht kommerziell"),
    ("cc-by-nc", "commerciale", f"{ATTRIBUTION} pas d[ ’]utilisation commerciale"),
    (
        "cc-by-nc",
        "nocomercial",
        "creative commons (?:reconocimiento|atribución) nocomercial",
    ),
    ("cc-by-nc-nd", "attribution", f"{ATTRIBUTION} {NON_COMMERCIAL} {NO_DERIVATIVES}"),
    ("cc-by-nc-nd", "nc", "cc by nc nd"),
    ("cc-by-nc-sa", "attribution", f"{ATTRIBUTION} {NON_COMMERCIAL} {SHARE_ALIKE}"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nd", "attribution", f"{ATTRIBUTION} {NO_DERIVATIVES}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "attribution", f"{ATTRIBUTION} {SHARE_ALIKE}"),
    ("cc-by-sa", "cc", "cc by sa"),
    (
        "cc-by-sa",
        "weitergabe",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "partage", f"{ATTRIBUTION} partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "compartirigual",
        "creative commons (?:reconocimiento|atribución) compartirigual",
    ),
    ("cc0-1.0", "cc0", f"cc0 (?:1 0|{LICENSE}|public domain)|under cc0"),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0)"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:community data {LICENSE} agreement|cdla) sharing"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("ecl-2.0", "educational", f"educational community {LICENSE} {VERSION}2 0"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION}1 0"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION}2 0"),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION}1 2",
    ),
    ("gfdl-1.2", "documentation", f"free documentation {LICENSE} {VERSION}1 2"),
    ("gfdl-1.3", "documentation", f"free documentation {LICENSE} {VERSION}1 3"),
    ("gpl-1.0", "general", f"general public {LICENSE} {PUBLISHED}{VERSION}1(?: 0)?"),
    ("gpl-2.0", "general", f"general public {LICENSE} {PUBLISHED}{VERSION}2(?: 0)?"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl {VERSION}2(?: 0)?|gplv?2"),
    ("gpl-3.0", "general", f"general public {LICENSE} {PUBLISHED}{VERSION}3(?: 0)?"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl {VERSION}3(?: 0)?|gplv?3"),
    (
        "lgpl-2.0",
        "lesser library",
        f"(?:lesser|library) general public {LICENSE} {PUBLISHED}{VERSION}2(?: 0)?",
    ),
    ("lgpl-2.1", "lesser", f"lesser general public {LICENSE} {PUBLISHED}{VERSION}2 1"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl {VERSION}2 1|lgplv?2 1"),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser general public {LICENSE} {PUBLISHED}{VERSION}3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"lgpl {VERSION}3(?: 0)?|lgplv?3"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {LICENSE}"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}1 1"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}2 0"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE}) {VERSION}2",
    ),
    ("odc-by", "attribution odc", f"open data commons attribution {LICENSE}|odc by"),
    ("ofl-1.1", "font ofl", f"(?:open font {LICENSE}|ofl) {VERSION}1 1"),
    ("ogl-3.0", "government", f"open government {LICENSE} {VERSION}3 0"),
    ("osl-3.0", "software osl", f"(?:open software {LICENSE}|osl) {VERSION}3 0"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE} {VERSION}3 01|version 3 01 of the php {LICENSE}",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {NON_COMMERCIAL}"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("zpl-2.1", "zope", f"zope public {LICENSE} (?:zpl )?{VERSION}2 1"),
)

FAMILY_NAMES = (
    ("afl", "academic", f"academic free {LICENSE}"),
    ("agpl", "affero", f"affero (?:general public {LICENSE}|gpl(?: {LICENSE})?)"),
    ("agpl", "agpl", f"gnu agpl|agpl {LICENSE}d?|under (?:the )?agpl"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {LICENSE}"),
    ("beerware", "beer beerware", f"beer ?ware {LICENSE}"),
    ("blueoak", "oak", f"blue oak model {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("busl", "business", f"business source {LICENSE}"),
    (
        "cc",
        "commons",
        f"creative commons (?:{LICENSE}|lizenz)|(?:licence|licencia) creative commons",
    ),
    ("cddl", "development", f"common development and distribution {LICENSE}"),
    ("cecill", "cecill", f"cecill {LICENSE}|licence cecill"),
    ("commons-clause", "commons", f"commons clause {LICENSE} condition"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("cpl", "common", f"common public {LICENSE}"),
    ("cpol", "project", f"code project open {LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("erlpl", "erlang", f"erlang public {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte(?: etalab)?"),
    ("eupl", "european eupl", f"european union public {LICENSE}|under the eupl"),
    ("fal", "art", f"free art {LICENSE}|licence art libre"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("gfdl", "documentation gfdl", f"free documentation {LICENSE}|under the gfdl"),
    ("gpl", "general", f"general public {LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE}d?|under (?:the )?gpl"),
    (
        "gpl",
        "publique pública",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("ipl", "ibm", f"ibm public {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("lgpl", "lesser library", f"(?:lesser|library) (?:gnu )?general public {LICENSE}"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {LICENSE}d?|under (?:the )?lgpl"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("mit", "license licence licensed licenced", f"mit {LICENSE}d?"),
    ("mit", "style expat x11", f"(?:mit style|expat|x11) {LICENSE}"),
    (
        "mit",
        "licence licencia lizenz",
        "(?:sous|bajo)(?: la)? (?:licence|licencia) mit|unter der mit lizenz",
    ),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("odbl-1.0", "database odbl", f"open database {LICENSE}|under (?:the )?odbl"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("openrail", "openrail rail", f"open ?rail (?:m )?{LICENSE}|creativeml open ?rail"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    ("qpl", "q", f"q public {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("sspl", "server", f"server side public {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "permissive", f"universal permissive {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document |notice and )?|document ){LICENSE}",
    ),
    ("wtfpl", "wtfpl", f"wtfpl {LICENSE}|under (?:the )?wtfpl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
)

RIGHTS_STATEMENTS = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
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
    (
        "no-model-training",
        "train",
        "(?:may|must) not be used to train (?:ai|machine learning|language models?)",
    ),
    (
        "no-model-training",
        "mining",
        "text and data mining (?:rights )?(?:is |are )?(?:prohibited|reserved)",
    ),
    (
        "no-redistribution",
        "reproduced",
        "no part of this (?:book|document|publication|work) may be reproduced",
    ),
    (
        "no-redistribution",
        "redistributed",
        "may not be (?:published broadcast rewritten or )?redistributed",
    ),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) (?:[^ ]{1,20} ){0,8}prohibited",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for {NON_COMMERCIAL} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:prohibited|not permitted)",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|document) is in the public domain",
    ),
)

COPYRIGHT_MARKS = (
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
)

SIGNATURES = tuple(
    Signature(*entry, confidence)
    for confidence, entries in (
        (1.0, MACHINE_READABLE_TAGS),
        (0.95, LICENSE_URLS),
        (0.9, LICENSE_PASSAGES),
        (0.85, PRECISE_NAMES),
        (0.7, FAMILY_NAMES),
        (0.6, RIGHTS_STATEMENTS),
        (0.3, COPYRIGHT_MARKS),
    )
    for entry in entries
)
