"""Signatures of licences, as regular expressions over text with letters A-Z lower-cased.

A blank in a pattern stands for one to twelve characters that are neither letters nor digits.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: A character of a word, and one between words.
LETTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

#: Plain phrases, counted wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Names that state a version or variant.
NAMES = r"""
0bsd: (bsd zero clause|zero clause bsd|free public) licen[cs]e
afl-2.1: academic free licen[cs]e (version |v ?)?2.1
afl-3.0: academic free licen[cs]e (version |v ?)?3
agpl-3.0: (gnu )?affero general public licen[cs]e (as published by the free software foundation )?(either )?(version |v ?)?3
aladdin: aladdin free public licen[cs]e
apache-1.0: apache (software )?licen[cs]e (version |v ?)?1.0
apache-1.1: apache (software )?licen[cs]e (version |v ?)?1.1
apache-2.0: apache (software )?licen[cs]e (version |v ?)?2
apsl-2.0: apple public source licen[cs]e
artistic-1.0: artistic licen[cs]e (version |v ?)?1
artistic-2.0: artistic licen[cs]e (version |v ?)?2
beerware: (the )?beer ?ware licen[cs]e
bittorrent-1.1: bittorrent open source licen[cs]e
bsd-1-clause: (bsd )?(1|one) clause (bsd )?licen[cs]e
bsd-2-clause: (2|two) clause bsd licen[cs]e
bsd-2-clause: (simplified bsd|freebsd|bsd 2 clause) licen[cs]e
bsd-3-clause: (3|three) clause bsd licen[cs]e
bsd-3-clause: (modified bsd|revised bsd|new bsd|bsd 3 clause) licen[cs]e
bsd-4-clause: (original bsd|bsd 4 clause|4 clause bsd) licen[cs]e
bsl-1.0: boost software licen[cs]e
busl-1.1: business source licen[cs]e
cal-1.0: cryptographic autonomy licen[cs]e
catosl-1.1: computer associates trusted open source licen[cs]e
cc-by-3.0: creative commons attribution 3.0( unported| international)? licen[cs]e
cc-by-4.0: creative commons attribution 4.0( international)?( public)? licen[cs]e
cc-by-nc-4.0: creative commons attribution non ?commercial 4.0( international)?( public)? licen[cs]e
cc-by-nc-nd-4.0: creative commons attribution non ?commercial no ?deriv(ative|atives|s) 4.0( international)?( public)? licen[cs]e
cc-by-nc-sa-4.0: creative commons attribution non ?commercial share ?alike 4.0( international)?( public)? licen[cs]e
cc-by-nd-4.0: creative commons attribution no ?deriv(ative|atives|s) 4.0( international)?( public)? licen[cs]e
cc-by-sa-3.0: creative commons attribution share ?alike 3.0( unported)? licen[cs]e
cc-by-sa-4.0: creative commons attribution share ?alike 4.0( international)?( public)? licen[cs]e
cddl-1.0: common development and distribution licen[cs]e( version| v)? ?1.0
cddl-1.1: common development and distribution licen[cs]e( version| v)? ?1.1
cecill-2.1: cecill( free software)? licen[cs]e
cpal-1.0: common public attribution licen[cs]e
cpl-1.0: common public licen[cs]e
ecl-2.0: educational community licen[cs]e
efl-2.0: eiffel forum licen[cs]e
elastic-2.0: elastic licen[cs]e( version| v)? ?2
epl-1.0: eclipse public licen[cs]e( version| v)? ?1
epl-2.0: eclipse public licen[cs]e( version| v)? ?2
eudatagrid: eu datagrid software licen[cs]e
eupl-1.1: european union public licen[cs]e( version| v)? ?1.1
eupl-1.2: european union public licen[cs]e( version| v)? ?1.2
fair: (under|see) the fair licen[cs]e
frameworx-1.0: frameworx open licen[cs]e
ftl: freetype (project )?licen[cs]e
gfdl-1.1: free documentation licen[cs]e( version| v)? ?1.1
gfdl-1.2: free documentation licen[cs]e( version| v)? ?1.2
gfdl-1.3: free documentation licen[cs]e( version| v)? ?1.3
gpl-1.0: general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? ?1
gpl-2.0: general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? ?2
gpl-3.0: general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? ?3
hpnd: historical permission notice and disclaimer
icu: icu licen[cs]e
ijg: independent jpeg group licen[cs]e
intel: intel open source licen[cs]e
ipa: ipa font licen[cs]e
ipl-1.0: ibm public licen[cs]e
isc: isc licen[cs]e
json: json licen[cs]e
lgpl-2.0: (library|lesser) general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? ?2.0
lgpl-2.1: lesser general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? ?2.1
lgpl-3.0: lesser general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? ?3
liliq-p-1.1: licence libre du qu..?bec
lpl-1.02: lucent public licen[cs]e
lppl-1.3c: latex project public licen[cs]e
mit-0: mit no attribution licen[cs]e
mpl-1.0: mozilla public licen[cs]e( version| v)? ?1.0
mpl-1.1: mozilla public licen[cs]e( version| v)? ?1.1
mpl-2.0: mozilla public licen[cs]e( version| v)? ?2
ms-pl: microsoft public licen[cs]e
ms-rl: microsoft reciprocal licen[cs]e
mulanpsl-2.0: mulan permissive software licen[cs]e
nasa-1.3: nasa open source agreement
ncsa: (university of illinois|ncsa) open source licen[cs]e
npl-1.1: netscape public licen[cs]e
npsl: nmap public source licen[cs]e
odbl-1.0: open (data commons open )?database licen[cs]e
odc-by-1.0: open data commons attribution licen[cs]e
ofl-1.1: (sil )?open font licen[cs]e
ogl-uk-3.0: open government licen[cs]e
openssl: openssl licen[cs]e
osl-3.0: open software licen[cs]e( version| v)? ?3
pddl-1.0: public domain dedication and licen[cs]e
php-3.01: php licen[cs]e
postgresql: postgresql licen[cs]e
psf-2.0: python software foundation licen[cs]e
qpl-1.0: (q|qt) public licen[cs]e
rpl-1.5: reciprocal public licen[cs]e
rpsl-1.0: realnetworks public source licen[cs]e
ruby: ruby licen[cs]e
simpl-2.0: simple public licen[cs]e
sissl: sun industry standards source licen[cs]e
sleepycat: sleepycat licen[cs]e
spl-1.0: sun public licen[cs]e
sspl-1.0: server side public licen[cs]e
unicode-3.0: unicode (licen[cs]e agreement|licen[cs]e v3)
upl-1.0: universal permissive licen[cs]e
vim: vim licen[cs]e
vsl-1.0: vovida software licen[cs]e
w3c: w3c software (notice and|and document) licen[cs]e
watcom-1.0: sybase open watcom public licen[cs]e
wtfpl: do what the fuck you want to public licen[cs]e
x11: x11 licen[cs]e
zend-2.0: zend (engine )?licen[cs]e
zlib: zlib( libpng)? licen[cs]e
zpl-2.1: zope public licen[cs]e
"""

#: Addresses of licence texts, and sentences that occur in one licence or its notice only.
NOTICES = r"""
agpl-3.0: gnu.org licenses agpl
apache-2.0: apache.org licenses license 2.0
apache-2.0: you may not use this file except in compliance with the license
artistic-2.0: perlfoundation.org artistic license 2
bsd-2-clause: opensource.org licenses bsd 2 clause
bsd-3-clause: neither the name of .{1,90} nor the names of its contributors may be used to endorse
bsd-3-clause: opensource.org licenses bsd 3 clause
bsd-4-clause: all advertising materials mentioning features or use of this software must display
bsl-1.0: boost.org license 1 0
cc-by-3.0: creativecommons.org licenses by 3.0
cc-by-4.0: creativecommons.org licenses by 4.0
cc-by-nc-4.0: creativecommons.org licenses by nc 4.0
cc-by-nc-nd-4.0: creativecommons.org licenses by nc nd 4.0
cc-by-nc-sa-4.0: creativecommons.org licenses by nc sa 4.0
cc-by-nd-4.0: creativecommons.org licenses by nd 4.0
cc-by-sa-3.0: creativecommons.org licenses by sa 3.0
cc-by-sa-4.0: creativecommons.org licenses by sa 4.0
cc0-1.0: creativecommons.org publicdomain zero 1.0
cc0-1.0: cc0 1.0 universal
cddl-1.0: opensource.org licenses cddl 1.0
epl-1.0: eclipse.org legal epl v10
epl-2.0: eclipse.org legal epl (v20|2.0)
gpl-2.0: gnu.org licenses (old licenses )?gpl 2.0
gpl-3.0: gnu.org licenses gpl 3.0
isc: permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted
lgpl-2.1: gnu.org licenses (old licenses )?lgpl 2.1
lgpl-3.0: gnu.org licenses lgpl 3.0
mit: opensource.org licenses mit
mit: permission is hereby granted free of charge to any person obtaining a copy
mpl-1.1: mozilla.org mpl 1.1
mpl-2.0: mozilla.org (en us )?mpl 2.0
ofl-1.1: scripts.sil.org ofl
unlicense: this is free and unencumbered software released into the public domain
unlicense: unlicense.org
wtfpl: wtfpl.net
zlib: altered source versions must be plainly marked as such
"""

#: Sentences that reserve rights without naming a licence, and names of families without a version.
FAMILIES = r"""
all-rights-reserved: all rights reserved
apache: licensed under (the )?apache
bsd: bsd (style )?licen[cs]e
cc: creative commons( \w{4,20}){0,4} licen[cs]e
gpl: (licensed|released|distributed) under (the )?(terms of the )?(gnu )?gpl
lgpl: (library|lesser) general public licen[cs]e
agpl: affero general public licen[cs]e
mit: (licensed|released|distributed) under (the )?(terms of the )?mit
mpl: mozilla public licen[cs]e
proprietary: proprietary and confidential
proprietary: unauthorized copying of this file
public-domain: (released into|placed in|dedicated to) the public domain
"""

#: A text without any of these words has no match of any rule, and is searched no further.
GATES = ("licen", "permission", "domain", "reserved", "creativecommons", "cc0", "mozilla", "eclipse",
         "wtfpl", "sil.org", "gpl", "apache", "contributors", "advertising", "plainly", "agreement",
         "proprietary", "unauthorized", "unencumbered")


class Rule(NamedTuple):
    """A signature. Of overlapping matches, the one with the lower ``priority`` goes first."""

    label: str
    priority: int
    keyword: str
    pattern: str


def keyword(pattern: str) -> str:
    """The longest plain word that every match of a pattern holds; empty if there is none."""
    while (flat := re.sub(r"\([^()]*\)(\?|\{[^}]*\})?", " ", pattern)) != pattern:
        pattern = flat
    pattern = re.sub(r"licen\[cs\]e", "licen", pattern)
    words = re.findall(r"[a-z0-9]+(?![a-z0-9]*[?*{])", re.sub(r"\[[^]]*\]|\\.|\.\{[^}]*\}", " ", pattern))
    return max(words, key=len, default="")


def expression(pattern: str) -> str:
    """The regular expression that a pattern stands for: it begins with a word, and no number goes on
    after it, so that a year isn't taken for a version."""
    spaced = re.sub(r"(?<=[0-9a-z])\.(?=[0-9a-z])", r"\\.", pattern)
    return f"(?<!{LETTER})" + spaced.replace(" ?", f"{BETWEEN}?").replace(" ", f"{BETWEEN}{{1,12}}") + "(?![0-9])"


def rules() -> list[Rule]:
    """All signatures in order: declared identifiers, notices, names, families, plain phrases."""
    found, labels = [], set()
    for priority, table in ((2, NOTICES), (3, NAMES), (4, FAMILIES)):
        for line in table.strip().splitlines():
            label, _, pattern = line.partition(": ")
            labels.add(label)
            found.append(Rule(label, priority, keyword(pattern), expression(pattern)))
    found += [Rule(label, 1, label, rf"spdx-license-identifier:[ \t(]*{re.escape(label)}"
                   rf"(-only|-or-later|\+)?(?![\w.-])") for label in sorted(labels)]
    found += [Rule(label, 5, max(phrase.split(), key=len),
                   f"(?<!{LETTER})" + phrase.replace(" ", f"{BETWEEN}+") + f"(?!{LETTER})")
              for phrase, label in PHRASES.items()]
    return sorted(found, key=lambda r: (r.priority, r.label))
