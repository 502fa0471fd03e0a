"""Signatures of software, content and data licences, as patterns over normalised words.

Texts are matched as lower-case words with single spaces between them, so
``Apache License, Version 2.0`` reads ``apache license version 2 0``.  Every
line of a table reads ``label | keyword | pattern``: a pattern is only tried on
texts that hold its keyword as a word.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """One signature.  Of nested matches the one with the lower ``rank`` stays; ``always`` keeps all matches."""

    label: str
    keyword: str
    pattern: str
    rank: int
    confidence: float
    always: bool = False


#: Phrases whose every occurrence counts.
PHRASES = """
gpl     | gnu    | gnu general public license
apache  | apache | apache license
cc-by   | cc     | cc by
mit     | mit    | mit license
"""

#: Sentences found in the licences themselves or in their standard notices.
TEXTS = """
mit            | hereby       | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit            | noninfringement | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
mit-0          | permit       | permission is hereby granted free of charge to any person obtaining a copy of this software .{0,200}to permit persons to whom the software is furnished to do so the software is provided
isc            | fee          | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd           | fee          | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
bsd            | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause   | endorse      | neither the name of .{1,120}nor the names of its contributors may be used to endorse or promote products
bsd-4-clause   | advertising  | all advertising materials mentioning features or use of this software must display the following acknowledg(e )?ment
apache-2.0     | apache       | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0     | irrevocable  | subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-1.1     | apache       | the names apache .{1,60}must not be used to endorse or promote products derived from this software
gpl            | redistribute | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0-or-later | foundation | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | foundation | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-3.0        | copyleft     | the gnu general public license is a free copyleft license for software and other kinds of works
lgpl           | redistribute | this library is free software you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
lgpl-2.1-or-later | lesser    | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
agpl-3.0-or-later | affero    | gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0       | affero       | the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation
mpl-2.0        | mozilla      | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1        | mozilla      | the contents of this file are subject to the mozilla public license version 1 1
epl-2.0        | eclipse      | this program and the accompanying materials are made available under the terms of the eclipse public license (v ?)?2 0
epl-1.0        | eclipse      | this program and the accompanying materials are made available under the terms of the eclipse public license (v ?)?1 0
cddl-1.0       | development  | the contents of this file are subject to the terms of the common development and distribution license
unlicense      | unencumbered | this is free and unencumbered software released into the public domain
wtfpl          | fuck         | you just do what the fuck you want to
zlib           | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1.0        | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
artistic-2.0   | establishes  | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
ofl-1.1        | font         | this font software is licensed under the sil open font license version 1 1
ofl-1.1        | font         | the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects
postgresql     | fee          | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd           | fee          | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted provided that the above copyright notice appear in all copies
ncsa           | deal         | permission is hereby granted .{0,200}to deal with the software without restriction
openssl        | openssl      | this product includes software developed by the openssl project for use in the openssl toolkit
cc0-1.0        | waives       | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
cc0-1.0        | waived       | has waived all copyright and related or neighboring rights to
cc-by          | creative     | this work is licensed under (a|the) creative commons attribution( [0-9] 0)?( international| unported)? license
cc-by-sa       | creative     | this work is licensed under (a|the) creative commons attribution share ?alike( [0-9] 0)?( international| unported)? license
cc-by-nc       | creative     | this work is licensed under (a|the) creative commons attribution non ?commercial( [0-9] 0)?( international| unported)? license
cc-by-nd       | creative     | this work is licensed under (a|the) creative commons attribution no ?deriv(ative)?s( works)?( [0-9] 0)?( international| unported)? license
cc-by-nc-sa    | creative     | this work is licensed under (a|the) creative commons attribution non ?commercial share ?alike( [0-9] 0)?( international| unported)? license
cc-by-nc-nd    | creative     | this work is licensed under (a|the) creative commons attribution non ?commercial no ?deriv(ative)?s( [0-9] 0)?( international| unported)? license
public-domain  | domain       | (is|are|been|hereby) (placed|released|dedicated) (in|into|to) the public domain
odbl-1.0       | database     | this .{1,80}is made available under the open database license
odc-by-1.0     | attribution  | this .{1,80}is made available under the open data commons attribution license
bsl-1.1        | production   | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
sspl-1.0       | service      | if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available
elastic-2.0    | hosted       | you may not provide the software to third parties as a hosted or managed service where the service provides users with access to any substantial set of the features
commons-clause | sell         | the grant of rights under the license will not include and the license does not grant to you the right to sell the software
proprietary    | reserved     | (confidential|proprietary) .{0,120}all rights reserved .{0,60}(unauthori[sz]ed|reproduction|disclosure|use) .{0,80}prohibited
"""

#: Names of licences.  From each come four rules: the name, the name in a notice, an SPDX tag and a web address.
NAMES = """
gpl-1.0        | general    | (gnu )?general public license (version |v ?)?1( 0)?
gpl-2.0        | general    | (gnu )?general public license (version |v ?)?2( 0)?
gpl-3.0        | general    | (gnu )?general public license (version |v ?)?3( 0)?
gpl-2.0        | gplv2      | gplv2
gpl-3.0        | gplv3      | gplv3
gpl-2.0        | gpl        | (gnu )?gpl (version |v ?)?2( 0)?
gpl-3.0        | gpl        | (gnu )?gpl (version |v ?)?3( 0)?
gpl            | gpl        | gnu gpl
lgpl-2.0       | library    | (gnu )?library general public license( (version |v ?)?2( 0)?)?
lgpl-2.1       | lesser     | (gnu )?lesser general public license (version |v ?)?2 1
lgpl-3.0       | lesser     | (gnu )?lesser general public license (version |v ?)?3( 0)?
lgpl           | lesser     | (gnu )?lesser general public license
lgpl           | lgpl       | (gnu )?lgpl
lgpl-2.1       | lgpl       | (gnu )?lgpl (version |v ?)?2 1
lgpl-3.0       | lgpl       | (gnu )?lgpl (version |v ?)?3( 0)?
agpl-3.0       | affero     | (gnu )?affero general public license( (version |v ?)?3( 0)?)?
agpl-3.0       | agpl       | (gnu )?agpl( (version |v ?)?3( 0)?)?
gfdl-1.3       | documentation | (gnu )?free documentation license( version)? 1 3
gfdl-1.2       | documentation | (gnu )?free documentation license( version)? 1 2
gfdl           | documentation | gnu free documentation license
apache-2.0     | apache     | apache (software )?license (version |v ?)?2( 0)?
apache-1.1     | apache     | apache (software )?license (version |v ?)?1 1
apache-1.0     | apache     | apache (software )?license (version |v ?)?1 0
apache-2.0     | apache     | apache 2( 0)?
mit            | mit        | (the )?(expat )?mit license
mit            | expat      | expat license
mit-0          | attribution | mit no attribution
x11            | x11        | x11 license
isc            | isc        | isc license
0bsd           | bsd        | (zero clause|0 clause) bsd license
bsd-2-clause   | bsd        | (simplified bsd|2 clause bsd|bsd 2 clause) license
bsd-2-clause   | freebsd    | freebsd license
bsd-3-clause   | bsd        | (new bsd|modified bsd|revised bsd|3 clause bsd|bsd 3 clause) license
bsd-4-clause   | bsd        | (original bsd|4 clause bsd|bsd 4 clause) license
bsd            | bsd        | bsd license
mpl-1.0        | mozilla    | mozilla public license (version |v ?)?1 0
mpl-1.1        | mozilla    | mozilla public license (version |v ?)?1 1
mpl-2.0        | mozilla    | mozilla public license (version |v ?)?2 0
mpl            | mozilla    | mozilla public license
epl-1.0        | eclipse    | eclipse public license (version |v ?)?1 0
epl-2.0        | eclipse    | eclipse public license (version |v ?)?2 0
epl            | eclipse    | eclipse public license
cddl-1.0       | cddl       | cddl( (version |v ?)?1( 0)?)?
cddl-1.1       | cddl       | cddl (version |v ?)?1 1
cpl-1.0        | common     | common public license( (version |v ?)?1 0)?
eupl-1.2       | european   | european union public licen[cs]e( (version |v ?)?1 2)?
eupl-1.1       | european   | european union public licen[cs]e (version |v ?)?1 1
artistic-1.0   | artistic   | artistic license( 1 0)?
artistic-2.0   | artistic   | artistic license 2 0
bsl-1.0        | boost      | boost software license( (version |v ?)?1 0)?
bsl-1.1        | business   | business source license( 1 1)?
sspl-1.0       | server     | server side public license
elastic-2.0    | elastic    | elastic license( 2 0)?
zlib           | zlib       | zlib( libpng)? license
unlicense      | unlicense  | (the )?unlicense
wtfpl          | wtfpl      | wtfpl
ms-pl          | microsoft  | microsoft public license
ms-rl          | microsoft  | microsoft reciprocal license
python-2.0     | python     | python software foundation license( version 2)?
python-2.0     | psf        | psf license( version 2)?
ruby           | ruby       | ruby license
php-3.01       | php        | php license( version)?( 3 0?1)?
openssl        | openssl    | openssl license
postgresql     | postgresql | postgresql license
ncsa           | ncsa       | (university of illinois )?ncsa open source license
ofl-1.1        | font       | (sil )?open font license( (version |v ?)?1 1)?
cecill-2.1     | cecill     | cecill( free software license agreement)?( (version |v ?)?2 1)?
osl-3.0        | open       | open software license( (version |v ?)?3 0)?
afl-3.0        | academic   | academic free license( (version |v ?)?3 0)?
mulanpsl-2.0   | mulan      | mulan (permissive software license|psl)( v2| 2)?
odbl-1.0       | database   | open (data commons open )?database license( odbl)?( (version |v ?)?1 0)?
pddl-1.0       | domain     | (open data commons )?public domain dedication and license
odc-by-1.0     | commons    | open data commons attribution license
cc0-1.0        | cc0        | cc0( 1 0)?( universal)?
cc-by-sa       | cc         | cc by sa
cc-by-nc       | cc         | cc by nc
cc-by-nd       | cc         | cc by nd
cc-by-nc-sa    | cc         | cc by nc sa
cc-by-nc-nd    | cc         | cc by nc nd
cc-by-1.0      | cc         | cc by 1 0
cc-by-2.0      | cc         | cc by 2 [05]
cc-by-3.0      | cc         | cc by 3 0
cc-by-4.0      | cc         | cc by 4 0
cc-by-sa-3.0   | cc         | cc by sa 3 0
cc-by-sa-4.0   | cc         | cc by sa 4 0
cc-by-nc-3.0   | cc         | cc by nc 3 0
cc-by-nc-4.0   | cc         | cc by nc 4 0
cc-by-nd-4.0   | cc         | cc by nd 4 0
cc-by-nc-sa-4.0 | cc        | cc by nc sa 4 0
cc-by-nc-nd-4.0 | cc        | cc by nc nd 4 0
cc-by          | commons    | creative commons attribution( license)?
cc-by-sa       | commons    | creative commons attribution share ?alike( license)?
cc-by-nc       | commons    | creative commons attribution non ?commercial( license)?
openrail       | openrail   | (creative ml |bigscience )?openrail( m)?( license)?
"""

#: Web addresses of licence texts, without the scheme.
ADDRESSES = """
apache-2.0     | apache     | apache org licenses license 2 0
gpl            | gnu        | gnu org (copyleft|licenses) gpl
gpl-2.0        | gnu        | gnu org licenses (old licenses )?gpl 2 0
gpl-3.0        | gnu        | gnu org licenses gpl 3 0
lgpl           | gnu        | gnu org (copyleft|licenses) lgpl
agpl-3.0       | gnu        | gnu org licenses agpl( 3 0)?
mpl-2.0        | mozilla    | mozilla org mpl 2 0
mit            | opensource | opensource org licenses? mit
bsd-3-clause   | opensource | opensource org licenses? bsd 3 clause
bsd-2-clause   | opensource | opensource org licenses? bsd 2 clause
cc0-1.0        | creativecommons | creativecommons org publicdomain zero 1 0
cc-by          | creativecommons | creativecommons org licenses by [0-9] [0-9]
cc-by-sa       | creativecommons | creativecommons org licenses by sa [0-9] [0-9]
cc-by-nc       | creativecommons | creativecommons org licenses by nc [0-9] [0-9]
cc-by-nd       | creativecommons | creativecommons org licenses by nd [0-9] [0-9]
cc-by-nc-sa    | creativecommons | creativecommons org licenses by nc sa [0-9] [0-9]
cc-by-nc-nd    | creativecommons | creativecommons org licenses by nc nd [0-9] [0-9]
odbl-1.0       | opendatacommons | opendatacommons org licenses odbl
unlicense      | unlicense  | unlicense org
"""

_NOTICE = "(licensed|released|distributed|available|published|provided|covered|licence|license) (under|by|is)( the)?( terms of)?( the)?( conditions of the)? "


def _rows(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split("|", 2)] for line in table.strip().splitlines()]


def default_rules() -> list[Rule]:
    """All signatures, in order: of equal matches the first stays."""
    labels = list(dict.fromkeys(row[0] for row in _rows(TEXTS) + _rows(NAMES)))
    tags = [
        Rule(label, "spdx", f"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}", 0, 0.99) for label in labels
    ]
    return (
        [Rule(*row, rank=4, confidence=0.6, always=True) for row in _rows(PHRASES)]
        + tags
        + [Rule(*row, rank=1, confidence=0.95) for row in _rows(TEXTS)]
        + [Rule(*row, rank=2, confidence=0.9) for row in _rows(ADDRESSES)]
        + [Rule(label, keyword, f"{_NOTICE}({name})", 3, 0.9) for label, keyword, name in _rows(NAMES)]
        + [Rule(*row, rank=4, confidence=0.6) for row in _rows(NAMES)]
    )
