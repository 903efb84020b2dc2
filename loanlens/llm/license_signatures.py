"""Signatures of software and content licenses, most telling first.

They are matched against texts in lower case whose words are joined by single spaces, punctuation being left
out: "Apache-2.0" reads "apache 2 0". Each line has a label, a keyword without which the pattern can't match, and
the pattern. Of lines that match the same words, the first counts.
"""

from __future__ import annotations

# Identifiers of the SPDX license list, as they stand in source file headers and package metadata.
SPDX_IDENTIFIERS = """
0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later AGPL-3.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0
BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause-Patent BSD-2-Clause BSD-3-Clause-Clear BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1
CC0-1.0 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-ND-3.0
CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-3.0 CC-BY-4.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0
CPL-1.0 ECL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 FTL GFDL-1.2 GFDL-1.3-or-later GFDL-1.3 GPL-1.0 GPL-2.0-only
GPL-2.0-or-later GPL-2.0 GPL-3.0-only GPL-3.0-or-later GPL-3.0 HPND ICU IPL-1.0 ISC LGPL-2.0 LGPL-2.1-only LGPL-2.1-or-later
LGPL-2.1 LGPL-3.0-only LGPL-3.0-or-later LGPL-3.0 LPPL-1.3c MIT-0 MIT MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0
OFL-1.1 OpenSSL OSL-3.0 PDDL-1.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby SSPL-1.0 Unicode-3.0 Unlicense UPL-1.0
Vim W3C WTFPL X11 Zlib ZPL-2.1
""".split()

# label | keyword | pattern, by family.
NOTICES = """
agpl-3.0-or-later | affero | gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0 | affero | gnu affero general public license(?: as published by the free software foundation)? ?(?:v|version) ?3(?: 0)?
agpl-3.0 | agpl | agpl ?(?:v|version)? ?3(?: 0)?
agpl | affero | (?:gnu )?affero general public license
lgpl-2.1-or-later | lesser | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-3.0-or-later | lesser | gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.1 | lesser | gnu lesser general public license(?: as published by the free software foundation)? ?(?:v|version) ?2 1
lgpl-3.0 | lesser | gnu lesser general public license(?: as published by the free software foundation)? ?(?:v|version) ?3(?: 0)?
lgpl-2.0 | library general | gnu library general public license(?: as published by the free software foundation)?(?: either)?(?: version 2(?: 0)?)?
lgpl-2.1 | lgpl | lgpl ?(?:v|version)? ?2 1
lgpl-3.0 | lgpl | lgpl ?(?:v|version)? ?3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public license
gpl-2.0-or-later | general public license | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | general public license | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-3.0-or-later | general public license | gnu general public license(?: v| version)? ?3(?: 0)? or (?:any )?later
gpl-2.0-or-later | general public license | gnu general public license(?: v| version)? ?2(?: 0)? or (?:any )?later
gpl-2.0 | general public license | gnu general public license(?: as published by the free software foundation)? ?(?:v|version) ?2(?: 0)?
gpl-3.0 | general public license | gnu general public license(?: as published by the free software foundation)? ?(?:v|version) ?3(?: 0)?
gpl-3.0 | general public license | gnu general public license gpl ?(?:v|version)? ?3(?: 0)?
gpl-2.0 | general public license | gnu general public license gpl ?(?:v|version)? ?2(?: 0)?
gpl-3.0 | general public license | version 3(?: 0)? of the gnu general public license
gpl-2.0 | general public license | version 2(?: 0)? of the gnu general public license
gpl-2.0 | gpl | (?:gnu )?gpl ?(?:v|version)? ?2(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl ?(?:v|version)? ?3(?: 0)?
gpl-3.0 | gnu org | gnu org licenses gpl 3 0
gpl-2.0 | gnu org | gnu org licenses (?:old licenses )?gpl 2 0
lgpl-2.1 | gnu org | gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 | gnu org | gnu org licenses lgpl 3 0
agpl-3.0 | gnu org | gnu org licenses agpl 3 0
gpl | general public license | under the terms of the gnu general public license
gpl | gpl | (?:released|licensed|distributed|available) under the (?:gnu )?gpl
gfdl-1.2 | free documentation | gnu free documentation license version 1 2
gfdl-1.3 | free documentation | gnu free documentation license version 1 3
gfdl | free documentation | gnu free documentation license
gpl-classpath-exception | classpath | classpath exception
apache-2.0 | apache license | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | apache | apache (?:software )?license ?(?:v|version)? ?2(?: 0)?
apache-1.1 | apache | apache (?:software )?license ?(?:v|version)? ?1 1
apache-1.0 | apache | apache (?:software )?license ?(?:v|version)? ?1 0
apache-2.0 | apache org | apache org licenses license 2 0
apache-2.0 | apache | apache 2 0 license
apache-2.0 | asl | asl 2 0
apache-2.0 | contributor license agreements | licensed to the apache software foundation asf under one or more contributor license agreements
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
x11 | x consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
mit | opensource org | opensource org licenses mit(?: license)?
mit | mit | (?:released|licensed|distributed|available) under the (?:terms of the )?mit (?:license|licence)
mit | expat | expat licen[cs]e
mit | mit | the mit licen[cs]e(?: mit)?
mit-0 | mit no attribution | mit no attribution
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause | neither the name | neither the name of .{1,80}? nor the names of its contributors may be used to endorse or promote products derived from this software
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-2-clause | bsd | (?:simplified|freebsd) bsd licen[cs]e
bsd-2-clause | bsd | (?:2|two) clause bsd(?: licen[cs]e)?
bsd-2-clause | bsd | bsd 2 clause(?: licen[cs]e)?
bsd-3-clause | bsd | (?:3|three) clause bsd(?: licen[cs]e)?
bsd-3-clause | bsd | bsd 3 clause(?: licen[cs]e)?
bsd-3-clause | bsd | (?:new|modified|revised) bsd licen[cs]e
bsd-4-clause | bsd | (?:original|old) bsd licen[cs]e
bsd-4-clause | bsd | bsd 4 clause(?: licen[cs]e)?
0bsd | zero clause | (?:bsd )?zero clause(?: bsd)?(?: licen[cs]e)?
bsd | bsd | bsd (?:style )?licen[cs]e
isc | permission to use copy modify | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd | permission to use copy modify | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
isc | isc license | (?:the )?isc license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | mozilla | mozilla public license ?(?:v|version)? ?2(?: 0)?
mpl-1.1 | mozilla | mozilla public license ?(?:v|version)? ?1 1
mpl-1.0 | mozilla | mozilla public license ?(?:v|version)? ?1 0
mpl-2.0 | mozilla org | mozilla org mpl 2 0
mpl | mozilla | mozilla public license
mpl-2.0 | mpl | mpl ?(?:v|version)? ?2(?: 0)?
epl-1.0 | eclipse | eclipse public license ?(?:v|version)? ?1(?: 0)?
epl-2.0 | eclipse | eclipse public license ?(?:v|version)? ?2(?: 0)?
epl | eclipse | eclipse public license
edl-1.0 | eclipse | eclipse distribution license(?: v 1 0)?
cddl-1.1 | common development | common development and distribution license(?: cddl)? ?(?:v|version)? ?1 1
cddl-1.0 | common development | common development and distribution license(?: cddl)?(?: ?(?:v|version)? ?1 0)?
cpl-1.0 | common public license | common public license(?: version 1 0)?
ipl-1.0 | ibm public license | ibm public license(?: version 1 0)?
cpal-1.0 | common public attribution | common public attribution license(?: version 1 0)?
eupl-1.2 | european union public | european union public licen[cs]e(?: eupl)? ?(?:v|version)? ?1 2
eupl-1.1 | european union public | european union public licen[cs]e(?: eupl)? ?(?:v|version)? ?1 1
eupl | european union public | european union public licen[cs]e
cecill-b | cecill | cecill b(?: license)?
cecill-c | cecill | cecill c(?: license)?
cecill-2.1 | cecill | cecill(?: free software license agreement)? (?:v|version)? ?2 1
cecill | cecill | cecill(?: free software)? license
cc-by-nc-nd-4.0 | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)? 4 0(?: international)?(?: public)?(?: license)?
cc-by-nc-nd-3.0 | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)? 3 0(?: unported)?(?: license)?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?
cc-by-nc-sa-4.0 | creative commons | creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: public)?(?: license)?
cc-by-nc-sa-3.0 | creative commons | creative commons attribution non ?commercial share ?alike 3 0(?: unported)?(?: license)?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc-4.0 | creative commons | creative commons attribution non ?commercial 4 0(?: international)?(?: public)?(?: license)?
cc-by-nc-3.0 | creative commons | creative commons attribution non ?commercial 3 0(?: unported)?(?: license)?
cc-by-nc | creative commons | creative commons attribution non ?commercial
cc-by-nd-4.0 | creative commons | creative commons attribution no ?deriv(?:ative)?s(?: works)? 4 0(?: international)?(?: public)?(?: license)?
cc-by-nd-3.0 | creative commons | creative commons attribution no ?deriv(?:ative)?s(?: works)? 3 0(?: unported)?(?: license)?
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s(?: works)?
cc-by-sa-4.0 | creative commons | creative commons attribution share ?alike 4 0(?: international)?(?: public)?(?: license)?
cc-by-sa-3.0 | creative commons | creative commons attribution share ?alike 3 0(?: unported)?(?: license)?
cc-by-sa | creative commons | creative commons attribution share ?alike
cc-by-4.0 | creative commons | creative commons attribution 4 0(?: international)?(?: public)?(?: license)?
cc-by-3.0 | creative commons | creative commons attribution 3 0(?: unported)?(?: license)?
cc-by-2.0 | creative commons | creative commons attribution 2 0(?: generic)?(?: license)?
cc-by | creative commons | creative commons attribution(?: license)?
cc-by-nc-nd-4.0 | creativecommons org | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | creativecommons org | creativecommons org licenses by nc nd 3 0
cc-by-nc-sa-4.0 | creativecommons org | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | creativecommons org | creativecommons org licenses by nc sa 3 0
cc-by-nc-4.0 | creativecommons org | creativecommons org licenses by nc 4 0
cc-by-nc-3.0 | creativecommons org | creativecommons org licenses by nc 3 0
cc-by-nd-4.0 | creativecommons org | creativecommons org licenses by nd 4 0
cc-by-nd-3.0 | creativecommons org | creativecommons org licenses by nd 3 0
cc-by-sa-4.0 | creativecommons org | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons org | creativecommons org licenses by sa 3 0
cc-by-4.0 | creativecommons org | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons org | creativecommons org licenses by 3 0
cc0-1.0 | creativecommons org | creativecommons org publicdomain zero 1 0
public-domain | creativecommons org | creativecommons org publicdomain mark 1 0
cc-by-nc-nd-4.0 | cc by | cc by nc nd 4 0
cc-by-nc-nd | cc by | cc by nc nd
cc-by-nc-sa-4.0 | cc by | cc by nc sa 4 0
cc-by-nc-sa | cc by | cc by nc sa
cc-by-nc-4.0 | cc by | cc by nc 4 0
cc-by-nc-3.0 | cc by | cc by nc 3 0
cc-by-nc | cc by | cc by nc
cc-by-nd-4.0 | cc by | cc by nd 4 0
cc-by-nd | cc by | cc by nd
cc-by-sa-4.0 | cc by | cc by sa 4 0
cc-by-sa-3.0 | cc by | cc by sa 3 0
cc-by-sa | cc by | cc by sa
cc-by-4.0 | cc by | cc by 4 0
cc-by-3.0 | cc by | cc by 3 0
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0 | creative commons zero | creative commons zero(?: v 1 0)?(?: universal)?
creative-commons | creative commons | creative commons licen[cs]e
unlicense | public domain | this is free and unencumbered software released into the public domain
unlicense | unlicense | (?:the )?unlicense
public-domain | public domain | (?:is|are|placed|released|dedicated) (?:hereby )?(?:in|into|to) the public domain
wtfpl | do what the | do what the fuck you want to public license
wtfpl | wtfpl | wtfpl
zlib | altered source versions | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib | zlib | zlib (?:libpng )?licen[cs]e
bsl-1.0 | boost | boost software license(?: version)?(?: 1 0)?
busl-1.1 | business source | business source license(?: version)?(?: 1 1)?
sspl-1.0 | server side public | server side public license(?: version 1)?
elastic-2.0 | elastic license | elastic license(?: v| version)? ?(?:2 0|2)?
artistic-2.0 | artistic | artistic license(?: version)? 2 0
artistic-1.0 | artistic | artistic license(?: version)? 1 0
artistic | artistic | (?:the )?(?:perl )?artistic license
osl-3.0 | open software license | open software license ?(?:v|version)? ?3 0
afl-3.0 | academic free | academic free license ?(?:v|version)? ?3 0
ecl-2.0 | educational community | educational community license(?: version)?(?: 2 0)?
ms-pl | microsoft public | microsoft public license(?: ms pl)?
ms-rl | microsoft reciprocal | microsoft reciprocal license(?: ms rl)?
psf-2.0 | python software foundation | python software foundation license(?: version 2)?
php-3.01 | php license | (?:the )?php license(?: version 3 01)?
postgresql | postgresql | (?:the )?postgresql licen[cs]e
ruby | ruby license | (?:the )?ruby license
openssl | openssl | openssl license
ncsa | university of illinois | university of illinois ncsa open source license
upl-1.0 | universal permissive | universal permissive license(?: v 1 0)?
apsl-2.0 | apple public source | apple public source license(?: version)?(?: 2 0)?
mulanpsl-2.0 | mulan | mulan (?:permissive software license|psl) ?v? ?2
ofl-1.1 | open font | sil open font license(?: version)?(?: 1 1)?
ofl-1.1 | ofl | ofl 1 1
lppl-1.3c | latex project | latex project public license(?: version 1 3c?)?
w3c | w3c software | w3c software (?:notice and|and document) (?:notice and )?license
unicode-3.0 | unicode | unicode license(?: agreement)?(?: v3)?
icu | icu license | icu license
odbl-1.0 | open database | open (?:data commons open )?database license(?: odbl)?(?: v 1 0)?
odc-by-1.0 | open data commons | open data commons attribution license(?: v 1 0)?
pddl-1.0 | public domain dedication | public domain dedication and license(?: v 1 0)?
ogl-uk-3.0 | open government | open government licen[cs]e(?: v| version)? ?3 0
ogl-uk | open government | open government licen[cs]e
openrail | rail | (?:bigscience |creativeml )?(?:bigcode )?open ?rail(?: m)?(?: license)?
llama | llama | llama ?[0-9]* ?[0-9]* community license(?: agreement)?
all-rights-reserved | all rights reserved | all rights reserved
proprietary | proprietary | (?:proprietary and confidential|confidential and proprietary)
proprietary | unauthorized copying | unauthorized copying of this (?:file|software|document) via any medium is strictly prohibited
non-commercial | non commercial | for (?:personal and )?non commercial (?:use|purposes) only
"""


def spdx_words(identifier: str) -> str:
    """An identifier as it reads once punctuation is left out."""
    return identifier.lower().replace("-", " ").replace(".", " ")


def signatures() -> list[tuple[str, str, str]]:
    """(label, keyword, pattern) of every rule, in order of priority: identifiers in tags, then notices."""
    tags = [(i.lower(), "spdx license identifier", f"spdx license identifier {spdx_words(i)}") for i in SPDX_IDENTIFIERS]
    return tags + [tuple(part.strip() for part in line.split("|", 2)) for line in NOTICES.strip().splitlines()]
