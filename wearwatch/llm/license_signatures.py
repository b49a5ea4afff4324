"""License detection signatures, defined as regular expressions over normalized text.

Normalized text is lowercased, with words separated by single spaces and punctuation removed, so "GPL-3.0" becomes
``gpl 3 0``. Each table row contains a label and a pattern. The single uppercase word is the rule's keyword: every match
contains it, and the rule is only evaluated on texts that do too. Rules are listed in priority order. The label ``-``
marks a suppression rule, which reports no license and only suppresses overlapping matches.
"""

import re
from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule. Its ``priority``, from 1 to 100, also serves as the match confidence."""

    label: str | None
    keyword: str
    pattern: str
    priority: int


def parse_signatures(priority: int, table: str) -> list[Signature]:
    signatures = []
    for line in table.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        (keyword,) = re.findall(r"\b\d*[A-Z][A-Z0-9]*\b", pattern)
        signatures.append(
            Signature(
                None if label == "-" else label,
                keyword.lower(),
                pattern.lower(),
                priority,
            )
        )
    return signatures


_SPDX_TAGS = """
    mit             SPDX license identifier (mit|x11)( 0)?
    apache          SPDX license identifier apache [12] [01]
    gpl             SPDX license identifier gpl [123] 0( only| or later)?
    lgpl            SPDX license identifier lgpl [23] [01]( only| or later)?
    agpl            SPDX license identifier agpl [13] 0( only| or later)?
    gfdl            SPDX license identifier gfdl 1 [123]( no)?( invariants)?( only| or later)?
    bsd             SPDX license identifier (0bsd|bsd [1-4] clause( clear| patent)?)
    isc             SPDX license identifier isc
    mpl             SPDX license identifier mpl [12] [01]
    epl             SPDX license identifier epl [12] 0
    eupl            SPDX license identifier eupl 1 [012]
    cddl            SPDX license identifier cddl 1 [01]
    boost           SPDX license identifier bsl 1 0
    busl            SPDX license identifier busl 1 1
    zlib            SPDX license identifier zlib
    unlicense       SPDX license identifier unlicense
    artistic        SPDX license identifier artistic [12] 0( perl)?
    cc0             SPDX license identifier cc0 1 0
    ofl             SPDX license identifier ofl 1 [01]
    python          SPDX license identifier (python|psf) 2 0
"""

_NEGATIONS = """
    -               (not|never|no longer) LICENSED under (the )?([^ ]+ ){0,4}?(licen[cs]e|[al]?gpl(v[23])?|mit|bsd)
    -               (not|never|no longer) RELEASED under (the )?([^ ]+ ){0,4}?(licen[cs]e|[al]?gpl(v[23])?|mit|bsd)
    -               (not|never) COVERED by (the )?([^ ]+ ){0,4}?(licen[cs]e|[al]?gpl(v[23])?)
    -               INCOMPATIBLE with (the )?([^ ]+ ){0,4}?(licen[cs]e|[al]?gpl(v[23])?)
    -               [al]?gpl COMPATIBLE
    -               not (yet )?in the public DOMAIN
"""

_LICENSE_TEXTS = """
    mit             permission is HEREBY granted free of charge to any person obtaining a copy of this software
    mit             this permission notice shall be included in all copies or SUBSTANTIAL portions of the software
    mit             to deal in the software without RESTRICTION including without limitation the rights
    apache          licensed under the APACHE licen[cs]e version 2 0
    apache          licensed to the APACHE software foundation( asf)? under one or more contributor license agreements
    apache          includes software developed (at|by) the APACHE software foundation
    apache          terms and conditions for use REPRODUCTION and distribution 1 definitions
    gpl             under the terms of the GNU general public licen[cs]e
    gpl             received a copy of the GNU general public licen[cs]e
    gpl             general public licen[cs]e is a free COPYLEFT licen[cs]e for software and other kinds of works the
    lgpl            under the terms of the GNU (lesser|library) general public licen[cs]e
    lgpl            received a copy of the GNU (lesser|library) general public licen[cs]e
    agpl            under the terms of the gnu AFFERO general public licen[cs]e
    agpl            ensure COOPERATION with the community in the case of network server software
    gfdl            modify this document under the terms of the GNU free documentation licen[cs]e
    gfdl            with no INVARIANT sections (with )?no front cover texts
    bsd             REDISTRIBUTION and use in source and binary forms with or without modification are permitted
    bsd             REDISTRIBUTIONS of source code must retain the above copyright notice
    bsd             REDISTRIBUTIONS in binary form must reproduce the above copyright notice
    bsd             all ADVERTISING materials mentioning features or use of this software must display
    isc             distribute this software for any purpose with or without fee is HEREBY granted provided that
    mpl             source code form is subject to the terms of the MOZILLA public licen[cs]e
    mpl             if a copy of the MPL was not distributed with this file
    mpl             contents of this file are subject to the MOZILLA public licen[cs]e
    epl             made available under the terms of the ECLIPSE public licen[cs]e
    epl             accompanying program is provided under the terms of this ECLIPSE public licen[cs]e
    eupl            approved by the european commission (– )?subsequent versions of the EUPL
    cddl            CDDL header (start|end)
    boost           permission is HEREBY granted free of charge to any person or organization obtaining a copy
    boost           distributed under the BOOST software licen[cs]e
    zlib            origin of this software must not be MISREPRESENTED you must not claim
    zlib            altered source versions must be PLAINLY marked as such
    unlicense       free and UNENCUMBERED software released into the public domain
    unlicense       we intend this dedication to be an overt act of RELINQUISHMENT
    cc0             (has|have) WAIVED all copyright and related or neighbou?ring rights
    cc0             DEDICATED all copyright and related and neighbou?ring rights to this [^ ]+ to the public domain
    artistic        under the same terms as (the )?PERL (5 )?(programming language system )?itself
    ofl             this font software is licensed under the SIL open font licen[cs]e
    ofl             with reserved FONT names?
    python          agreement is between the PYTHON software foundation
    postgresql      for any purpose without fee and without a written agreement is HEREBY granted
    beerware        you think this stuff is worth it you can buy me a BEER in return
    json            the software shall be used for good not EVIL
    openssl         includes software developed by the OPENSSL project
    php             this source file is subject to version [0-9] [0-9]+ of the PHP licen[cs]e
    lppl            may be distributed and or modified under the conditions of the LATEX project public licen[cs]e
    ncsa            to deal with the software without RESTRICTION including without limitation the rights
    blessing        in place of a legal notice here is a BLESSING
    elastic         may not provide the software to third parties as a HOSTED or managed service
    busl            effective on the change date or the fourth ANNIVERSARY of the first publicly available distribution
    fsfap           are permitted in any medium without ROYALTY provided the copyright notice and this notice
    ogl             contains public SECTOR information licensed under the open government licen[cs]e
    proprietary     UNAUTHORIZED copying of this (file|software|document)( via any medium)? is strictly prohibited
    proprietary     no part of this (publication|book|work|document|website) may be REPRODUCED
    proprietary     may not be published broadcast REWRITTEN or redistributed
"""

_LICENSE_URLS = """
    mit             OPENSOURCE org licenses? mit( license)?
    mit             CHOOSEALICENSE com licenses mit
    apache          APACHE org licenses license [12] [01]
    apache          OPENSOURCE org licenses? apache 2 0
    gpl             GNU org (licenses|copyleft) (old licenses )?gpl
    lgpl            GNU org (licenses|copyleft) (old licenses )?(lgpl|lesser)
    agpl            GNU org licenses agpl
    gfdl            GNU org (licenses|copyleft) (old licenses )?fdl
    bsd             OPENSOURCE org licenses? bsd( [23] clause| license)?
    isc             OPENSOURCE org licenses? isc
    mpl             MOZILLA org (en us )?mpl
    epl             ECLIPSE org legal epl
    edl             ECLIPSE org org documents edl
    eupl            JOINUP ec europa eu ([^ ]+ ){0,3}eupl
    boost           BOOST org license 1 0 txt
    unlicense       UNLICENSE org
    wtfpl           WTFPL net
    ofl             scripts SIL org ofl
    ofl             OPENFONTLICENSE org
    artistic        PERLFOUNDATION org artistic license
    cc0             CREATIVECOMMONS org publicdomain zero
    public-domain   CREATIVECOMMONS org publicdomain mark
    cc-by           CREATIVECOMMONS org licenses by [1-4] [05]
    cc-by-sa        CREATIVECOMMONS org licenses by sa
    cc-by-nd        CREATIVECOMMONS org licenses by nd
    cc-by-nc        CREATIVECOMMONS org licenses by nc
    cc-by-nc-sa     CREATIVECOMMONS org licenses by nc sa
    cc-by-nc-nd     CREATIVECOMMONS org licenses by (nc nd|nd nc)
    odbl            OPENDATACOMMONS org licenses odbl
    odc-by          OPENDATACOMMONS org licenses by
    pddl            OPENDATACOMMONS org licenses pddl
    ogl             NATIONALARCHIVES gov uk doc open government licence
    cecill          CECILL info
    mulan           COSCL org cn mulanpsl2?
"""

_FULL_NAMES = """
    mit             MIT (x11 |expat )?licen[cs]e
    mit             MIT no attribution
    mit             EXPAT licen[cs]e
    mit             X11 licen[cs]e
    mit             (licence|licencia|licenza|licença) MIT
    mit             unter der MIT lizenz
    apache          APACHE (software |public )?licen[cs]e( (version |v ?)?[12] [01])?
    apache          APACHE v?2( 0)? licen[cs]e
    apache          (licence|licencia|licenza|licença) APACHE
    apache          APACHE lizenz
    gpl             (gnu )?GENERAL public licen[cs]e( (version |v ?)?[123]( 0)?)?
    gpl             GNU public licen[cs]e
    gpl             licence PUBLIQUE générale( gnu)?
    gpl             LICENCIA pública general( de gnu)?
    gpl             allgemeinen? öffentlichen? GNU lizenz
    lgpl            (gnu )?LESSER (gnu )?(general )?public licen[cs]e( (version |v ?)?[23]( [01])?)?
    lgpl            (gnu )?LIBRARY general public licen[cs]e( (version |v ?)?2( 0)?)?
    lgpl            licence PUBLIQUE générale (gnu )?(limitée|amoindrie)
    lgpl            LICENCIA pública general (reducida|menor)
    agpl            (gnu )?AFFERO (gnu )?((general )?public licen[cs]e|gpl)( (version |v ?)?[13]( 0)?)?
    gfdl            (gnu )?free DOCUMENTATION licen[cs]e
    gfdl            GNU lizenz für freie dokumentation
    gfdl            licence de DOCUMENTATION libre
    gfdl            LICENCIA de documentación libre
    bsd             (new |revised |modified |simplified |original )?BSD (style )?licen[cs]e
    bsd             ([0234]|zero|two|three|four) clause BSD( licen[cs]e)?
    bsd             BSD ([0234]|zero|two|three|four) clause( licen[cs]e)?
    bsd             FREEBSD licen[cs]e
    bsd             (licence|licencia|licenza|licença) BSD
    isc             ISC licen[cs]e
    mpl             MOZILLA public licen[cs]e
    npl             NETSCAPE public licen[cs]e
    epl             ECLIPSE public licen[cs]e
    edl             ECLIPSE distribution licen[cs]e
    cpl             COMMON public licen[cs]e
    cpal            common public ATTRIBUTION licen[cs]e
    ipl             IBM public licen[cs]e
    eupl            EUROPEAN union public licen[cs]e
    cddl            common development and DISTRIBUTION licen[cs]e
    boost           BOOST software licen[cs]e
    zlib            ZLIB (libpng )?licen[cs]e
    unlicense       the UNLICENSE
    artistic        (perl |clarified )?ARTISTIC licen[cs]e (version |v ?)?[12]( 0)?
    afl             ACADEMIC free licen[cs]e
    osl             open SOFTWARE licen[cs]e (version |v ?)?[123]
    ecl             EDUCATIONAL community licen[cs]e
    ms-pl           MICROSOFT public licen[cs]e
    ms-rl           microsoft RECIPROCAL licen[cs]e
    apsl            APPLE public source licen[cs]e
    upl             universal PERMISSIVE licen[cs]e
    ofl             (sil )?open FONT licen[cs]e
    python          PYTHON software foundation licen[cs]e
    php             PHP licen[cs]e
    ruby            RUBY (s )?licen[cs]e
    vim             VIM licen[cs]e
    postgresql      POSTGRESQL licen[cs]e
    openssl         OPENSSL licen[cs]e
    ncsa            (university of illinois )?NCSA open source licen[cs]e
    lppl            LATEX project public licen[cs]e
    zpl             ZOPE public licen[cs]e
    sleepycat       SLEEPYCAT (public )?licen[cs]e
    w3c             W3C (software |document )(and document )?(notice and )?licen[cs]e
    unicode         UNICODE (inc )?licen[cs]e( agreement| v3)?
    cecill          licence CECILL( [bc])?
    mulan           MULAN (permissive software licen[cs]e|psl)
    blue-oak        blue OAK model licen[cs]e
    sspl            SERVER side public licen[cs]e
    busl            BUSINESS source licen[cs]e
    fsl             FUNCTIONAL source licen[cs]e
    elastic         ELASTIC licen[cs]e
    polyform        POLYFORM (noncommercial|shield|strict|perimeter|small business|free trial)
    commons-clause  COMMONS clause
    hippocratic     HIPPOCRATIC licen[cs]e
    rail            RESPONSIBLE ai licen[cs]e
    odbl            open DATABASE licen[cs]e
    odc-by          open data COMMONS attribution licen[cs]e
    pddl            public domain DEDICATION and licen[cs]e
    cdla            COMMUNITY data licen[cs]e agreement
    ogl             open GOVERNMENT licen[cs]e
    etalab          licence OUVERTE( open licence| etalab)?
    dl-de           DATENLIZENZ deutschland
    free-art        (free ART licen[cs]e|licence art libre)
    cc0             creative COMMONS (zero|cc0|public domain dedication)
    cc0             CC0 1 0( universal)?( public domain dedication)?
    cc-by           creative COMMONS (attribution|namensnennung|paternité|atribución|reconocimiento)
    cc-by           CC by [1-4] [05]
    cc-by-sa        (creative commons )?ATTRIBUTION share ?alike
    cc-by-sa        (creative commons )?NAMENSNENNUNG weitergabe unter gleichen bedingungen
    cc-by-sa        (creative commons )?attribution PARTAGE dans les mêmes conditions
    cc-by-sa        (creative commons )?(atribución|reconocimiento) COMPARTIRIGUAL
    cc-by-sa        CC by sa( [1-4] [05])?
    cc-by-nd        (creative commons )?ATTRIBUTION no ?deriv(s|atives|ative works)
    cc-by-nd        (creative commons )?NAMENSNENNUNG keine bearbeitung(en)?
    cc-by-nd        CC by nd( [1-4] [05])?
    cc-by-nc        (creative commons )?ATTRIBUTION non ?commercial
    cc-by-nc        (creative commons )?NAMENSNENNUNG nicht ?kommerziell
    cc-by-nc        (creative commons )?attribution pas d utilisation COMMERCIALE
    cc-by-nc        (creative commons )?(atribución|reconocimiento) NOCOMERCIAL
    cc-by-nc        CC by nc( [1-4] [05])?
    cc-by-nc-sa     (creative commons )?ATTRIBUTION non ?commercial share ?alike
    cc-by-nc-sa     (creative commons )?NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen bedingungen
    cc-by-nc-sa     (creative commons )?(atribución|reconocimiento) NOCOMERCIAL compartirigual
    cc-by-nc-sa     CC by nc sa( [1-4] [05])?
    cc-by-nc-nd     (creative commons )?ATTRIBUTION non ?commercial no ?deriv(s|atives|ative works)
    cc-by-nc-nd     (creative commons )?NAMENSNENNUNG nicht ?kommerziell keine bearbeitung(en)?
    cc-by-nc-nd     (creative commons )?(atribución|reconocimiento) NOCOMERCIAL sin(obra)?derivadas?
    cc-by-nc-nd     CC by nc nd( [1-4] [05])?
    public-domain   (released|placed|dedicated) (in|into|to) the public DOMAIN
    public-domain   public DOMAIN mark
    proprietary     end user licen[cs]e AGREEMENT
    proprietary     (PROPRIETARY and confidential|confidential and proprietary)
"""

_ABBREVIATIONS = """
    mit             MIT licen[cs]ed
    mit             (licen[cs]ed under|released under|license) (the )?MIT
    apache          APACHE 2 0
    apache          APACHE (2 )?licen[cs]ed
    gpl             (gnu )?GPL( v?[123]( 0)?)?
    gpl             GPLV2
    gpl             GPLV3
    lgpl            (gnu )?LGPL( v?[23]( [01])?)?
    lgpl            (gnu )?(lesser|library) GPL( v?[23]( [01])?)?
    lgpl            LGPLV2( 1)?
    lgpl            LGPLV3
    agpl            (gnu )?AGPL( v?[13]( 0)?)?
    agpl            AGPLV3
    gfdl            GFDL
    gfdl            gnu FDL
    bsd             BSD licen[cs]ed
    bsd             0BSD
    mpl             MPL v?[12] [01]
    epl             EPL v?[12] 0
    eupl            EUPL
    cddl            CDDL v?1 [01]
    sspl            SSPL
    wtfpl           WTFPL
    beerware        BEERWARE
    rail            OPENRAIL( m)?
    odbl            ODBL
    lppl            LPPL
    cc0             CC0
    cc-by           CC by licen[cs]e
"""

_NOTICES = """
    proprietary     all rights RESERVED
    proprietary     alle rechte VORBEHALTEN
    proprietary     tous DROITS réservés
    proprietary     todos los derechos RESERVADOS
    proprietary     todos os direitos RESERVADOS
    proprietary     tutti i diritti (sono )?RISERVATI
    proprietary     alle rechten VOORBEHOUDEN
    proprietary     for INTERNAL use only
    non-commercial  for (personal (and |or )?)?non COMMERCIAL (use|purposes) only
    public-domain   (is|are) in the public DOMAIN
    public-domain   (ist|sind) GEMEINFREI
    public-domain   (est|sont) dans le DOMAINE public
    public-domain   (es de|está en el) DOMINIO público
"""

SIGNATURES = (
    *parse_signatures(100, _SPDX_TAGS),
    *parse_signatures(97, _NEGATIONS),
    *parse_signatures(95, _LICENSE_TEXTS),
    *parse_signatures(90, _LICENSE_URLS),
    *parse_signatures(80, _FULL_NAMES),
    *parse_signatures(60, _ABBREVIATIONS),
    *parse_signatures(50, _NOTICES),
)
