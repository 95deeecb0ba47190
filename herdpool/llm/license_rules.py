"""Signatures for detecting licenses and usage notices, in descending order of priority.

A signature is a regular expression matched against normalized text: lowercase words joined by single spaces, so
"GPL-2.0+" becomes ``gpl 2 0`` and "licence" becomes ``license``. Anything other than literal words must be in
parentheses. ``@`` marks the keyword: a rule is only evaluated where that word occurs. Within a section, more specific
rules come first. Labels follow the SPDX identifiers, and fall back to the license family when no version is given.
"""

import re
from typing import NamedTuple

_GROUP_PATTERN = re.compile(r"\([^()]*\)(?:[?*+]|\{[0-9,]+\})?")


class Rule(NamedTuple):
    """A license signature. A rule without a label only suppresses weaker detections that overlap it."""

    label: str | None
    pattern: str
    priority: int = 0
    confidence: float = 0.5

    @property
    def cue(self) -> str:
        """The literal text around the keyword, used as a prefilter before running the regex."""
        literal_text, n_groups = self.pattern, 1
        while n_groups:
            literal_text, n_groups = _GROUP_PATTERN.subn("\n", literal_text)
        cues = [part for part in literal_text.split("\n") if "@" in part]
        if len(cues) != 1 or not re.fullmatch(r"[\w ]*@\w[\w ]*", cues[0]):
            raise ValueError(
                f"A signature needs one @keyword among plain words: {self.pattern}"
            )
        return cues[0]

    @property
    def keyword(self) -> str:
        return self.cue.partition("@")[2].partition(" ")[0]


def _version_pattern(major: int, minor: int = 0) -> str:
    """Build a regex for the version after a license name, such as ", version 2.0", " v2" or "-2.0"."""
    digits = f"{major} {minor}" if minor else f"{major}( 0|(?! [1-9] ))"
    return f"( licen[sc]e)? (version |ver |v |v)?{digits}"


def _build_rules(
    priority: int, confidence: float, *signatures: tuple[str | None, str]
) -> list[Rule]:
    return [Rule(label, pattern, priority, confidence) for label, pattern in signatures]


_ANY_WORD = r"( \S+)"
_PUBLISHED_BY_FSF = "( as published by the free software foundation( either)?)?"
_CC_BY = "creative @commons( license)? (attribution|by)"
_NC = "(non ?commercial|nc)"
_SA = "(share ?alike|sa)"
_ND = "(no ?deriv(s|atives|ative works)|nd)"
_CC_URL = "@creativecommons org"
_YEARS = "( (19|20)[0-9]{2}){1,4}"

_NEGATION_RULES = _build_rules(
    5,
    0.0,
    (None, f"(not|never|no longer) @licensed under( the| an?)?( gnu)?{_ANY_WORD}"),
    (None, f"(formerly|previously) @licensed under( the| an?)?( gnu)?{_ANY_WORD}"),
    (None, f"(not|never|no longer) @released under( the| an?)?( gnu)?{_ANY_WORD}"),
    (None, f"not @covered by( the| an?)?( gnu)?{_ANY_WORD}"),
    (None, f"@incompatible with( the)?( gnu)?{_ANY_WORD}"),
    (None, f"@compatible with( the)?( gnu)?{_ANY_WORD}"),
    (None, "([al]?gpl) @compatible"),
    (None, "not( yet)? in the public @domain"),
    (None, "@cc by (email|e mail|mail|default|mistake)"),
)

_URL_RULES = _build_rules(
    4,
    1.0,
    ("cc-by-nc-nd", f"{_CC_URL} licenses by (nc nd|nd nc)"),
    ("cc-by-nc-sa", f"{_CC_URL} licenses by nc sa"),
    ("cc-by-nc", f"{_CC_URL} licenses by nc"),
    ("cc-by-nd", f"{_CC_URL} licenses by nd"),
    ("cc-by-sa", f"{_CC_URL} licenses by sa"),
    ("cc-by", f"{_CC_URL} licenses by"),
    ("cc0", f"{_CC_URL} publicdomain zero"),
    ("public-domain", f"{_CC_URL} (publicdomain mark|licenses publicdomain)"),
    ("apache-2.0", "@apache org licenses license 2 0"),
    ("apache-1.1", "@apache org licenses license 1 1"),
    ("agpl-3.0", "@gnu org licenses agpl( 3 0)?"),
    ("lgpl-3.0", "@gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "@gnu org licenses( old licenses)? lgpl 2 1"),
    ("gpl-3.0", "@gnu org licenses gpl 3 0"),
    ("gpl-2.0", "@gnu org licenses( old licenses)? gpl 2 0"),
    ("gfdl", "@gnu org (licenses|copyleft) fdl"),
    ("mit", "@opensource org (licenses?) mit"),
    ("isc", "@opensource org (licenses?) isc"),
    ("mpl-2.0", "@mozilla org( en us)? mpl 2 0"),
    ("mpl-1.1", "@mozilla org( en us)? mpl 1 1"),
    ("epl-2.0", "@eclipse org legal epl (2 0|v20)"),
    ("epl-1.0", "@eclipse org legal epl v10"),
    ("bsl-1.0", "@boost org license 1 0"),
    ("unlicense", "@unlicense org"),
    ("odbl", "@opendatacommons org licenses odbl"),
    ("odc-by", "@opendatacommons org licenses by"),
    ("pddl", "@opendatacommons org licenses pddl"),
    ("ofl", "scripts @sil org ofl"),
    ("ogl-uk", "@nationalarchives gov uk doc open government license"),
    ("lppl", "@latex project org lppl"),
    ("artistic-2.0", "@perlfoundation org artistic license (2 0|20)"),
)

_CREATIVE_COMMONS_RULES = _build_rules(
    3,
    0.9,
    ("cc-by-nc-nd", f"@cc by {_NC} {_ND}"),
    ("cc-by-nc-sa", f"@cc by {_NC} {_SA}"),
    ("cc-by-nc", f"@cc by {_NC}"),
    ("cc-by-nd", f"@cc by {_ND}"),
    ("cc-by-sa", f"@cc by {_SA}"),
    ("cc-by", "@cc (by|attribution)"),
    ("cc0", "@cc zero"),
    ("cc0", "@cc0( 1 0)?( universal)?( public domain( dedication)?)?"),
    ("cc-by-nc-nd", f"{_CC_BY} {_NC} {_ND}"),
    ("cc-by-nc-sa", f"{_CC_BY} {_NC} {_SA}"),
    ("cc-by-nc", f"{_CC_BY} {_NC}"),
    ("cc-by-nd", f"{_CC_BY} {_ND}"),
    ("cc-by-sa", f"{_CC_BY} {_SA}"),
    ("cc-by", _CC_BY),
    ("cc0", "creative @commons (zero|public domain dedication)"),
    (
        "cc-by-nc-sa",
        "@namensnennung (nicht ?kommerziell) weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc-nd", "@namensnennung (nicht ?kommerziell) (keine ?bearbeitung(en)?)"),
    ("cc-by-nc", "@namensnennung (nicht ?kommerziell)"),
    ("cc-by-sa", "@namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by-nd", "@namensnennung (keine ?bearbeitung(en)?)"),
    ("cc-by-nc", "@attribution pas (d.utilisation) commerciale"),
    ("cc-by-sa", "@attribution partage dans les mêmes conditions"),
    ("cc-by-nd", "@attribution pas de modification"),
    ("cc-by-nc-sa", "(atribución|reconocimiento) @nocomercial compartirigual"),
    ("cc-by-nc", "(atribución|reconocimiento) @nocomercial"),
    ("cc-by-sa", "(atribución|reconocimiento) @compartirigual"),
)

_COPYLEFT_RULES = _build_rules(
    3,
    0.9,
    (
        "agpl-3.0",
        f"(gnu )?@affero (general public license|gpl){_PUBLISHED_BY_FSF}{_version_pattern(3)}",
    ),
    ("agpl", "(gnu )?@affero (general public license|gpl)"),
    ("agpl-3.0", f"@agpl{_version_pattern(3)}"),
    ("agpl-3.0", "@agplv3"),
    (
        "lgpl-3.0",
        f"(gnu )?@lesser( gnu)? (general public license|gpl){_PUBLISHED_BY_FSF}{_version_pattern(3)}",
    ),
    (
        "lgpl-2.1",
        f"(gnu )?@lesser( gnu)? (general public license|gpl){_PUBLISHED_BY_FSF}{_version_pattern(2, 1)}",
    ),
    (
        "lgpl-2.0",
        f"(gnu )?@lesser( gnu)? (general public license|gpl){_PUBLISHED_BY_FSF}{_version_pattern(2)}",
    ),
    ("lgpl", "(gnu )?@lesser( gnu)? (general public license|gpl)"),
    ("lgpl-2.0", "(gnu )?library general public @license"),
    ("lgpl-3.0", f"@lgpl{_version_pattern(3)}"),
    ("lgpl-2.1", f"@lgpl{_version_pattern(2, 1)}"),
    ("lgpl-2.0", f"@lgpl{_version_pattern(2)}"),
    ("lgpl-3.0", "@lgplv3"),
    ("lgpl-2.1", "@lgplv2 1"),
    ("lgpl-2.0", "@lgplv2"),
    ("ngpl", "nethack general public @license"),
    (
        "gpl-3.0",
        f"(gnu )?general public @license{_PUBLISHED_BY_FSF}{_version_pattern(3)}",
    ),
    (
        "gpl-2.0",
        f"(gnu )?general public @license{_PUBLISHED_BY_FSF}{_version_pattern(2)}",
    ),
    (
        "gpl-1.0",
        f"(gnu )?general public @license{_PUBLISHED_BY_FSF}{_version_pattern(1)}",
    ),
    ("gpl-3.0", "version 3( 0)? of the gnu general public @license"),
    ("gpl-2.0", "version 2( 0)? of the gnu general public @license"),
    ("gpl", "(gnu general|general|gnu) public @license"),
    ("gpl-3.0", f"@gpl{_version_pattern(3)}"),
    ("gpl-2.0", f"@gpl{_version_pattern(2)}"),
    ("gpl-3.0", "@gplv3"),
    ("gpl-2.0", "@gplv2"),
    ("gpl-3.0", "@gpl3"),
    ("gpl-2.0", "@gpl2"),
    ("gfdl", "(gnu )?free documentation @license"),
    ("mpl-2.0", f"@mozilla public license{_version_pattern(2)}"),
    ("mpl-1.1", f"@mozilla public license{_version_pattern(1, 1)}"),
    ("mpl", "@mozilla public license"),
    ("mpl-2.0", f"@mpl{_version_pattern(2)}"),
    ("mpl-1.1", f"@mpl{_version_pattern(1, 1)}"),
    ("npl", "netscape public @license"),
    ("epl-2.0", f"@eclipse public license{_version_pattern(2)}"),
    ("epl-1.0", f"@eclipse public license{_version_pattern(1)}"),
    ("epl", "@eclipse public license"),
    ("epl-2.0", "@epl (v ?)?2 0"),
    ("epl-1.0", "@epl (v ?)?1 0"),
    ("cpl-1.0", "common public @license"),
    ("cpal-1.0", "common public attribution @license"),
    ("ipl-1.0", "ibm public @license"),
    ("cddl", "common development and distribution @license"),
    ("cddl", "@cddl (v ?)?1 ([01])"),
    ("eupl", "european union public @license"),
    ("eupl", "@eupl (v ?|version )?1 ([012])"),
    ("cecill-b", "@cecill b"),
    ("cecill-c", "@cecill c"),
    ("cecill", "@cecill"),
    ("osl", "open software @license"),
    ("ms-rl", "microsoft reciprocal @license"),
    ("apsl", "apple public source @license"),
    ("qpl-1.0", "q public @license"),
    ("rpl", "reciprocal public @license"),
    ("spl-1.0", "sun public @license"),
    ("sissl", "sun industry standards source @license"),
    ("sleepycat", "sleepycat( public)? @license"),
    ("erlpl-1.1", "erlang public @license"),
    ("lppl", "latex project public @license"),
    ("cal-1.0", "cryptographic autonomy @license"),
    ("cern-ohl", "@cern (ohl|open hardware license)"),
    ("lal", "(free art) @license"),
    ("lal", "@license art libre"),
)

_PERMISSIVE_RULES = _build_rules(
    3,
    0.9,
    ("apache-2.0", f"@apache( software| public)?{_version_pattern(2)}(?<!apache 2)"),
    ("apache-2.0", "@apache 2 (licen[sc]ed?)"),
    ("apache-1.1", f"@apache( software)?{_version_pattern(1, 1)}"),
    ("apache", "@apache( software)? (licen[sc]ed?)"),
    ("mit-0", "mit no @attribution( license)?"),
    ("mit-0", "@spdx license identifier mit 0"),
    ("mit", "@spdx license identifier mit"),
    ("isc", "@spdx license identifier isc"),
    ("zlib", "@spdx license identifier zlib"),
    ("mit", "(mit|expat)( x11| style| open source)? @license"),
    ("mit", "@license mit(?! license)"),
    ("mit", "mit @licensed"),
    ("mit", "@licensed under( the)? mit"),
    ("x11", "x11 @license"),
    ("bsd-4-clause", "@bsd (4|four) clause( license)?"),
    ("bsd-3-clause", "@bsd (3|three) clause( license)?"),
    ("bsd-2-clause", "@bsd (2|two) clause( license)?"),
    ("0bsd", "@bsd (0|zero) clause( license)?"),
    ("bsd-4-clause", "((4|four) clause|original) @bsd license"),
    ("bsd-3-clause", "((3|three) clause|new|modified|revised) @bsd license"),
    ("bsd-2-clause", "((2|two) clause|simplified) @bsd license"),
    ("bsd-2-clause", "freebsd @license"),
    ("bsd-3-clause", "@eclipse distribution license"),
    ("0bsd", "@0bsd"),
    ("bsd", "@bsd( style| like)? (licen[sc]ed?)"),
    ("isc", "isc @license"),
    ("zlib", "zlib( libpng)? @license"),
    ("libpng", "(libpng|png reference library) @license"),
    ("bsl-1.0", "@boost software license"),
    ("bsl-1.0", "@bsl 1 0"),
    ("artistic-2.0", f"@artistic{_version_pattern(2)}(?<!artistic 2)"),
    ("artistic", "@artistic license (version |v ?)?1 0"),
    ("artistic", "(perl|clarified) @artistic license"),
    ("psf-2.0", "(python software foundation|psf) @license"),
    ("php", "php @license"),
    ("ruby", "ruby( s)? @license"),
    ("postgresql", "postgresql @license"),
    ("openssl", "(openssl|ssleay) @license"),
    ("oldap", "openldap public @license"),
    ("curl", "curl @license"),
    ("vim", "vim @license"),
    ("tcl", "tcl( tk)? @license"),
    ("zpl", "zope public @license"),
    ("afl", "academic free @license"),
    ("ecl", "educational community @license"),
    ("efl", "eiffel forum @license"),
    ("ncsa", "(illinois|ncsa) open source @license"),
    ("upl-1.0", "universal permissive @license"),
    ("ms-pl", "microsoft public @license"),
    ("mulanpsl", "@mulan (psl|permissive software license)"),
    ("blueoak-1.0.0", "blue oak model @license"),
    ("w3c", "@w3c (software|document)( and document)?( notice and)? license"),
    ("unicode", "unicode( inc)? @license"),
    ("icu", "icu @license"),
    ("ftl", "freetype( project)? @license"),
    ("imagemagick", "imagemagick @license"),
    ("nasa-1.3", "@nasa open source agreement"),
    ("ofl", "(sil )?open font @license"),
    ("ofl", "@ofl 1 ([01])"),
    ("ubuntu-font-1.0", "ubuntu font @license"),
    ("unlicense", "@unlicense"),
    ("wtfpl", "@wtfpl"),
    ("beerware", "(beer ?ware) @license"),
)

_DATA_AND_MODEL_RULES = _build_rules(
    3,
    0.9,
    ("odbl", "open database @license"),
    ("odbl", "@odbl"),
    ("odc-by", "open data @commons attribution( license)?"),
    ("odc-by", "@odc by"),
    ("pddl", "public domain dedication (and )?@license"),
    ("cdla-permissive", "community data @license agreement permissive"),
    ("cdla-sharing", "community data @license agreement sharing"),
    ("cdla-permissive", "@cdla permissive"),
    ("cdla-sharing", "@cdla sharing"),
    ("c-uda", "computational use of data @agreement"),
    ("o-uda", "open use of data @agreement"),
    ("ogl-canada", "open government @license canada"),
    ("ogl-uk", "open government @license"),
    ("opl-uk", "open parliament @license"),
    ("etalab", "@license ouverte"),
    ("dl-de", "@datenlizenz deutschland"),
    ("nlod", "norwegian @license for open government data"),
    ("opubl", "open publication @license"),
    ("gutenberg", "project gutenberg( tm)? @license"),
    ("openrail", "@openrail"),
    ("openrail", "(open rail( m)?|responsible ai) @license"),
)

_SOURCE_AVAILABLE_RULES = _build_rules(
    3,
    0.9,
    ("busl-1.1", "business source @license"),
    ("busl-1.1", "@busl 1 1"),
    ("sspl-1.0", "server side public @license"),
    ("elastic", "elastic @license"),
    ("commons-clause", "@commons clause( license condition)?"),
    ("polyform-noncommercial", "@polyform noncommercial"),
    ("polyform-small-business", "@polyform small business"),
    ("polyform-shield", "@polyform shield"),
    ("fsl", "functional source @license"),
    ("hippocratic", "hippocratic @license"),
    ("prosperity", "prosperity public @license"),
)

# Distinctive sentences from the text of a specific license.
_LICENSE_TEXT_RULES = _build_rules(
    2,
    0.8,
    (
        "ofl",
        "permission is @hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "bsl-1.0",
        "permission is @hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "mit",
        "permission is @hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "isc",
        "distribute this software for any purpose with or without fee is @hereby granted",
    ),
    (
        "hpnd",
        "and its documentation for any purpose and without fee is @hereby granted",
    ),
    ("postgresql", "without fee and without a written agreement is @hereby granted"),
    (
        "bsd",
        "@redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-3-clause",
        "be used to @endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "all advertising materials @mentioning features or use of this software",
    ),
    ("zlib", "the origin of this software must not be @misrepresented"),
    (
        "unlicense",
        "this is free and @unencumbered software released into the public domain",
    ),
    (
        "apache-2.0",
        "@licensed to the apache software foundation( asf)? under one or more",
    ),
    ("cc0", "has @waived all copyright and related or (neighbou?ring) rights"),
    ("json", "the software shall be used for good not @evil"),
    (
        "fsfap",
        "are permitted in any medium without @royalty provided the copyright notice",
    ),
    ("artistic", "under the same terms as @perl( 5)? itself"),
    ("gfdl", "with no @invariant sections"),
    ("blessing", "in place of a legal notice here is a @blessing"),
)

# Rights notices that do not name a specific license.
_NOTICE_RULES = _build_rules(
    1,
    0.6,
    ("reserved", "all rights @reserved"),
    ("reserved", "alle rechte @vorbehalten"),
    ("reserved", "tous( les)? @droits (réservés|rÉservÉs|reserves)"),
    ("reserved", "todos (los derechos|os direitos) @reservados"),
    ("reserved", "tutti i diritti( sono)? @riservati"),
    ("reserved", "alle rechten @voorbehouden"),
    ("proprietary", "@proprietary and confidential"),
    ("proprietary", "confidential and @proprietary"),
    (
        "proprietary",
        f"(unauthori[sz]ed) (copying|reproduction|distribution|use){_ANY_WORD}{{0,10}} @prohibited",
    ),
    ("proprietary", f"no part of this{_ANY_WORD}{{1,2}} may be @reproduced"),
    ("proprietary", "may not be( copied( or)?)? @reproduced"),
    ("eula", "end user @license agreement"),
    ("non-commercial", "for( personal( and)?)? non @commercial (use|purposes) only"),
    ("non-commercial", "for( personal( and)?)? @noncommercial (use|purposes) only"),
    ("non-commercial", "not for @commercial (use|purposes)"),
    (
        "no-mining",
        "text and data @mining( rights)? (is|are)( expressly)? (reserved|prohibited)",
    ),
    ("public-domain", "(in|into|to) the public @domain"),
    ("public-domain", "public @domain mark"),
    ("public-domain", "@gemeinfrei"),
    ("public-domain", "no known @copyright restrictions"),
    ("crown-copyright", "crown @copyright"),
)

_HINT_RULES = _build_rules(
    0,
    0.4,
    ("agpl", "@agpl"),
    ("lgpl", "@lgpl"),
    ("gpl", "@gpl"),
    ("gfdl", "@gfdl"),
    ("eupl", "@eupl"),
    ("cddl", "@cddl"),
    ("sspl-1.0", "@sspl"),
    ("eula", "@eula"),
    ("cc", "creative @commons"),
    ("cc", "some rights @reserved"),
    ("copyright", f"@copyright( c| ©)?{_YEARS}"),
)

LICENSE_RULES = (
    *_NEGATION_RULES,
    *_URL_RULES,
    *_CREATIVE_COMMONS_RULES,
    *_COPYLEFT_RULES,
    *_PERMISSIVE_RULES,
    *_DATA_AND_MODEL_RULES,
    *_SOURCE_AVAILABLE_RULES,
    *_LICENSE_TEXT_RULES,
    *_NOTICE_RULES,
    *_HINT_RULES,
)

# Phrases reported at every occurrence, regardless of how the rules above classify them.
BASE_PHRASES = (
    Rule("cc-by", "@cc by"),
    Rule("gpl", "general public @license"),
    Rule("reserved", "all rights @reserved"),
)
