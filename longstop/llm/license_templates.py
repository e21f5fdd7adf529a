"""Default licence templates, written in the markup parsed by ``licenses.compile_template``.

The wording is taken from the public licence texts and their standard notices.
"""

from __future__ import annotations

from typing import NamedTuple

MENTION = "mention"
NOTICE = "notice"
TEXT = "text"


class LicenseTemplate(NamedTuple):
    """A licence label, the kind of match (mention, notice or licence text) and the template markup."""

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;match="{"|".join(alternatives)}">>'


_HOLDER_NAME = '<<var;name="holder";words="12">>'
_COPYRIGHT = _optional(f"Copyright {_HOLDER_NAME}")
_LICENSED_UNDER = f"{_one_of('licensed', 'licenced', 'released', 'distributed', 'available')} under {_optional('the terms of')}"
_VERSION = _optional(_one_of("version", "v"))

_MIT_GRANT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of
    this software and associated documentation files (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
    shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = f"""{_COPYRIGHT} Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""

_BSD_TWO_CLAUSES = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: {_optional("1.")} Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer. {_optional("2.")}
    Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = f"""{_optional("3.")} Neither the name of {_HOLDER_NAME} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""

# Creative Commons licence conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notice(variant: str, version: str) -> str:
    publisher = _optional("as published by the Free Software Foundation,")
    version_clause = _one_of(
        f"version {version}", f"either version {version}", f"v{version}"
    )
    return f"GNU {variant} General Public License {publisher} {version_clause}"


TEMPLATES = (
    LicenseTemplate("gpl", MENTION, "GNU General Public License"),
    LicenseTemplate("apache", MENTION, "Apache License"),
    LicenseTemplate("cc-by", MENTION, "CC BY"),
    LicenseTemplate("mit", MENTION, "MIT License"),
    LicenseTemplate("gpl-2.0", NOTICE, _gnu_notice("", "2")),
    LicenseTemplate("gpl-3.0", NOTICE, _gnu_notice("", "3")),
    LicenseTemplate("lgpl-2.1", NOTICE, _gnu_notice("Lesser", "2.1")),
    LicenseTemplate("lgpl-3.0", NOTICE, _gnu_notice("Lesser", "3")),
    LicenseTemplate("agpl-3.0", NOTICE, _gnu_notice("Affero", "3")),
    LicenseTemplate(
        "apache-2.0", NOTICE, f"{_LICENSED_UNDER} the Apache License, {_VERSION} 2.0"
    ),
    LicenseTemplate(
        "mpl-2.0",
        NOTICE,
        f"subject to the terms of the Mozilla Public License, {_VERSION} 2.0",
    ),
    LicenseTemplate(
        "mit", NOTICE, f"{_LICENSED_UNDER} the MIT {_one_of('License', 'Licence')}"
    ),
    LicenseTemplate(
        "all-rights-reserved", NOTICE, f"{_COPYRIGHT} All rights reserved."
    ),
    *(
        LicenseTemplate(
            f"cc-{abbrev}-{version}",
            NOTICE,
            f"{_LICENSED_UNDER} {_optional(_one_of('a', 'the'))} {_one_of(f'CC {abbrev}', f'Creative Commons {full_name}')} {version}",
        )
        for abbrev, full_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    ),
    LicenseTemplate("mit", TEXT, _MIT_GRANT),
    LicenseTemplate("isc", TEXT, _ISC_GRANT),
    LicenseTemplate(
        "bsd-2-clause", TEXT, f"{_BSD_TWO_CLAUSES} THIS SOFTWARE IS PROVIDED"
    ),
    LicenseTemplate("bsd-3-clause", TEXT, f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate(
        "unlicense",
        TEXT,
        "This is free and unencumbered software released into the public domain.",
    ),
)
