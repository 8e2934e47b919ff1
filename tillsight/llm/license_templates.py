"""Templates for common license texts and standard notices, labelled by SPDX identifier."""

from __future__ import annotations


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*choices: str) -> str:
    return f'<<var;name="wording";match="{"|".join(choices)}">>'


_HOLDER_PLACEHOLDER = '<<var;name="holder";match=".+">>'
_BULLET = _optional(_one_of("1", "2", "3", "a", "b", "c"))
_LICENSE = _one_of("license", "licence")
_HTTP = _one_of("http", "https")

# Phrases that mention a license family. A mention does not imply that the license applies.
MENTIONS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of {_HOLDER_PLACEHOLDER} (the
"Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
{_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_HOLDER_PLACEHOLDER} BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER_PLACEHOLDER}
{_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER_PLACEHOLDER} BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT
OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_GRANT = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: {_BULLET} Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. {_BULLET}
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_HOLDER_PLACEHOLDER} nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_HOLDER_PLACEHOLDER} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_HOLDER_PLACEHOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_NOTICE = f"""
under the Apache License, Version 2.0 (the "License"); you may not use {_HOLDER_PLACEHOLDER} except in compliance
with the License. You may obtain a copy of the License at
{_HTTP}://www.apache.org/licenses/LICENSE-2.0
"""

_MOZILLA_NOTICE = f"""
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at {_HTTP}://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# The label, name and version of each GNU license.
_GNU = (
    ("gpl-2.0", "General Public License", "2"),
    ("gpl-3.0", "General Public License", "3"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3.0", "Lesser General Public License", "3"),
    ("agpl-3.0", "Affero General Public License", "3"),
)

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _grant_notice(name: str) -> str:
    """Build the template for a one-sentence "licensed under <name>" notice."""
    verb = _one_of(
        "licensed", "licenced", "released", "distributed", "published", "available"
    )
    return f"{verb} under {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))} {name}"


def _version(number: str) -> str:
    return _one_of(f"version {number}", f"v {number}", f"v{number}", number)


def _gnu_notice(name: str, version: str) -> str:
    or_later_clause = _optional(
        f"{_optional('of the License')}, or (at your option) any later version"
    )
    return (
        "free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} as published by the Free Software Foundation, {_optional('either')} "
        f"version {version} {or_later_clause}"
    )


_LICENSE_TEXTS = (
    ("mit", _MIT),
    ("mit", _grant_notice(f"MIT {_LICENSE}")),
    ("isc", _ISC),
    ("isc", _grant_notice(f"ISC {_LICENSE}")),
    ("bsd-2-clause", _BSD_GRANT + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_GRANT + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    ("apache-2.0", _APACHE_NOTICE),
    ("apache-2.0", _grant_notice(f"Apache {_optional(_LICENSE)} {_version('2.0')}")),
    ("mpl-2.0", _MOZILLA_NOTICE),
    ("unlicense", _UNLICENSE),
    ("cc0-1.0", _grant_notice(f"CC0 {_optional('1.0')}")),
    *((label, _gnu_notice(name, version)) for label, name, version in _GNU),
    *(
        (label, _grant_notice(f"GNU {name} {_version(version)}"))
        for label, name, version in _GNU
    ),
    *(
        (
            f"cc-{short_name}-{version}",
            _grant_notice(
                _one_of(f"CC {short_name}", f"Creative Commons {full_name}") + version
            ),
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    ),
)

# (label, template) pairs. A label may have several templates.
TEMPLATES = (
    *_LICENSE_TEXTS,
    *((label, f"SPDX-License-Identifier: {label}") for label in dict(_LICENSE_TEXTS)),
    ("all-rights-reserved", "All rights reserved"),
)
