"""Templates for common licence texts and licence notices."""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for an SPDX identifier. A match must contain all ``key_words``, to rule out similar licences."""

    license: str
    text: str
    key_words: str = ""


# The operative paragraphs, as officially published.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License"""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""
UNLICENSE = "This is free and unencumbered software released into the public domain."

# The remaining text of each short licence.
MIT_REMAINING_TEXT = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC_REMAINING_TEXT = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
BSD_REMAINING_TEXT = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
UNLICENSE_REMAINING_TEXT = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In
jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to <https://unlicense.org>"""

# Required keywords for the long licences stored verbatim in ``license_texts``. The GPL keywords come from passages
# that do not appear in the LGPL or AGPL.
LONG_LICENSES = {
    "Apache-2.0": "Apache",
    "GPL-2.0": "GNU interactively",
    "GPL-3.0": "GNU threatened",
    "LGPL-2.1": "GNU Lesser",
    "LGPL-3.0": "GNU Lesser",
    "MPL-2.0": "Mozilla",
}

# SPDX identifier, name, version and required keywords for each GNU licence.
GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2", "GNU"),
    ("GPL-3.0", "GNU General Public License", "3", "GNU"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "GNU Lesser"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "GNU Lesser"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "GNU Affero"),
)

# Creative Commons conditions and their valid combinations.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def standard_templates() -> list[Template]:
    """Return templates for common software and content licences, and for the "All rights reserved" notice."""
    templates = [
        Template("Apache-2.0", APACHE_HEADER, "Apache"),
        Template(
            "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
        ),
        Template("MIT", MIT_GRANT),
        Template("MIT", "Licensed under the MIT License", "MIT"),
        Template("ISC", ISC_GRANT),
        Template("BSD-2-Clause", BSD_CLAUSES),
        Template("BSD-3-Clause", f"{BSD_CLAUSES} {BSD_THIRD_CLAUSE}", "endorse"),
        Template("MPL-2.0", MPL_HEADER, "Mozilla"),
        Template("Unlicense", UNLICENSE, "unencumbered"),
        Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        Template("MIT", f"{MIT_GRANT} {MIT_REMAINING_TEXT}"),
        Template("ISC", f"{ISC_GRANT} {ISC_REMAINING_TEXT}", "appear"),
        Template("BSD-2-Clause", f"{BSD_CLAUSES} {BSD_REMAINING_TEXT}"),
        Template(
            "BSD-3-Clause",
            f"{BSD_CLAUSES} {BSD_THIRD_CLAUSE} {BSD_REMAINING_TEXT}",
            "endorse",
        ),
        Template(
            "Unlicense", f"{UNLICENSE} {UNLICENSE_REMAINING_TEXT}", "unencumbered"
        ),
    ]
    for identifier, keywords in LONG_LICENSES.items():
        text = (files(__package__) / "license_texts" / f"{identifier}.txt").read_text(
            encoding="utf-8"
        )
        templates.append(Template(identifier, text, keywords))
    for identifier, name, version, keywords in GNU_LICENSES:
        for notice in (GNU_HEADER, "Licensed under the {name}, version {version}"):
            templates.append(
                Template(
                    identifier,
                    notice.format(name=name, version=version),
                    f"{keywords} {version}",
                )
            )
    for code in CC_LICENSES:
        full_name = " ".join(CC_CONDITIONS[condition] for condition in code.split("-"))
        templates.append(
            Template(f"CC-{code}-4.0", f"Licensed under CC {code} 4.0", f"CC {code} 4")
        )
        notice = (
            f"Licensed under a Creative Commons {full_name} 4.0 International License"
        )
        templates.append(Template(f"CC-{code}-4.0", notice, f"Commons {full_name} 4"))
    identifiers = dict.fromkeys(template.license for template in templates)
    return templates + [
        Template(name, f"SPDX-License-Identifier: {name}", f"SPDX {name}")
        for name in identifiers
    ]
