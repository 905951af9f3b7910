"""Standard text templates for common licenses, keyed by SPDX identifier."""

from importlib.resources import files

UNRECOGNIZED = "NOASSERTION"

# Names used for each license in one-line notices.
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": [
        "the GNU General Public License, version 2",
        "the GPLv2",
        "the GNU GPL v2",
    ],
    "GPL-3.0": [
        "the GNU General Public License, version 3",
        "the GPLv3",
        "the GNU GPL v3",
    ],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": [
        "CC0 1.0",
        "the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "Unlicense": ["the Unlicense"],
    # These share or quote most of a license above and would be misclassified as it if they were not listed.
    "0BSD": ["the 0BSD License"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "PSF-2.0": ["the Python Software Foundation License Version 2"],
}
_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This software is distributed under the terms of {}.",
    "This project is licensed under {} - see the LICENSE file for details.",
    "This source code is licensed under {} found in the LICENSE file in the root directory of this source tree.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
)

_GNU_TERMS = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
License as published by the Free Software Foundation,"""
_GNU_ONLY = _GNU_TERMS + " version {}."
_GNU_OR_LATER = (
    _GNU_TERMS
    + " either version {} of the License, or (at your option) any later version."
)
_GNU = f"""{_GNU_OR_LATER}
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
_GNU_HEADERS = (_GNU_ONLY, _GNU_OR_LATER, "GNU {} License\nVersion {}, {}")
_GNU_EDITIONS = {
    "GPL-1.0": ("General Public", "1", "February 1989"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
}

_CC_HEADERS = (
    "Creative Commons {} 4.0 International Public License",
    """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions
    of this Creative Commons {} 4.0 International Public License ("Public License").""",
    """This work is licensed under the Creative Commons {} 4.0 International License. To view a copy of this license,
    visit https://creativecommons.org/licenses/{}/4.0/""",
)
_CC_EDITIONS = {
    "CC-BY-4.0": ("Attribution", "by"),
    "CC-BY-SA-4.0": ("Attribution-ShareAlike", "by-sa"),
    "CC-BY-NC-4.0": ("Attribution-NonCommercial", "by-nc"),
    "CC-BY-ND-4.0": ("Attribution-NoDerivatives", "by-nd"),
}

# License titles, plus shorter and longer variants of the headers below.
_HEADERS = (
    *(
        (spdx, header.format(*edition))
        for spdx, edition in _GNU_EDITIONS.items()
        for header in _GNU_HEADERS
    ),
    *(
        (spdx, header.format(*edition))
        for spdx, edition in _CC_EDITIONS.items()
        for header in _CC_HEADERS
    ),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Apache-2.0",
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        """The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    ),
    (
        "CC0-1.0",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
        rights to this software to the public domain worldwide.""",
    ),
    (
        "CC0-1.0",
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work.""",
    ),
)

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED."""

# Official grants and headers published by the license stewards.
_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
    ),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU.format("General Public", "2"),
    "GPL-3.0": _GNU.format("General Public", "3"),
    "LGPL-2.1": _GNU.format("Lesser General Public", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General Public", "3"),
    "AGPL-3.0": _GNU.format("Affero General Public", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Full texts are stored in files named by SPDX identifier. A license with no file is matched by its title and headers.
_TEXT_FILES = {
    spdx: files("larder.llm") / "license_texts" / f"{spdx}.txt" for spdx in _NAMES
}
FULL_TEXTS = {
    spdx: file.read_text(encoding="utf-8")
    for spdx, file in _TEXT_FILES.items()
    if file.is_file()
}

# The disclaimer makes up most of a short license, but related licenses share it, so it cannot identify one on its own.
_DISCLAIMERS = [
    FULL_TEXTS[spdx].strip().rpartition("\n\n")[2]
    for spdx in ("BSD-2-Clause", "ISC", "MIT")
]

# (SPDX identifier, template text) pairs.
TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx, notice.format(name))
        for spdx, names in _NAMES.items()
        for name in names
        for notice in _NOTICES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *((spdx, f"License: {spdx}") for spdx in _NAMES),
    *((UNRECOGNIZED, disclaimer) for disclaimer in _DISCLAIMERS),
    *_HEADERS,
    *FULL_TEXTS.items(),
    *_GRANTS.items(),
)

# Many permissive headers begin with this notice, so it applies only when no other license is recognized.
FALLBACK_LICENSE = "LicenseRef-All-Rights-Reserved"
