"""Reference texts of common licences and notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Maps word stems that vary between copies of a licence to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

RIGHTS_RESERVED = "all rights reserved"

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted
"""
ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

GPL_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Each licence's text and the optional titles that may precede it.
TEXTS = {
    "0BSD": (ISC_GRANT + ISC_DISCLAIMER, ["BSD Zero Clause License"]),
    "Apache-2.0": (APACHE_HEADER, []),
    "BSD-2-Clause": (BSD_CONDITIONS + BSD_DISCLAIMER, ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,
        ["BSD 3-Clause License"],
    ),
    "GPL-2.0-or-later": (GPL_GRANT.format(version=2), []),
    "GPL-3.0-or-later": (GPL_GRANT.format(version=3), []),
    "ISC": (ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER, ["ISC License"]),
    "MIT": (MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "MPL-2.0": (MPL_HEADER, []),
}

# Long licences are stored as the ``digest`` that ``scan_licences`` returns for their published text.
# A second digest covers the common variant truncated after "END OF TERMS AND CONDITIONS".
DIGESTS = {
    "Apache-2.0": [
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ],
    "Artistic-1.0-Perl": [
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c"
    ],
    "CC0-1.0": ["adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf"],
    "GFDL-1.2-only": [
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"
    ],
    "GFDL-1.3-only": [
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"
    ],
    "GPL-1.0-only": [
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926"
    ],
    "GPL-2.0-only": [
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ],
    "GPL-3.0-only": [
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ],
    "LGPL-2.0-only": [
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ],
    "LGPL-2.1-only": [
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ],
    "LGPL-3.0-only": [
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"
    ],
    "MPL-1.1": ["cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141"],
    "MPL-2.0": ["8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"],
}

# Aliases used for each licence in one-line notices.
NAMES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    **{
        f"CC-{terms}-4.0": [f"CC {terms} 4.0 License"]
        for terms in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
    },
}
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = ("licensed", "released", "distributed")


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(licence_id, text)`` for every known variant of each licence and notice."""
    yield "LicenseRef-All-Rights-Reserved", RIGHTS_RESERVED
    for licence_id, (text, titles) in TEXTS.items():
        for title in ["", *titles]:
            yield licence_id, title + text
    for licence_id in {**TEXTS, **NAMES}:
        yield licence_id, f"SPDX-License-Identifier: {licence_id}"
    for licence_id, names in NAMES.items():
        variants = product(
            NOTICE_SUBJECTS, NOTICE_VERBS, ("", "the"), [licence_id, *names]
        )
        for subject, verb, article, name in variants:
            yield licence_id, f"{subject} {verb} under {article} {name}"
