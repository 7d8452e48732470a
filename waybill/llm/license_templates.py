"""Licence detection templates: short identifying phrases and the text of common licence notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text that matches when `min_coverage` of its words are found. At 1.0 the match must be contiguous."""

    label: str
    text: str
    min_coverage: float = 1.0


BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

_PHRASES = {
    "agpl-3": [
        "GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "all-rights-reserved": ["All rights reserved"],
    "apache-2": [
        "SPDX-License-Identifier: Apache-2.0",
        "apache.org/licenses/LICENSE-2.0",
    ],
    "bsd-2-clause": ["BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "bsd-3-clause": ["BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ],
    "cc0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero"],
    "gpl-2": [
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3": [
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": ["SPDX-License-Identifier: MIT"],
    "mpl-2": [
        "Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}

# Grant clauses from each licence's standard notice, as published by the licence steward.
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
    published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version."""
_NOTICES = {
    "agpl-3": _GPL.format("Affero General Public License", 3),
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd-2-clause": _BSD,
    "bsd-3-clause": f"""{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    "gpl-2": _GPL.format("General Public License", 2),
    "gpl-3": _GPL.format("General Public License", 3),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "lgpl": _GPL.format("Lesser General Public License", 3),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}

# Base phrases come first, so their template indices are less than `len(BASE_PHRASES)`.
TEMPLATES = (
    *BASE_PHRASES,
    *(
        Template(label, phrase)
        for label, phrases in _PHRASES.items()
        for phrase in phrases
    ),
    *(Template(label, notice, 0.7) for label, notice in _NOTICES.items()),
)
