"""Text templates for common licences, keyed by SPDX identifier.

Templates cover the usual one-line notices and the standard header or grant clause from the
published licence text, plus the title for licences whose full text starts with one. To recognise
more licences, pass additional templates to ``scan_licences``.
"""

PROPRIETARY = "LicenseRef-All-Rights-Reserved"

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
    PROPRIETARY: "All rights reserved.",
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {name} as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version."""

_GNU_LICENCES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    **{
        spdx_id: [f"the GNU {name}, version {version}"]
        for spdx_id, (name, version) in _GNU_LICENCES.items()
    },
}

_LICENCE_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3",
    "GPL-1.0": "GNU General Public License, Version 1",
    "LGPL-2.0": "GNU Library General Public License, Version 2",
    "MPL-1.1": "Mozilla Public License, Version 1.1",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    **{
        spdx_id: f"GNU {name}, Version {version}"
        for spdx_id, (name, version) in _GNU_LICENCES.items()
    },
}

TEMPLATES = (
    *_GRANTS.items(),
    *(
        (spdx_id, _GNU_HEADER.format(name=name, version=v))
        for spdx_id, (name, v) in _GNU_LICENCES.items()
    ),
    *(
        (spdx_id, f"Licensed under {name}.")
        for spdx_id, names in _LICENCE_NAMES.items()
        for name in names
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENCE_NAMES),
    *_LICENCE_TITLES.items(),
)
