"""Licence notice templates and their SPDX identifiers."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Licence names as they appear after the word "under" in a notice.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License 2.0",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Creative Commons licence codes mapped to their full names.
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# The standard GNU notice, and the name and version to substitute for each variant.
_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_VARIANTS = {
    "AGPL-3.0-or-later": ("Affero General", "3"),
    "GPL-2.0-or-later": ("General", "2"),
    "GPL-3.0-or-later": ("General", "3"),
    "LGPL-2.0-or-later": ("Library General", "2"),
    "LGPL-2.1-or-later": ("Lesser General", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General", "3"),
}

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)

# The grant clause of each licence.
_GRANTS = {
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": _BSD_GRANT
    + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
    "BSD-4-Clause": _BSD_GRANT
    + " 3. All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# The opening heading of each full licence text.
_HEADINGS = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "BSL-1.0": "Boost Software License, Version 1.0, August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code, CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
}


def read_templates(directory: str | Path) -> tuple[Template, ...]:
    """Read one template per `<identifier>.txt` file in a local directory, such as full licences or custom terms."""
    if not (paths := sorted(Path(directory).glob("*.txt"))):
        raise FileNotFoundError(f"{directory} holds no .txt file")
    return tuple(
        Template(path.stem, path.read_text(encoding="utf-8")) for path in paths
    )


def _build_templates() -> tuple[Template, ...]:
    names = dict(_LICENSE_NAMES)
    for code, full_name in _CREATIVE_COMMONS_NAMES.items():
        for version in ("3.0", "4.0"):
            names[f"CC-{code}-{version}"] = [
                f"CC {code} {version}",
                f"a Creative Commons {full_name} {version}",
            ]
    prefixes = ("under", "under the terms of")
    return (
        *(
            Template(spdx, f"{prefix} {name}")
            for spdx in names
            for name in names[spdx]
            for prefix in prefixes
        ),
        *(
            Template(spdx, _GNU_NOTICE.format(*format_args))
            for spdx, format_args in _GNU_VARIANTS.items()
        ),
        *(
            Template(spdx, f"SPDX-License-Identifier: {spdx}")
            for spdx in (*names, *_GNU_VARIANTS)
        ),
        *map(Template._make, (*_GRANTS.items(), *_HEADINGS.items())),
    )


TEMPLATES = _build_templates()

# Case-insensitive keywords that select the text blocks to scan. Every template must contain at least one.
CUES = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "creative commons",
    "cc by",
    "cc0",
)

# Words that distinguish one licence from another, or a grant from a denial or a passing mention.
DECISIVE_WORDS = frozenset(
    "affero agpl apache attribution bsd documentation gfdl gnu gpl isc later lesser lgpl library mit mozilla mpl nc nd "
    "neither never no noderivatives noderivs non noncommercial not only sa sharealike under".split()
)
