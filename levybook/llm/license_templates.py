"""Notice and opening-passage templates for detecting common public licenses."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PUBLIC_DOMAIN = "public-domain"


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a ``license`` (an SPDX identifier) and its ``family``."""

    license: str
    family: str
    text: str


# Standard notices and grants, quoted verbatim from the licenses.
_LICENSE_TEXTS = {
    ("MIT", PERMISSIVE): (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    ("Apache-2.0", PERMISSIVE): (
        "under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0, January 2004",
    ),
    ("BSD-2-Clause", PERMISSIVE): (
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("BSD-3-Clause", PERMISSIVE): (
        "SPDX-License-Identifier: BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    ("ISC", PERMISSIVE): (
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("MPL-2.0", COPYLEFT): (
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("CC0-1.0", PUBLIC_DOMAIN): (
        "CC0 1.0 Universal",
        "under CC0 1.0",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    ("Unlicense", PUBLIC_DOMAIN): (
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("LicenseRef-All-Rights-Reserved", RESTRICTED): ("All rights reserved",),
}

# GNU licenses as (short name, full name, versions).
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)

# Creative Commons licenses as (short name, full name, family), followed by their versions.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

TEMPLATES = (
    *(
        LicenseTemplate(*key, text)
        for key, texts in _LICENSE_TEXTS.items()
        for text in texts
    ),
    *(
        LicenseTemplate(f"{short_name}-{float(version)}", COPYLEFT, text)
        for short_name, full_name, versions in _GNU_LICENSES
        for version in versions
        for text in (
            f"{full_name}, version {version}",
            f"SPDX-License-Identifier: {short_name}-{float(version)}",
            f"under the terms of the {full_name} as published by the Free Software Foundation,"
            f" either version {version} of the License",
        )
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-{version}", family, text)
        for short_name, full_name, family in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
        for text in (
            f"CC {short_name} {version}",
            f"Creative Commons {full_name} {version}",
        )
    ),
)
