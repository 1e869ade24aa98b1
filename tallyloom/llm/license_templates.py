"""Common license notice templates, paired with their SPDX identifiers."""

# Creative Commons license elements, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU license titles and versions, keyed by SPDX identifier.
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Short notices and distinctive sentences from public license texts.
TEMPLATES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *[
        (spdx_id, f"{title}, version {version}")
        for spdx_id, (title, version) in _GNU.items()
    ],
    *[
        (
            spdx_id,
            f"{title} as published by the Free Software Foundation, either version {version} of the License",
        )
        for spdx_id, (title, version) in _GNU.items()
    ],
    *[
        (f"CC-{abbreviation}-{version}", notice)
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for notice in (
            f"CC {abbreviation} {version}",
            f"Creative Commons {full_name} {version}",
        )
    ],
)
