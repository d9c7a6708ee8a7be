"""Templates for common license notices, keyed by names based on SPDX identifiers.

The ``license_texts`` directory holds the full, unmodified published license texts. Files added
there are picked up automatically.
"""

from importlib.resources import files

_LICENSE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in (files(__package__) / "license_texts").iterdir()
}
# The AGPL differs from the GPL only in its preamble and this clause, which distinguishes the two.
_NETWORK_CLAUSE = (
    "Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other"
    " provision of this License, if you modify the Program, your modified version must prominently"
    " offer all users interacting with it remotely through a computer network (if your version"
    " supports such interaction) an opportunity to receive the Corresponding Source of your version"
    " by providing access to the Corresponding Source from a network server at no charge, through"
    " some standard or customary means of facilitating copying of software."
)
_LICENSE_TEXTS["AGPL-3.0"] = _LICENSE_TEXTS["GPL-3.0"].replace(
    "Use with the GNU Affero General Public License.", _NETWORK_CLAUSE
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GFDL": ("GNU Free Documentation License", ["1.3"]),
}
# Licenses that source files declare with an SPDX tag. Creative Commons tags already match their
# notice templates.
_SPDX_IDS = [
    *"Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 EPL-2.0 ISC MIT MPL-2.0".split(),
    *"ODbL-1.0 Unlicense Zlib GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 GFDL-1.3".split(),
    "BSD-4-Clause",
]

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met"
)
_BSD_TERMS = (
    f"{_BSD_GRANT}: Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. Redistributions in binary form must"
    " reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the"
    " following acknowledgement: This product includes software developed by the organization."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express'
    " or implied warranties, including, but not limited to, the implied warranties of"
    " merchantability and fitness for a particular purpose are disclaimed. In no event shall the"
    " copyright holder or contributors be liable for any direct, indirect, incidental, special,"
    " exemplary, or consequential damages (including, but not limited to, procurement of"
    " substitute goods or services; loss of use, data, or profits; or business interruption)"
    " however caused and on any theory of liability, whether in contract, strict liability, or"
    " tort (including negligence or otherwise) arising in any way out of the use of this software,"
    " even if advised of the possibility of such damage."
)

_NOTICE_VARIANTS = {
    "All-Rights-Reserved": ["All rights reserved"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0",
    ],
    "BSD": ["under the BSD License", _BSD_GRANT],
    "BSD-2-Clause": [f"{_BSD_TERMS} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"],
    "BSD-4-Clause": [
        f"{_BSD_TERMS} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ],
    "BSL-1.0": [
        "Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a"
        " copy of the software and accompanying documentation covered by this license",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ],
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "ODbL-1.0": ["under the Open Database License", "ODC Open Database License (ODbL)"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event"
        " will the authors be held liable for any damages arising from the use of this software."
        " Permission is granted to anyone to use this software for any purpose, including"
        " commercial applications, and to alter it and redistribute it freely, subject to the"
        " following restrictions: The origin of this software must not be misrepresented; you must"
        " not claim that you wrote the original software. If you use this software in a product,"
        " an acknowledgment in the product documentation would be appreciated but is not required."
        " Altered source versions must be plainly marked as such, and must not be misrepresented"
        " as being the original software. This notice may not be removed or altered from any"
        " source distribution."
    ],
    **{
        f"CC-{terms}-{version}": [
            f"CC {terms} {version}",
            f"Creative Commons {name} {version}",
            f"Creative Commons Legal Code {name} {version}",
        ]
        for terms, name in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
    },
    **{family: [name] for family, (name, _) in _GNU_LICENSES.items()},
    **{
        f"{family}-{float(version)}": [
            f"{name}, version {version}",
            f"{name} as published by the Free Software Foundation, either version {version}",
        ]
        for family, (name, versions) in _GNU_LICENSES.items()
        for version in versions
    },
}

_SPDX_TAGS = {name: f"SPDX-License-Identifier: {name}" for name in _SPDX_IDS}

NOTICES: dict[str, list[str]] = {
    name: [
        *_NOTICE_VARIANTS.get(name, []),
        *(texts[name] for texts in (_SPDX_TAGS, _LICENSE_TEXTS) if name in texts),
    ]
    for name in sorted({*_NOTICE_VARIANTS, *_SPDX_TAGS, *_LICENSE_TEXTS})
}
