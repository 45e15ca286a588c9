"""Notices, grants and full texts of common licences: (licence, text).

A text is matched by its words alone, so line breaks and punctuation do not matter. Where
versions or forms of a licence differ by few words, each has its own text, and so has a
notice that names no version: otherwise the nearest one would be taken for it.
"""

from importlib.resources import files

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_THIRD = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
_BSD_END = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED"
    " WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR"
    " PURPOSE ARE DISCLAIMED."
)

TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless"
        " required by applicable law or agreed to in writing, software distributed under the License is distributed on"
        " an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_THIRD + _BSD_END),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]

_GNU = [
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
]
for _short, _name, _versions in _GNU:
    TEMPLATES.append((_short, f"This work is licensed under the GNU {_name}."))
    for _version in _versions:
        _licence = f"{_short}-{_version}" if "." in _version else f"{_short}-{_version}.0"
        TEMPLATES += [
            (_licence, f"This work is licensed under the GNU {_name}, version {_version}."),
            (
                _licence,
                f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name}"
                f" as published by the Free Software Foundation, either version {_version} of the License, or (at your"
                " option) any later version.",
            ),
            (
                _licence,
                f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {_name}"
                f" version {_version} as published by the Free Software Foundation.",
            ),
        ]

_CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _form, _name in _CC.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _licence = f"CC-{_form}-{_version}"
        _area = {"4.0": "International", "3.0": "Unported"}.get(_version, "Generic")
        _title = (_name if _version == "4.0" else _name.replace("NoDerivatives", "NoDerivs")) + f" {_version} {_area}"
        TEMPLATES += [
            (_licence, f"Licensed under CC {_form} {_version}."),
            (_licence, f"https://creativecommons.org/licenses/{_form.lower()}/{_version}/"),
            (_licence, f"This work is licensed under a Creative Commons {_title} License."),
        ]
    TEMPLATES.append(
        (
            f"CC-{_form}-4.0",
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions"
            f" of this Creative Commons {_name} 4.0 International Public License (\"Public License\").",
        )
    )
TEMPLATES += [("CC0-1.0", "Licensed under CC0 1.0."), ("CC0-1.0", "https://creativecommons.org/publicdomain/zero/1.0/")]

TEMPLATES += [
    (_licence, f"SPDX-License-Identifier: {_licence}")
    for _licence in dict.fromkeys(name for name, _ in TEMPLATES)
    if _licence not in ("GPL", "LGPL", "AGPL")
]


def _full(name: str) -> str:
    return (files("clickcredit.llm") / "licence_files" / f"{name}.txt").read_text("utf-8")


def _affero(terms: str) -> str:
    """The terms of AGPL-3.0, which are those of GPL-3.0 with another name and another section 13."""
    before, rest = terms.split("  13. Use with the GNU Affero General Public License.")
    after = rest[rest.index("  14. Revised Versions of this License.") :]
    section = (
        "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of"
        " this License, if you modify the Program, your modified version must prominently offer all users interacting with"
        " it remotely through a computer network (if your version supports such interaction) an opportunity to receive the"
        " Corresponding Source of your version by providing access to the Corresponding Source from a network server at no"
        " charge, through some standard or customary means of facilitating copying of software. "
    )
    name = "GNU General Public License"
    return before.replace(name, "GNU Affero General Public License") + section + after.replace(name, "GNU Affero General Public License")


_GPL_3 = _full("GPL-3").split("TERMS AND CONDITIONS", 1)[1].split("END OF TERMS AND CONDITIONS")[0]
TEMPLATES += [
    ("Apache-2.0", _full("Apache-2.0")),
    ("CC0-1.0", _full("CC0-1.0")),
    ("GPL-2.0", _full("GPL-2")),
    ("GPL-3.0", _GPL_3),
    ("AGPL-3.0", _affero(_GPL_3)),
    ("LGPL-2.1", _full("LGPL-2.1")),
    ("LGPL-3.0", _full("LGPL-3")),
    ("MPL-2.0", _full("MPL-2.0")),
]
