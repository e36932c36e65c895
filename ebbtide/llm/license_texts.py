"""Text templates for common public licenses and their standard notices, labeled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. ``key_words`` distinguish it from similar licenses and must all be matched."""

    license: str
    text: str
    key_words: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
General Public License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# (SPDX identifier, qualifier before "General Public License", version)
_GNU_FAMILY = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# Creative Commons license elements and their six combinations.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_FAMILY = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _build_gnu_templates(spdx_id: str, kind: str, version: str) -> tuple[Template, ...]:
    notices = (
        _GNU,
        "This work is licensed under the GNU {kind} General Public License, version {version}.",
    )
    return tuple(
        Template(
            spdx_id, text.format(kind=kind, version=version), f"GNU {kind} {version}"
        )
        for text in notices
    )


def _build_cc_templates(code: str) -> tuple[Template, ...]:
    spdx_id = f"CC-{code}-4.0"
    title = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
    notice = f"This work is licensed under a Creative Commons {title} 4.0 International License."
    return Template(
        spdx_id, f"Licensed under CC {code} 4.0.", f"CC {code} 4"
    ), Template(spdx_id, notice, f"{title} 4")


TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", "Released under the MIT License.", "MIT License"),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_ENDORSEMENT}", "endorse"),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    Template("MPL-2.0", _MOZILLA, "Mozilla 2"),
    *(
        template
        for variant in _GNU_FAMILY
        for template in _build_gnu_templates(*variant)
    ),
    *(template for code in _CC_FAMILY for template in _build_cc_templates(code)),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "rights reserved"
    ),
)
