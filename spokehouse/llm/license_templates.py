"""Text templates for detecting common licenses."""

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)


def _short_notices(*names: str) -> list[str]:
    """Return the one-line notice variants for each license name."""
    formats = (
        "Licensed under the {}",
        "Released under the {}",
        "This work is licensed under {}",
    )
    return [fmt.format(name) for name in names for fmt in formats]


def _gnu_notices(name: str, version: str, date: str) -> list[str]:
    notice = _GNU_NOTICE.format(name=name, version=version)
    return [
        notice,
        f"{name} Version {version}, {date}",
        *_short_notices(f"{name}, version {version}"),
    ]


def _creative_commons_notices(terms: str, code: str) -> list[str]:
    return _short_notices(
        f"Creative Commons {terms} 4.0 International License", f"CC {code} 4.0"
    )


# Maps each SPDX identifier to the license's official notices, grants and titles.
_NOTICES_BY_LICENSE = {
    "AGPL-3.0": _gnu_notices(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
        *_short_notices("Apache License, Version 2.0"),
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS, *_short_notices("BSD 2-Clause License")],
    "BSD-3-Clause": [
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
        *_short_notices("BSD 3-Clause License"),
    ],
    "CC-BY-4.0": _creative_commons_notices("Attribution", "BY"),
    "CC-BY-NC-4.0": _creative_commons_notices("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-SA-4.0": _creative_commons_notices("Attribution-ShareAlike", "BY-SA"),
    "CC0-1.0": [
        "CC0 1.0 Universal",
        *_short_notices("CC0 1.0 Universal Public Domain Dedication"),
    ],
    "GPL-2.0": _gnu_notices("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_notices("GNU General Public License", "3", "29 June 2007"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        *_short_notices("ISC License"),
    ],
    "LGPL-2.1": _gnu_notices(
        "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_notices("GNU Lesser General Public License", "3", "29 June 2007"),
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        *_short_notices("MIT License"),
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        *_short_notices("Mozilla Public License Version 2.0"),
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

# (`license`, `text`) rows. "All rights reserved" is the shortest, so any license grant outranks it.
TEMPLATES = [
    *(
        (license, text)
        for license, texts in _NOTICES_BY_LICENSE.items()
        for text in texts
    ),
    *(
        (license, f"SPDX-License-Identifier: {license}")
        for license in _NOTICES_BY_LICENSE
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]
