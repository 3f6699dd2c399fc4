"""How licences are named, and the notices by which works are put under them.

In a notice, § stands for the licence's name and # for a version number.
"""

from __future__ import annotations

from dataclasses import dataclass

WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
)
BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
)
BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the § as published by the Free Software Foundation, either # of "
    "the License, or (at your option) any later version."
)

#: Notices that any licence with a name may have.
SHORT = (
    "SPDX-License-Identifier: §",
    "This work is licensed under the §",
    "Licensed under the §",
    "Licensed under §",
    "Released under the §",
    "Released under §",
    "Distributed under the §",
    "Available under the §",
    "Published under the §",
    "under the terms of the §",
    "License: §",
)


@dataclass(frozen=True)
class License:
    """``named`` is a pattern of its names without version, ``example`` one of them."""

    id: str
    named: str = ""
    example: str = ""
    versions: bool = False
    texts: tuple[str, ...] = ()


def creative_commons(short: str, long: str) -> License:
    other = r"(?![- ](?:SA|NC|ND|Share|Non|No ?Deriv))"
    pattern = rf"(?:CC[- ]{short.replace('-', '[- ]')}|Creative Commons {long.replace('-', '[- ]')}){other}"
    return License(f"CC-{short}", pattern, f"Creative Commons {long} 4.0", True, ("This work is licensed under a § International License.",))


LICENSES = (
    License("MIT", r"(?:MIT|Expat)(?! ?-\d)(?: License)?", "MIT License", texts=(
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software. " + WARRANTY,)),
    License("ISC", r"ISC(?: License)?", "ISC License", texts=(
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",)),
    License("BSD-3-Clause", r"(?:BSD[- ]3[- ]Clause|3-Clause BSD|New BSD)(?: License)?", "BSD-3-Clause License", texts=(BSD_OPENING + BSD_CLAUSES + BSD_NAMES,)),
    License("BSD-2-Clause", r"(?:BSD[- ]2[- ]Clause|2-Clause BSD|Simplified BSD)(?: License)?", "BSD-2-Clause License", texts=(BSD_OPENING + BSD_CLAUSES,)),
    License("BSD", r"BSD(?![- ]\d)(?: License)?", "BSD License", texts=(BSD_OPENING,)),
    License("Apache", r"Apache(?: Software)?(?: License)?", "Apache License, Version 2.0", True, (
        "Licensed under the § (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the "
        "License at http://www.apache.org/licenses/LICENSE-2.0",)),
    License("GPL", r"(?:GNU )?(?:GPL|(?<!Lesser )(?<!Library )(?<!Affero )General Public License)", "GNU General Public License, version 3", True, ("This program " + GNU_HEADER,)),
    License("LGPL", r"(?:GNU )?(?:LGPL|(?:Lesser|Library) General Public License)", "GNU Lesser General Public License, version 2.1", True,
            ("This library " + GNU_HEADER,)),
    License("AGPL", r"(?:GNU )?(?:AGPL|Affero General Public License)", "GNU Affero General Public License, version 3", True, ("This program " + GNU_HEADER,)),
    License("MPL", r"MPL|Mozilla Public License", "Mozilla Public License, v. 2.0", True, (
        "This Source Code Form is subject to the terms of the §. If a copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",)),
    License("EPL", r"EPL|Eclipse Public License", "Eclipse Public License 2.0", True, (
        "This program and the accompanying materials are made available under the terms of the §",)),
    creative_commons("BY", "Attribution"),
    creative_commons("BY-SA", "Attribution-ShareAlike"),
    creative_commons("BY-NC", "Attribution-NonCommercial"),
    creative_commons("BY-ND", "Attribution-NoDerivatives"),
    creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    License("CC0", r"CC0", "CC0 1.0", True, (
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",)),
    License("Unlicense", r"Unlicense", "Unlicense", texts=("This is free and unencumbered software released into the public domain.",)),
    License("All rights reserved", texts=("All rights reserved.",)),
)
