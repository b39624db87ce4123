"""Text templates for detecting common licences."""

from importlib import resources
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """One text variant of a licence, named by its SPDX identifier where one exists.

    If ``is_full`` is true, the text has the complete terms; otherwise it is a notice or an excerpt.
    """

    licence: str
    text: str
    is_full: bool = False


# Names used for each licence in one-line notices.
LICENCE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
}

# Opening phrases of one-line notices.
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

# The distinguishing paragraph of each licence or of its standard file header.
NOTICE_PARAGRAPHS = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    "BSD-3-Clause": """
        Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
    "GPL-2.0": """
        This program is free software; you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation; either
        version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Full licence texts, loaded from one file per identifier.
FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(
        (resources.files(__package__) / "licence_texts").iterdir(), key=str
    )
    if file.name.endswith(".txt")
}

# The text after this marker only explains how to apply the licence, and many copies omit it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# These licences have no text file and would be misclassified as a related licence with mostly the
# same terms. Substituting their title into the related text distinguishes them. The results are
# not the official licence texts.
DERIVED_FULL_TEXTS = {
    "AGPL-3.0": FULL_TEXTS["GPL-3.0"]
    .replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")
    .replace("29 June 2007", "19 November 2007"),
    "CC-BY-4.0": FULL_TEXTS["CC-BY-SA-4.0"].replace("-ShareAlike", ""),
    "CC-BY-NC-4.0": FULL_TEXTS["CC-BY-SA-4.0"].replace("-ShareAlike", "-NonCommercial"),
}

COMMON_LICENCES = (
    *(LicenceTemplate(licence, text) for licence, text in NOTICE_PARAGRAPHS.items()),
    *(
        LicenceTemplate(licence, f"{prefix} {name}.")
        for licence, names in LICENCE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    *(
        LicenceTemplate(licence, f"SPDX-License-Identifier: {licence}")
        for licence in LICENCE_NAMES
    ),
    *(
        LicenceTemplate(licence, variant, is_full=True)
        for licence, text in (DERIVED_FULL_TEXTS | FULL_TEXTS).items()
        for variant in dict.fromkeys([text, text.partition(END_OF_TERMS)[0]])
    ),
)
