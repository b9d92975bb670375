"""Wordings of licences: short phrases, and the notices that public licences ask their users to add."""

from __future__ import annotations

import re
from dataclasses import dataclass

NO_WORD = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def words_of(text: str) -> list[str]:
    """The words that scans compare: no punctuation, A-Z in lower case."""
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    return [w for w in re.split(f"[{NO_WORD}]+", lowered) if w]


@dataclass(frozen=True)
class Wording:
    """A licence wording. ``key`` is the phrase in it that no notice lacks; of all its words four
    in five must stand about where the wording has them."""

    label: str
    text: str
    key: str


BASE = (
    Wording("cc-by", "cc by", "cc by"),
    Wording("gpl", "general public license", "general public license"),
    Wording("reserved", "all rights reserved", "all rights reserved"),
)

# One-line statements, and the first words of long notices for texts that quote no more.
OPENINGS = (
    Wording("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    Wording("mit", "Released under the MIT License", "mit license"),
    Wording("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy", "hereby granted free of charge"),
    Wording("bsd", "Redistribution and use in source and binary forms", "source and binary forms"),
    Wording("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
    Wording("cc-by-nc", "Licensed under CC BY-NC", "cc by nc"),
    Wording("cc-by-sa", "Licensed under CC BY-SA", "cc by sa"),
    Wording("cc", "Licensed under a Creative Commons Attribution license", "creative commons"),
)

# Whole notices, as the licences word them.
NOTICES = (
    Wording(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
        "required by applicable law or agreed to in writing",
    ),
    Wording(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
        "to deal in the software without restriction",
    ),
    Wording(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "for any purpose with or without fee",
    ),
    Wording(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
        "must retain the above copyright notice",
    ),
    Wording(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
        "published by the free software foundation",
    ),
    Wording(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "copy of the mpl",
    ),
    Wording(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
        "released into the public domain",
    ),
    Wording(
        "cc-by",
        "This work is licensed under the Creative Commons Attribution 4.0 International License.",
        "creative commons attribution 4 0",
    ),
    Wording(
        "cc-by-sa",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
        "creative commons attribution sharealike",
    ),
    Wording(
        "cc-by-nc",
        "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
        "creative commons attribution noncommercial",
    ),
)
