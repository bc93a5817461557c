"""Text templates used to detect licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text for the license identified by ``label``.

    A span matches if it scores at least ``min_score`` and contains all ``key_phrases`` verbatim.
    Key phrases distinguish licenses whose texts are otherwise nearly identical.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    min_score: float = 0.8


def phrase(label: str, text: str) -> Template:
    """Create a template that requires an exact word-for-word match."""
    return Template(label, text, min_score=1.0)


BASE_PHRASES = (
    phrase("mit", "under the MIT License"),
    phrase("apache-2", "Apache License, Version 2"),
    phrase("cc-by-nc", "CC BY-NC"),
)

# Maps SPDX identifiers of common licenses, without suffixes such as "-only", to their labels.
_SPDX_LABELS = {
    "AGPL-3.0": "agpl-3",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "BSL-1.0": "boost-1",
    "CC0-1.0": "cc0",
    "EPL-2.0": "epl-2",
    "GFDL-1.3": "gfdl",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}

# Names of common licenses and excerpts from their official standard notices.
TEMPLATES = (
    *BASE_PHRASES,
    phrase("all-rights-reserved", "All rights reserved"),
    *(
        phrase(label, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, label in _SPDX_LABELS.items()
    ),
    *(phrase("cc-by", f"CC BY {version}") for version in ("2.0", "3.0", "4.0")),
    phrase("cc-by-nd", "CC BY-ND"),
    phrase("cc-by-sa", "CC BY-SA"),
    phrase("cc-by", "Creative Commons Attribution 4.0"),
    phrase("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    phrase("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    phrase("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    phrase("cc-by-nd", "Creative Commons Attribution-NoDerivs"),
    phrase("bsd", "BSD 2-Clause License"),
    phrase("bsd", "BSD 3-Clause License"),
    phrase("boost-1", "Boost Software License, Version 1.0"),
    phrase("epl-2", "Eclipse Public License 2.0"),
    phrase("gfdl", "GNU Free Documentation License"),
    phrase("cc0", "CC0 1.0 Universal"),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        ("Apache",),
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("public domain",),
    ),
    *(
        Template(
            label, notice_format.format(name, version), (name, f"version {version}")
        )
        for label, name, version in (
            ("gpl-2", "GNU General", "2"),
            ("gpl-3", "GNU General", "3"),
            ("lgpl-2.1", "GNU Lesser General", "2.1"),
            ("lgpl-3", "GNU Lesser General", "3"),
            ("agpl-3", "GNU Affero General", "3"),
        )
        for notice_format in (
            "licensed under the {} Public License, version {}",
            """you can redistribute it and/or modify it under the terms of the {} Public License as
            published by the Free Software Foundation, either version {} of the License""",
        )
    ),
)
