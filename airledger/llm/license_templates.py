"""Text templates for detecting common licenses."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class Template(NamedTuple):
    """A license notice or text, labeled with its SPDX identifier where one exists."""

    license: str
    category: str
    text: str


# Maps each license to its category, its common one-line notices, and the opening of its standard header or text.
_NOTICE_TEXTS = {
    "All-Rights-Reserved": (RESTRICTED, "All rights reserved"),
    "Apache-2.0": (PERMISSIVE, "under the Apache License, Version 2.0"),
    "BSD": (
        PERMISSIVE,
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "CC0-1.0": (PERMISSIVE, "CC0 1.0 Universal"),
    "ISC": (
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MIT": (
        PERMISSIVE,
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": (
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain",
    ),
}

# GNU licenses: (short name, full name, version).
_GNU = (
    ("AGPL", "Affero General Public License", "3"),
    ("GPL", "General Public License", "2"),
    ("GPL", "General Public License", "3"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3"),
)

# Creative Commons licenses: (condition codes, full name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
)

_NOTICES = (
    *(
        Template(name, category, text)
        for name, (category, *texts) in _NOTICE_TEXTS.items()
        for text in texts
    ),
    *(
        Template(
            f"{short_name}-{float(version)}",
            COPYLEFT,
            f"GNU {full_name}{separator} version {version}",
        )
        for short_name, full_name, version in _GNU
        for separator in (",", " as published by the Free Software Foundation, either")
    ),
    *(
        Template(f"CC-{conditions}-{version}", category, f"{name} {version}")
        for conditions, full_name, category in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for name in (f"CC {conditions}", f"Creative Commons {full_name}")
    ),
)


def _load_full_texts() -> Iterator[Template]:
    """Yield standard headers and full texts (without appendices) from `<license>[_<variant>].txt` files."""
    categories = {notice.license: notice.category for notice in _NOTICES}
    for file in sorted(
        (files("airledger.llm") / "license_texts").iterdir(), key=lambda file: file.name
    ):
        if file.name.endswith(".txt"):
            name = file.name.removesuffix(".txt").partition("_")[0]
            yield Template(
                name,
                categories[name],
                " ".join(file.read_text(encoding="utf-8").split()),
            )


TEMPLATES = (*_NOTICES, *_load_full_texts())
