"""Notice templates used for licence detection."""

import re
import string
from dataclasses import dataclass

from lotclock.errors import InputError

# Word delimiters: all ASCII characters except digits and lowercase letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_notice(text: str) -> list[str]:
    """Split a template into words, using the same rules as the document scan."""
    return re.findall(f"[^{SEPARATORS}]+", text.translate(_LOWER))


@dataclass(frozen=True)
class Notice:
    """A licence's label and notice template. Braces mark the key phrases required for a match."""

    label: str
    template: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(words for _, words in self.key_phrases):
            raise InputError(
                f"the notice for {self.label} needs a key phrase in braces"
            )

    @property
    def words(self) -> list[str]:
        """All of the template's words."""
        return tokenize_notice(self.template)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The word offset in the template and the words of each key phrase."""
        return [
            (
                len(tokenize_notice(self.template[: match.start()])),
                tokenize_notice(match[1]),
            )
            for match in re.finditer(r"\{(.*?)\}", self.template)
        ]


# Phrases that identify a licence family anywhere in a text, mapped to the family's label.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard licence headers and common one-line forms, labelled by SPDX identifier.
NOTICES = (
    Notice(
        "agpl-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU Affero General Public"
        " License} as published by the Free Software Foundation, either {version 3} of the License",
    ),
    Notice("all-rights-reserved", "{All rights reserved}"),
    Notice("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Notice(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are"
        " permitted} provided that the following conditions are met",
    ),
    Notice("cc-by-4.0", "{CC BY 4.0}"),
    Notice("cc-by-4.0", "{Creative Commons Attribution 4.0} International"),
    Notice("cc-by-nc-4.0", "{CC BY-NC 4.0}"),
    Notice(
        "cc-by-nc-4.0", "{Creative Commons Attribution-NonCommercial 4.0} International"
    ),
    Notice("cc-by-nc-sa-4.0", "{CC BY-NC-SA 4.0}"),
    Notice("cc-by-nd-4.0", "{CC BY-ND 4.0}"),
    Notice("cc-by-sa-4.0", "{CC BY-SA 4.0}"),
    Notice(
        "cc-by-sa-4.0", "{Creative Commons Attribution-ShareAlike 4.0} International"
    ),
    Notice("cc0-1.0", "{CC0 1.0}"),
    Notice("gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"),
    Notice(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public"
        " License} as published by the Free Software Foundation; either {version 2} of the License",
    ),
    Notice("gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"),
    Notice(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public"
        " License} as published by the Free Software Foundation, either {version 3} of the License",
    ),
    Notice(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with"
        " or without fee} is hereby granted",
    ),
    Notice(
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public"
        " License} as published by the Free Software Foundation",
    ),
    Notice("mit", "Released under the {MIT License}"),
    Notice(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " {without restriction}",
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Notice(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
)
