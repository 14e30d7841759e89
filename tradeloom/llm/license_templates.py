"""Phrases and standard notices used for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a licence. Matching ignores case and punctuation.

    A passage matches if its word-level edit similarity is at least ``min_score`` and it contains the ``key_words``.
    """

    label: str
    text: str
    min_score: float = 1.0
    key_words: str = ""


def _make_notice_template(label: str, key_words: str, text: str) -> Template:
    return Template(label, text, 0.7, key_words)


# Every scan reports the positions of these three phrases.
BASE_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Common licence names, followed by the standard notices that licence stewards ask authors to attach to their work.
NOTICES = (
    Template("agpl", "Affero General Public License"),
    Template("apache", "Apache License"),
    Template("bsd", "BSD License"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mpl", "Mozilla Public License"),
    _make_notice_template(
        "apache", "Apache", "Licensed under the Apache License, Version 2.0"
    ),
    _make_notice_template(
        "apache",
        "Apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    _make_notice_template(
        "bsd",
        "redistribution",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ),
    _make_notice_template(
        "cc-by",
        "Creative Commons Attribution",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    _make_notice_template(
        "cc-by-nc",
        "NonCommercial",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    _make_notice_template(
        "cc-by-sa",
        "ShareAlike",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    _make_notice_template(
        "gpl",
        "GNU General",
        "This work is licensed under the GNU General Public License, version 3",
    ),
    _make_notice_template(
        "gpl",
        "GNU",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version""",
    ),
    _make_notice_template(
        "isc",
        "fee",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    _make_notice_template(
        "mit",
        "permission",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    ),
    _make_notice_template(
        "mpl",
        "Mozilla",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    _make_notice_template(
        "unlicense",
        "public domain",
        "This is free and unencumbered software released into the public domain",
    ),
)
