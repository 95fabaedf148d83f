"""Reference phrases and templates for license detection, as (label, text) pairs."""

# Short phrases that match wherever their words appear consecutively.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# SPDX identifier for each label. The version is omitted where a label covers several versions.
_SPDX_IDENTIFIERS = {
    "agpl": "AGPL",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "cc0": "CC0-1.0",
    "gpl": "GPL",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Common one-line notices and the opening sentences of standard license headers.
TEMPLATES = (
    *(
        (label, f"SPDX-License-Identifier: {identifier}")
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
    *(
        (f"cc-{short_name.lower()}", f"CC {short_name} 4.0")
        for short_name in _CREATIVE_COMMONS_NAMES
    ),
    *(
        (f"cc-{short_name.lower()}", f"Creative Commons {full_name} License.")
        for short_name, full_name in _CREATIVE_COMMONS_NAMES.items()
    ),
    ("agpl", "Under the GNU Affero General Public License."),
    ("all-rights-reserved", "All rights reserved."),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met.",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication."),
    ("gpl", "Under the GNU General Public License."),
    ("lgpl", "Under the GNU Lesser General Public License."),
    ("lgpl", "Under the GNU Library General Public License."),
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
