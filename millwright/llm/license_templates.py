"""Licence notice templates. Matching ignores case and punctuation; key phrases in braces must match word for word."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence label and its notice text, which must contain at least one `{key phrase}`."""

    label: str
    text: str


# The shortest phrases that identify a licence unambiguously.
BASE_PHRASES = (
    LicenseTemplate("mit", "{under the MIT license}"),
    LicenseTemplate("apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
)

# The licences' recommended notices or opening text, plus common short forms.
NOTICES = (
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the {Apache License}, Version {2.0} (the License); you may not use this file except in "
        "compliance with the License",
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)

# The label, name and version of each GNU licence.
_GNU_LICENSES = (
    ("gpl-2", "GNU General Public License", "version 2"),
    ("gpl-3", "GNU General Public License", "version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "version 3"),
    ("agpl-3", "GNU Affero General Public License", "version 3"),
)
_GNU_WORDINGS = (
    "under the {%s}, {%s}",
    "under the terms of the {%s} as published by the Free Software Foundation, either {%s} of the License",
)
GNU_NOTICES = tuple(
    LicenseTemplate(label, notice_format % (name, version))
    for label, name, version in _GNU_LICENSES
    for notice_format in _GNU_WORDINGS
)

# SPDX identifier prefixes for some of these labels.
_SPDX_IDS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
}
SPDX_TAGS = tuple(
    LicenseTemplate(label, f"{{SPDX-License-Identifier: {spdx_id}}}")
    for label, spdx_id in _SPDX_IDS.items()
)

TEMPLATES = (*BASE_PHRASES, *NOTICES, *GNU_NOTICES, *SPDX_TAGS)
