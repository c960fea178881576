"""Default license templates and phrases for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. Templates in the same ``family`` differ by only a few words."""

    label: str
    family: str
    text: str


# Maps a phrase to its license label. The words of a phrase must match consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard short notices and opening sentences of widely used public licenses.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate("mit", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate("apache-2", "apache", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2", "apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("gpl", "gnu", "GNU General Public License"),
    LicenseTemplate("lgpl", "gnu", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "gnu", "GNU Affero General Public License"),
    LicenseTemplate("gfdl", "gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl-2", "mozilla", "Mozilla Public License 2.0"),
    LicenseTemplate("cc-by", "cc", "Licensed under CC BY"),
    LicenseTemplate("cc-by-sa", "cc", "Licensed under CC BY-SA"),
    LicenseTemplate("cc-by-nd", "cc", "Licensed under CC BY-ND"),
    LicenseTemplate("cc-by-nc", "cc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by", "cc", "Creative Commons Attribution License"),
    LicenseTemplate(
        "cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike License"
    ),
    LicenseTemplate(
        "cc-by-nd", "cc", "Creative Commons Attribution-NoDerivatives License"
    ),
    LicenseTemplate(
        "cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial License"
    ),
    LicenseTemplate("cc0", "cc0", "CC0 Public Domain Dedication"),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "proprietary", "All rights reserved"),
)
