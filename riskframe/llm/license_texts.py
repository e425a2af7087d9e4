"""Phrases and templates for licence detection, keyed by label."""

# Short phrases that require an exact match.
PHRASES = {
    "mit": ("under the mit license",),
    "apache-2": ("apache license version 2",),
    "cc-by-nc": ("cc by nc",),
}

# Names and opening sentences of public licence notices, used for fuzzy matching.
TEMPLATES = {
    "agpl": ("GNU Affero General Public License",),
    "all-rights-reserved": ("All rights reserved",),
    "apache-2": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "under the BSD license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "cc-by": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-nc": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0 Universal",),
    "gpl": ("GNU General Public License", "SPDX-License-Identifier: GPL"),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "lgpl": ("GNU Lesser General Public License",),
    "mit": (
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "mpl": ("Mozilla Public License",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
