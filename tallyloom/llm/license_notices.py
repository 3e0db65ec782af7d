"""Phrases and templates for common license notices. Labels are lowercase SPDX identifiers."""

# Phrases that indicate a license wherever their words appear consecutively.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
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

# Short notices and a distinctive sentence from each license's standard header.
LICENSE_TEMPLATES = {
    "agpl-3.0": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd-2-clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "bsd-3-clause": [
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission"
    ],
    "cc0-1.0": ["CC0 1.0 Universal"],
    "gfdl-1.3": ["GNU Free Documentation License"],
    "gpl-2.0": ["General Public License, version 2"],
    "gpl-3.0": ["General Public License, version 3"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    **{
        f"cc-{short_name.lower()}-{version}": [
            f"CC {short_name} {version}",
            f"{full_name} {version} {jurisdiction}",
        ]
        for short_name, full_name in _CREATIVE_COMMONS_NAMES.items()
        for version, jurisdiction in [("3.0", "Unported"), ("4.0", "International")]
    },
}
