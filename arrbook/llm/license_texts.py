"""Labelled training paragraphs for the licence classifier. A family's paragraphs also serve as its templates.

Notices are generated by combining licence names with sentences commonly used to cite them.
"""

UNKNOWN_FAMILY = "unknown"

# Names used for each licence family in notices.
_LICENSE_NAMES = {
    "agpl": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "the AGPLv3",
    ),
    "apache": (
        "the Apache License, Version 2.0",
        "the Apache Software License",
        "Apache-2.0",
        "the Apache 2.0 license",
    ),
    "bsd": (
        "the BSD License",
        "the 3-clause BSD license",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "a BSD-style licence",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC-BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "CC-BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC-BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "epl": ("the Eclipse Public License v2.0", "the Eclipse Public License", "EPL-2.0"),
    "gpl": (
        "the GNU General Public License",
        "the GNU General Public License, version 3",
        "the GNU GPL version 2",
        "GPL-3.0-or-later",
        "the GPLv2",
        "the GPLv3",
    ),
    "isc": ("the ISC License", "ISC"),
    "lgpl": (
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
        "LGPL-2.1",
        "the LGPLv3",
    ),
    "mit": ("the MIT License", "the MIT licence", "MIT", "an MIT-style license"),
    "mpl": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0", "the Unlicense"),
    UNKNOWN_FAMILY: (
        "the Artistic License 2.0",
        "the zlib License",
        "the Open Font License, Version 1.1",
        "a separate agreement",
        "state law",
        "the General Data Act, version 3",
        "a public license",
    ),
}

# Sentences that cite a licence by name.
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This software is distributed under the terms of {}.",
    "The content of this page is available under {} unless otherwise noted.",
    "Copyright (c) 2019 The Authors. All rights reserved. Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Characteristic excerpts from the licence texts.
_LICENSE_EXCERPTS = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License "
        'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright 2021 The Publisher. All rights reserved.",
        "Copyright (c) 2019 The Authors. All rights reserved.",
        "(c) The Company, Inc. All Rights Reserved.",
        "All rights reserved. No part of this publication may be reproduced without written permission.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    # Hard negatives: synthetic prose that shares vocabulary with licences.
    UNKNOWN_FAMILY: (
        "She studied at MIT and later taught a course on software there.",
        "Wir fahren mit dem Zug und kommen mit allen Koffern an.",
        "The Apache web server was upgraded to version 2.4 last night.",
        "You need a driving license to rent a car, and a licence for the boat.",
        "The general public was not admitted to the hearing.",
        "The prisoner was released under strict conditions.",
        "All seats are reserved, and passengers have the same rights on all trains.",
        "A gnu is a large antelope; the lesser kudu is smaller.",
        "BSD and GNU tools differ in their options, as noted on this page.",
        "The House of Commons debated support for creative work.",
        "Please cc me on the mail by 4 o'clock.",
        "The eclipse was seen in NC, ND and SA.",
        "Mozilla released version 3.0 of the program, and the source code is available.",
        "Permission was granted to build on the site, free of charge.",
        "This file holds a copy of the documentation for the library.",
        "The authors registered a domain for the public launch of the company in 2019.",
        "Copyright law is subject to change, and the terms of use may be updated.",
        "A licensed electrician must do this work.",
    ),
}


def build_labelled_paragraphs() -> list[tuple[str, str]]:
    """Return ``(family, paragraph)`` training pairs. The family may be ``unknown``."""
    notices = [
        (family, template.format(name))
        for family, names in _LICENSE_NAMES.items()
        for name in names
        for template in _NOTICE_TEMPLATES
    ]
    return notices + [
        (family, excerpt)
        for family, excerpts in _LICENSE_EXCERPTS.items()
        for excerpt in excerpts
    ]
