"""Default phrases and templates for license detection."""

# (label, phrase) pairs. Each phrase identifies a license wherever it appears in a text.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, template) pairs: characteristic sentences from public licenses and their standard notices.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form "
        "or by any means",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
