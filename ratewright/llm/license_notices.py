"""Templates for license detection. Square brackets mark key phrases, which must match word for word."""

# License names, matched anywhere in the text regardless of context.
LICENSE_NAMES = (
    ("mit", "[MIT License]"),
    ("apache", "[Apache License]"),
    ("gpl", "[General Public License]"),
)

# Standard notice text, grant text and short identifiers for public licenses.
LICENSE_NOTICES = (
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    ("mit", "[MIT Licence]"),
    ("apache-2.0", "under the [Apache License, Version 2.0]"),
    ("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    ("apache-2.0", "[apache.org/licenses/LICENSE-2.0]"),
    (
        "gpl-2.0",
        "GNU [General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    ("gpl-2.0", "GNU [General Public License], [version 2]"),
    ("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    (
        "gpl-3.0",
        "GNU [General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    ("gpl-3.0", "GNU [General Public License], [version 3]"),
    ("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    ("lgpl", "GNU [Lesser General Public License]"),
    ("lgpl", "GNU [Library General Public License]"),
    ("lgpl", "[SPDX-License-Identifier: LGPL]"),
    ("agpl", "GNU [Affero General Public License]"),
    ("agpl", "[SPDX-License-Identifier: AGPL]"),
    ("mpl", "the [Mozilla Public License]"),
    ("mpl", "[SPDX-License-Identifier: MPL]"),
    ("epl", "the [Eclipse Public License]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    ("bsd", "[BSD License]"),
    ("bsd", "[BSD 2-Clause]"),
    ("bsd", "[BSD 3-Clause]"),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    ("boost", "[Boost Software License]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    ("cc0", "[CC0 1.0]"),
    ("cc-by", "[Creative Commons Attribution]"),
    ("cc-by", "[under CC BY]"),
    ("cc-by", "[CC BY 4.0]"),
    ("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    ("cc-by-sa", "under [CC BY-SA]"),
    ("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    ("cc-by-nd", "under [CC BY-ND]"),
    ("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    ("cc-by-nc", "under [CC BY-NC]"),
    ("all-rights-reserved", "[All rights reserved]"),
)
