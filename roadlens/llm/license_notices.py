"""Usual notices, standard headers, titles and opening terms of common licences, by name and version."""

from __future__ import annotations

_GNU = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)
_GNU_NOTICES = (
    "{long} Version {v}",
    "This work is licensed under the {long}, version {v}.",
    "Licensed under the {short} v{v}.",
    "Licensed under the {short}v{v}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {long} as published by "
    "the Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
    "You can redistribute it and/or modify it under the terms of the {long} version {v} as published by the Free Software Foundation.",
)
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_TERMS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
              "the following conditions are met:")

#: Open licences often reserve all other rights, so this one only counts where no other fits.
RESERVED = "Proprietary"

NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.", "The MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "ISC": ("Licensed under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "BSD-2-Clause": (_BSD_TERMS, "Licensed under the BSD 2-Clause License.", "BSD 2-Clause License"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "BSD 3-Clause License"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "BSL-1.0": ("Boost Software License - Version 1.0", "Distributed under the Boost Software License, Version 1.0."),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal", "Creative Commons Legal Code CC0 1.0 Universal", "Licensed under CC0 1.0."),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    "MPL-2.0": ("Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    RESERVED: ("All rights reserved.",),
}
NOTICES |= {f"Apache-{v}": (
    f"Apache License Version {v}", f"Licensed under the Apache License, Version {v}.",
    f'Licensed under the Apache License, Version {v} (the "License"); you may not use this file except in compliance with the License.',
) for v in ("1.1", "2.0")}
NOTICES |= {f"EPL-{v}": (
    f"Eclipse Public License - v {v}",
    f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{v}",
) for v in ("1.0", "2.0")}
NOTICES |= {f"{short}-{v if '.' in v else v + '.0'}": tuple(n.format(long=long, short=short, v=v) for n in _GNU_NOTICES)
            for short, long, versions in _GNU for v in versions}
NOTICES |= {f"CC-{short}-{v}": (
    f"Licensed under CC {short} {v}.", f"This work is licensed under a Creative Commons {long} {v} International License.",
) for short, long in _CREATIVE_COMMONS.items() for v in ("2.0", "3.0", "4.0")}

#: Terms further down that make a licence a stricter one with the same opening.
STRICTER = {"BSD-2-Clause": (
    (r"advertising\W+materials\W+mentioning", "BSD-4-Clause"),
    (r"neither\W+the\W+names?\W+of|may\W+not\W+be\W+used\W+to\W+endorse", "BSD-3-Clause"),
)}
