"""Default license names and standard notices used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for ``label``. A passage must match at least ``min_score`` of its words."""

    label: str
    text: str
    min_score: float = 0.8


# Names of the most common license families, which must match word for word.
FAMILY_NAMES = (
    Template("mit", "MIT License", 1.0),
    Template("apache", "Apache License", 1.0),
    Template("gpl", "General Public License", 1.0),
)

# Other short markers, which must also match word for word.
MARKERS = (
    Template("apache-2.0", "Apache License, Version 2.0", 1.0),
    Template("gpl-2.0", "General Public License, version 2", 1.0),
    Template("gpl-3.0", "General Public License, version 3", 1.0),
    Template("lgpl", "Lesser General Public License", 1.0),
    Template("agpl", "Affero General Public License", 1.0),
    Template("mpl", "Mozilla Public License", 1.0),
    Template("bsd", "BSD License", 1.0),
    Template("cc-by", "CC BY 4.0", 1.0),
    Template("cc-by", "Creative Commons Attribution 4.0", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    Template("cc-by-nd", "CC BY-ND", 1.0),
    Template("cc0", "CC0 1.0", 1.0),
    Template("all-rights-reserved", "All rights reserved", 1.0),
)

# The opening of each license's published notice, fuzzy-matched to allow minor rewording.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose""",
    ),
)

DEFAULT_TEMPLATES = (*FAMILY_NAMES, *MARKERS, *NOTICES)
