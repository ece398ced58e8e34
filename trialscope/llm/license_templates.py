"""Templates of common licences: titles, usual notices, headers and full texts.

Licences are named by their SPDX identifiers. The files in `license_texts` hold
full texts word for word.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

#: Each licence's titles. A GNU title without a version allows any, so it stands for the newest.
TITLES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License, version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License, version 3, 29 June 2007", "GNU General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License, version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License, version 3, 29 June 2007", "GNU Lesser General Public License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License, version 3, 19 November 2007", "GNU Affero General Public License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
} | {
    f"CC-{short}-4.0": [f"CC {short} 4.0", f"Creative Commons {long} 4.0 International License", f"Creative Commons {long} 4.0 International Public License", f"{long} 4.0 International"]
    for short, long in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}

#: How notices name a title.
FORMS = ["{}", "Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "Use of this source code is governed by the {}"]

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but "
    "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {} for more details."
)

#: Headers of source files, and statements that name no licence.
NOTICES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
     "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
     'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
     "See the License for the specific language governing permissions and limitations under the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
     "file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((name, GNU_HEADER.format(title, version, title)) for name, title, version in [
        ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
        ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ]),
    ("all rights reserved", "All rights reserved."),
    ("all rights reserved", "Copyright. All rights reserved."),
    ("public domain", "This work is in the public domain."),
    ("public domain", "Released into the public domain."),
    ("public domain", "Dedicated to the public domain."),
]


def templates(spark: SparkSession) -> DataFrame:
    """All templates as `license` and `text`."""
    rows = [(name, form.format(title)) for name, titles in TITLES.items() for title in titles for form in FORMS] + NOTICES
    for file in files("trialscope.llm").joinpath("license_texts").iterdir():
        rows.append((file.name.removesuffix(".txt"), file.read_text("utf-8")))
    return spark.createDataFrame(rows, "license string, text string").coalesce(1)
