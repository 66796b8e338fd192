"""Licence recognition by sentences and ordered rules.

A text becomes the sequence of known licence sentences it contains; sentences
are compared without case, punctuation and line breaks.  A licence is found
where its rule's sentences follow each other in that sequence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU_TERMS = ("you can redistribute it and/or modify it under the terms of the GNU {} General Public License as "
              "published by the Free Software Foundation")
_LATER = "either version {} of the License, or (at your option) any later version"

# Sentences of public licences and notices, by identifier.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    # The same with the address in a paragraph of its own.
    "apache-obtain": "You may obtain a copy of the License at",
    "apache-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the "
                    'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
                    "either express or implied",
    "mit-short": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
                 "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
                 "NONINFRINGEMENT",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3",
    "gpl2-short": "This work is licensed under the GNU General Public License, version 2",
    "gpl-free": "This program is free software",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                  "any later version",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 2 of the License, or (at your option) "
                  "any later version",
    # The same terms with a semicolon, which ends a sentence.
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation",
    "version2-or-later": "either version 2 of the License, or (at your option) any later version",
    "version3-or-later": "either version 3 of the License, or (at your option) any later version",
    "lgpl-terms": _GNU_TERMS.format("Lesser"),
    "lgpl21-terms": f"{_GNU_TERMS}, {_LATER}".format("Lesser", "2.1"),
    "lgpl3-terms": f"{_GNU_TERMS}, {_LATER}".format("Lesser", "3"),
    "agpl-terms": _GNU_TERMS.format("Affero"),
    "agpl3-terms": f"{_GNU_TERMS}, {_LATER}".format("Affero", "3"),
    "version2.1-or-later": _LATER.format("2.1"),
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies",
    "isc-grant-old": "Permission to use, copy, modify, and distribute this software for any purpose with or without "
                     "fee is hereby granted, provided that the above copyright notice and this permission notice "
                     "appear in all copies",
    # The version behind "v." is a sentence of its own; the address repeats it.
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at "
                 "https://mozilla.org/MPL/2.0/",
    "mpl2-copy-http": "If a copy of the MPL was not distributed with this file, You can obtain one at "
                      "http://mozilla.org/MPL/2.0/",
    "ccbync-short": "Licensed under CC BY-NC 4.0",
    "ccby-short": "Licensed under CC BY 4.0",
    "ccby-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "ccbysa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
           "to this work",
    "unlicense-domain": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
    # What follows the colon is a sentence of its own.
    "spdx": "SPDX-License-Identifier:",
}

# Licences named by such a line.
SPDX_NAMES = ["0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0",
              "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC",
              "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense"]

# Licences as README files name them, and the file that they point to.
README_NAMES = {"MIT License": "MIT", "ISC License": "ISC", "Apache License 2.0": "Apache-2.0",
                "Apache 2.0 License": "Apache-2.0", "BSD 3-Clause License": "BSD-3-Clause",
                "GNU General Public License v3.0": "GPL-3.0", "Mozilla Public License 2.0": "MPL-2.0"}
README_ENDINGS = ["", " - see the LICENSE file", " - see the LICENSE file for details",
                  " - see the [LICENSE](LICENSE) file for details", " - see the LICENSE.md file for details",
                  " - see the [LICENSE.md](LICENSE.md) file for details"]

SENTENCES |= {f"name-{name}": name for name in SPDX_NAMES}
SENTENCES |= {f"readme-{n}-{name}": f"This project is licensed under the {name}{ending}"
              for name in README_NAMES for n, ending in enumerate(README_ENDINGS)}

# Sentences that make up each licence notice, in order.
RULES = [
    ("Apache-2.0", ["apache-short"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-comply", "apache-copy", "apache-as-is"]),
    ("Apache-2.0", ["apache-comply", "apache-obtain", "apache-address", "apache-as-is"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("GPL-3.0", ["gpl3-short"]),
    ("GPL-2.0", ["gpl2-short"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-terms"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-terms", "version3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-terms"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-terms", "version2-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl21-terms"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "version2.1-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-terms"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "version3-or-later"]),
    ("AGPL-3.0-or-later", ["agpl3-terms"]),
    ("AGPL-3.0-or-later", ["agpl-terms", "version3-or-later"]),
    # The clause on names, which tells the BSD licences apart, is worded differently by each holder.
    ("BSD", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-old"]),
    ("MPL-2.0", ["mpl-subject", "mpl2-copy"]),
    ("MPL-2.0", ["mpl-subject", "mpl2-copy-http"]),
    ("CC-BY-NC-4.0", ["ccbync-short"]),
    ("CC-BY-4.0", ["ccby-short"]),
    ("CC-BY-4.0", ["ccby-long"]),
    ("CC-BY-SA-4.0", ["ccbysa-long"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense-domain"]),
    ("all-rights-reserved", ["reserved"]),
    *[(name, ["spdx", f"name-{name}"]) for name in SPDX_NAMES],
    *[(licence, [f"readme-{n}-{name}"]) for name, licence in README_NAMES.items() for n in range(len(README_ENDINGS))],
]

SENTENCE_END = r"(?<=[.!?;:])\s+|\n[^\p{L}\p{N}\n]*\n"


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def _plain(text: str) -> str:
    return re.sub("[^a-z0-9]+", " ", text.lower()).strip()


def sentence_ids(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences in ``text``, in order.

    Sentences end at punctuation before white space and at lines without
    letters and digits, such as blank ones or those of a comment's frame.  They
    may be wrapped over lines; where one is unknown as a whole, its single
    lines are looked up.
    """
    parts = {_plain(sentence): name for name, sentence in sentences.items()}
    known = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])

    def look_up(part: Column) -> Column:
        return F.try_element_at(known, _normalised(part))

    def of_sentence(sentence: Column) -> Column:
        whole = look_up(sentence)
        lines = F.filter(F.transform(F.split(sentence, "\\n+"), look_up), lambda x: x.isNotNull())
        return (F.when(whole.isNotNull(), F.array(whole))
                .when(F.contains(sentence, F.lit("\n")), lines)
                .otherwise(F.array().cast("array<string>")))

    return F.flatten(F.transform(F.split(text, SENTENCE_END), of_sentence))


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licences that every text states: doc_id, licences, sentences (identifiers in order).

    Both arrays are empty where nothing is found and for null or empty texts;
    ``licences`` names each licence once, in the order of ``rules``.  Each
    input row gives one row, repeated ones too; an empty table gives none;
    other columns are ignored.
    """
    found = docs.select(F.col(id_col).alias("doc_id"),
                        sentence_ids(F.coalesce(F.col(text_col), F.lit("")), sentences).alias("sentences"))
    line = F.concat(F.lit("|"), F.array_join("sentences", "|"), F.lit("|"))
    matches = F.array(*[F.when(F.contains(line, F.lit("|" + "|".join(ids) + "|")), F.lit(name))
                        for name, ids in rules])
    return found.select("doc_id", F.array_distinct(F.array_compact(matches)).alias("licences"), "sentences")
