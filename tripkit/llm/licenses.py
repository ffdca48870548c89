"""Finding licence notices in documents by their similarity to templates."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FREE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
_NO_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have "
    "received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_GNU = [
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
    'shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY '
    "OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
    "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR "
    "THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_BSD_END = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF "
    "USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies."
)
_ISC_END = (
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
    "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_END = (
    " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
    "language governing permissions and limitations under the License."
)

#: The customary notices of common licences, short and in full, and the texts of the short licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Proprietary", "All rights reserved."),
    ("MIT", _MIT),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_END),
    ("ISC", _ISC),
    ("ISC", _ISC + _ISC_END),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + _APACHE_END),
    *((name, _FREE.format(title, version)) for name, title, version in _GNU),
    *((name, (_FREE + _NO_WARRANTY).format(title, version)) for name, title, version in _GNU),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]


def scan_licenses(
    docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, threshold: float = 0.8
) -> DataFrame:
    """The passages of every document that resemble a licence template.

    ``templates`` has the columns ``license`` and ``notice``. A passage is any run of
    words, across line breaks and from any place in a line. Passages and notices are
    compared by Dice's coefficient over their pairs of neighbouring words
    (lower-case letters and digits count), repeats included.

    Returns ``id``, ``line`` (where the passage begins, from 0), ``license``,
    ``similarity`` and ``notice`` (the passage as it stands), one row per passage.
    Of passages that share words, the one with the most pairs in common
    less those that are not stays, then the more similar one, then the first by
    licence name. Null and empty texts and notices of fewer than two words match nothing.
    """
    known = [r for r in templates.select("license", _pairs(F.col("notice")).alias("expected")).collect() if r["expected"]]
    sized = [(r["license"], r["expected"], *_bounds(r["expected"], threshold)) for r in known]
    kind = "license string, expected array<string>, least int, longest int, shared int"
    filed = docs.sparkSession.createDataFrame(sized, kind).agg(F.collect_list(F.struct("*")).alias("templates"))
    telling = F.split(F.lit("|".join(sorted({p for r in known for p in _telling(r["expected"], threshold)}))), "[|]")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    windows = (
        rows.withColumn("pairs", _pairs(F.col("text"))).where(F.arrays_overlap("pairs", telling)).crossJoin(F.broadcast(filed))
        .select("id", "text", F.filter(F.expr(_WINDOWS), lambda w: w["similarity"] >= threshold).alias("windows"))
    )
    found = windows.where("size(windows) > 0").select("id", "text", F.expr(_APART).alias("windows"))
    return found.select("id", F.expr(_PASSAGES)).select("id", "passage.*")


def _bounds(expected: list[str], threshold: float) -> tuple[int, int, int]:
    """Pairs that a similar passage has in common with a notice at least, its most pairs, and the least distinct ones in common."""
    n = len(expected)
    least = math.ceil(n * threshold / (2 - threshold) - 1e-9)
    return least, math.floor(n * (2 - threshold) / threshold + 1e-9), max(1, least - n + len(set(expected)))


def _telling(expected: list[str], threshold: float) -> list[str]:
    """Pairs of which every similar passage has one; long ones, as these are rare elsewhere."""
    spare, chosen = len(expected) - _bounds(expected, threshold)[0], []
    for pair, uses in sorted(Counter(expected).items(), key=lambda x: (-len(x[0]), x[0])):
        if spare < 0:
            break
        chosen.append(pair)
        spare -= uses
    return chosen


#: For each template and each pair that the text shares with it, the most similar passage from
#: there on. ``back`` is where a pair must not reach back to: with that place, the passage would
#: hold the pair more often than the template. Arrays of one element name a value.
_WINDOWS = """
    transform(array(pairs), own -> flatten(transform(
        filter(templates, t -> size(array_intersect(t.expected, own)) >= t.shared), t -> transform(array(
        filter(transform(own, (p, i) -> struct(i AS at, p AS pair)), h -> array_contains(t.expected, h.pair))), hits -> transform(array(
        transform(hits, (h, k) -> struct(k, h.at AS at, transform(array(
            filter(slice(hits, greatest(1, k - t.longest + 1), least(k, t.longest)), g -> g.pair = h.pair)),
            same -> coalesce(get(same, size(same) - size(filter(t.expected, q -> q = h.pair))).at, -1))[0] AS back))), marks ->
        transform(
            filter(marks, s -> coalesce(get(marks, s.k + t.least - 1).at < s.at + t.longest, false)),
            s -> array_max(transform(
                filter(slice(marks, s.k + 1, t.longest), g -> g.at < s.at + t.longest AND g.back < s.at),
                (g, n) -> struct(2D * (n + 1) / (g.at - s.at + 1 + size(t.expected)) AS similarity,
                                 2 * (n + 1) - (g.at - s.at + 1) AS gain, s.at AS begin, g.at AS end, t.license AS license)))))[0])[0])))[0]
"""

#: Of passages that share words, the best.
_APART = """
    aggregate(array_sort(transform(windows, w -> struct(-w.gain AS loss, -w.similarity AS distance, w.license, w.begin, w.end))),
              slice(transform(windows, w -> struct(-w.gain AS loss, -w.similarity AS distance, w.license, w.begin, w.end)), 1, 0),
              (taken, w) -> IF(exists(taken, x -> x.begin <= w.end + 1 AND w.begin <= x.end + 1), taken, concat(taken, array(w))))
"""

#: The passages as they stand: their words with all that follows each, up to the last one's next space.
_PASSAGES = r"""
    explode(transform(array(regexp_extract_all(text, r'[\p{L}\p{N}]+[^\p{L}\p{N}]*', 0)), words -> transform(windows, w -> struct(
        size(split(concat(regexp_extract(text, r'^[^\p{L}\p{N}]*', 0), array_join(slice(words, 1, w.begin), '')), r'\r?\n')) - 1 AS line,
        w.license AS license, -w.distance AS similarity,
        regexp_replace(array_join(slice(words, w.begin + 1, w.end - w.begin + 2), ''), r'\s[^\p{L}\p{N}]*$', '') AS notice)))[0]) AS passage
"""


def _pairs(text: Column) -> Column:
    """All pairs of neighbouring words. A dotted capital I would become two characters in lower case."""
    words = F.array_remove(F.split(F.lower(F.replace(text, F.lit("\u0130"), F.lit("I"))), r"[^\p{L}\p{N}]+"), "")
    follow = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.slice(follow, 1, F.greatest(F.size(words) - 1, F.lit(0)))
