from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest

from footfall.errors import BadRequestError
from footfall.llm import queries
from footfall.llm.license_notices import NOTICES
from footfall.llm.licenses import (
    MIN_BODY_WORDS,
    collision_probability,
    find_notices,
    aggregate_licenses_by_document,
)
from tests.builders import explain_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_stored_rows,
)

SAMPLE_PHRASES = {
    "All-Rights-Reserved": "all rights reserved",
    "Apache-2.0": "apache license version 2 0",
    "CC-BY-NC-4.0": "cc by nc 4 0",
    "GPL-3.0": "gnu general public license version 3",
    "MIT": "under the mit license",
}
# The copyright holder in these license texts is fictional.
BSD_CLAUSES = [
    """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.""",
    """2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """3. All advertising materials mentioning features or use of this software must display the
    following acknowledgement: This product includes software developed by Example Widget Works.""",
    """* Neither the name of Example Widget Works nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
    """THIS SOFTWARE IS PROVIDED BY EXAMPLE WIDGET WORKS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL EXAMPLE WIDGET WORKS BE LIABLE FOR
    ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
    NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
    BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
    STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
]
ZLIB_LICENSE = """This software is provided 'as-is', without any express or implied warranty. In no event
    will Example Widget Works be held liable for any damages arising from the use of this software.
    Permission is granted to anyone to use this software for any purpose, including commercial
    applications, and to alter it and redistribute it freely, subject to the following restrictions:
    1. The origin of this software must not be misrepresented; you must not claim that you wrote the
    original software. If you use this software in a product, an acknowledgment in the product
    documentation would be appreciated but is not required. 2. Altered source versions must be
    plainly marked as such, and must not be misrepresented as being the original software.
    3. This notice may not be removed or altered from any source distribution."""


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def containment(template, text):
    template_shingles, text_shingles = (
        set(zip(words, words[1:])) for words in map(words_of, (template, text))
    )
    return len(template_shingles & text_shingles) / len(template_shingles)


def test_query_detects_declared_licenses_without_false_positives(spark, sample_dir):
    result = queries.licenses(spark, sample_dir)
    licenses_by_doc = dict(rows_of(result, "doc_id", "licenses"))
    assert not re.search("Python|Arrow|Pandas", explain_plan(result))
    assert sum(map(bool, licenses_by_doc.values())) > 10
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        normalized, names = f" {' '.join(words_of(text))} ", set(
            licenses_by_doc[doc_id].split(",")
        ) - {""}
        assert names >= {
            name
            for name, phrase in SAMPLE_PHRASES.items()
            if f" {phrase} " in normalized
        }
        assert all(
            max(containment(t, text) for t in NOTICES[name]) >= 0.8 for name in names
        )


def test_each_template_is_best_match_at_every_offset(spark):
    rng = random.Random(1)
    cases = [
        (
            name,
            offset,
            f"{prose(rng, offset)}\n{text.upper()}. {prose(rng, suffix_length)}",
        )
        for name, texts in NOTICES.items()
        for text in texts
        for offset in range(4)
        for suffix_length in range(3)
    ]
    notices_df = find_notices(
        documents(spark, [(n, case[2]) for n, case in enumerate(cases)])
    )
    assert rows_of(notices_df) == [
        (n, name, offset, 1.0) for n, (name, offset, _) in enumerate(cases)
    ]


def test_detects_known_spdx_tags_and_ignores_unknown_tags(spark):
    tags = [
        "GPL-2.0-only",
        "LGPL-2.1-or-later",
        "BSD-3-Clause",
        "CC-BY-SA-4.0",
        "Made-Up-1.0",
    ]
    texts = [f"// SPDX-License-Identifier: {tag}\nint main();" for tag in tags]
    actual = rows_of(
        find_notices(documents(spark, enumerate(texts))), "doc_id", "license"
    )
    assert actual == list(
        enumerate(["GPL-2.0", "LGPL-2.1", "BSD-3-Clause", "CC-BY-SA-4.0"])
    )


def test_edited_templates_match_iff_containment_meets_threshold(spark):
    rng = random.Random(2)
    templates = {f"made-up-{n}": [prose(rng, 20 * n)] for n in range(1, 5)}
    cases = [(name, text) for name, [text] in templates.items() for _ in range(40)]
    texts = [
        f"{prose(rng, 30)} {replace_random_words(rng, text, rng.randint(0, 9))} x"
        for _, text in cases
    ]
    scores = [
        (n, name, containment(text, texts[n])) for n, (name, text) in enumerate(cases)
    ]
    notices_df = find_notices(
        documents(spark, enumerate(texts)), templates, bytes_per_pass=300_000
    )
    expected = [row for row in scores if row[2] >= 0.8]
    assert rows_of(notices_df, "doc_id", "license", "containment") == expected != scores


def test_handles_edge_case_rows_adjacent_notices_and_long_texts(spark):
    two_notices = "All rights reserved. Apache License, Version 2.0"
    long_text = f"{two_notices} {prose(random.Random(3), 100_000)} all rights reserved"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, two_notices),
        (20, two_notices),
        (21, long_text),
        (None, "CC BY 4.0"),
    ]
    assert rows_of(aggregate_licenses_by_document(documents(spark, rows))) == [
        (None, ["CC-BY-4.0"], 1),
        *((n, [], 0) for n in range(len(EDGE_CASE_TEXTS))),
        (20, ["All-Rights-Reserved", "Apache-2.0"], 2),
        (21, ["All-Rights-Reserved", "Apache-2.0"], 3),
    ]
    assert rows_of(aggregate_licenses_by_document(documents(spark, []))) == []


def test_rejects_templates_too_short_for_recall_guarantee(spark):
    assert collision_probability(0.5) > 0.9998
    with pytest.raises(BadRequestError):
        find_notices(documents(spark, []), {"MIT": ["MIT License"]})


def test_distinguishes_full_license_texts_and_keeps_adjacent_notices(spark):
    clause_indices = {
        "BSD-2-Clause": (0, 1, 4),
        "BSD-3-Clause": (0, 1, 3, 4),
        "BSD-4-Clause": range(5),
    }
    bodies = {
        name: " ".join(BSD_CLAUSES[n] for n in indices)
        for name, indices in clause_indices.items()
    }
    bodies |= {"Zlib": ZLIB_LICENSE, "BSD": BSD_CLAUSES[0]}
    texts = [
        f"All rights reserved. {body} Or under the MIT License."
        for body in bodies.values()
    ]
    notices_df = find_notices(documents(spark, enumerate(texts)))
    assert rows_of(notices_df, "doc_id", "first_word", "license") == [
        (n, *notice)
        for n, (name, body) in enumerate(bodies.items())
        for notice in [
            (0, "All-Rights-Reserved"),
            (3, name),
            (len(words_of(body)) + 4, "MIT"),
        ]
    ]


def brute_force_license_matches(text, templates):
    """Return the license of the best-scoring template in each group of overlapping matches."""
    shingles = list(pairwise(words_of(text)))
    matches = []
    for name, length, template_shingles in templates:
        if len(template_shingles.intersection(shingles)) < 0.8 * len(template_shingles):
            continue
        for start in range(len(shingles)):
            score = len(
                template_shingles.intersection(shingles[start:][: length - 1])
            ) / len(template_shingles)
            if score >= 0.8 and shingles[start] in template_shingles:
                matches.append((start, length, score, name))
    groups, max_end = [], -1
    for start, length, score, name in sorted(matches):
        if start + length / 2 > max_end:
            groups.append([])
        groups[-1].append((-score, -length, name))
        max_end = max(max_end, start + length)
    return [min(group)[2] for group in groups]


def test_query_matches_brute_force_containment_scan(spark, sample_dir):
    tokenized = [
        (name, words_of(text)) for name, texts in NOTICES.items() for text in texts
    ]
    templates = [(name, len(words), set(pairwise(words))) for name, words in tokenized]
    expected = []
    for doc_id, text in sorted(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ):
        names = brute_force_license_matches(text, templates)
        expected.append((doc_id, ",".join(sorted(set(names))), len(names)))
    assert rows_of(queries.licenses(spark, sample_dir)) == expected


def test_license_body_takes_precedence_over_licenses_it_mentions_even_if_edited(spark):
    rng = random.Random(4)
    bodies = [(name, texts[-1]) for name, texts in NOTICES.items()]
    bodies = [
        (name, text) for name, text in bodies if len(words_of(text)) >= MIN_BODY_WORDS
    ]
    assert {"Apache-2.0", "GPL-3.0", "MIT", "MPL-1.1", "MPL-2.0"} <= dict(bodies).keys()
    bodies += [
        (name, replace_random_words(rng, text, len(text.split()) // 30))
        for name, text in bodies
    ]
    texts = [
        f"CC BY 4.0 {text} {prose(rng, 30)} under the BSD License" for _, text in bodies
    ]
    result = aggregate_licenses_by_document(documents(spark, enumerate(texts)))
    expected_licenses = [sorted([name, "BSD", "CC-BY-4.0"]) for name, _ in bodies]
    assert rows_of(result) == [
        (n, names, 3) for n, names in enumerate(expected_licenses)
    ]


def test_scans_documents_once_unless_index_exceeds_bytes_per_pass(spark, sample_dir):
    def count_scans(**kwargs):
        notices_df = find_notices(
            queries.read_table(spark, sample_dir, "documents"), **kwargs
        )
        return explain_plan(notices_df).count("documents.parquet")

    assert (
        count_scans()
        == count_scans(bytes_per_pass=6 << 20)
        == 1
        < count_scans(bytes_per_pass=2 << 20)
    )
