from __future__ import annotations

import random
import textwrap
import time

import pytest

from lotline.llm.license_texts import TEMPLATES
from lotline.llm.licenses import scan_licenses
from tests.llm.samples import collect_by_doc_id, make_documents_df, prose


def test_labels_documents_by_phrase_and_template_matches(spark):
    texts = {
        1: "Intro.\nReleased UNDER the\nMIT license; also cc-by-nc.",
        2: "This work is licensed under the GNU General Public License, version 3.\nAll rights reserved.",
        3: "This is free and truly unencumbered software, released to the public domain.",
        4: "All rights\nreserved. Underé the MIT license.",
        5: prose(5, 200),
        6: None,
        7: "All rights\nof way over this land are reserved. Underé the MIT license.",
    }
    rows = collect_by_doc_id(scan_licenses(make_documents_df(spark, texts)))
    assert tuple(rows[1])[1:8] == (
        10,
        2,
        2,
        7,
        ["cc-by-nc", "mit"],
        ["cc-by-nc", "mit"],
        1.0,
    )
    assert [tuple(match) for match in rows[2].matches] == [
        (0, "gpl", 1.0),
        (1, "all-rights-reserved", 1.0),
    ]
    assert (rows[3].labels, rows[3].base_labels, rows[3].score) == (
        ["unlicense"],
        [],
        10 / 11,
    )
    assert (rows[4].labels, rows[4].score, rows[4].first_word) == (
        ["all-rights-reserved"],
        1.0,
        None,
    )
    assert all(
        (rows[n].labels, rows[n].score, rows[n].first_word) == ([], 0.0, None)
        for n in (5, 6, 7)
    )
    assert rows[4].matches == [] and [n for n in texts if rows[n].wrapped] == [1, 4]


def test_matches_each_line_wrapped_notice_once(spark):
    notices, texts, expected = dict(TEMPLATES), [], []
    for label in ("mit", "bsd"):
        for width, line_break in [(72, "\n"), (80, "\r\n * "), (40, "\n\n"), (1, "\n")]:
            notice = line_break.join(
                textwrap.wrap(notices[label], width, break_long_words=False)
            )
            texts.append(f"About the\n{notice}\n{notice}")
            expected.append(
                ([label], 1.0, [(1, label, 1.0), (2 + notice.count("\n"), label, 1.0)])
            )
    rows = sorted(scan_licenses(make_documents_df(spark, enumerate(texts))).collect())
    assert [row.labels for row in rows] == [labels for labels, _, _ in expected]
    assert [
        (row.labels, row.score, [*map(tuple, row.wrapped)]) for row in rows
    ] == expected


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rng = random.Random(threshold)

    def random_line(max_words: int) -> str:
        return " ".join(
            rng.choices("abcdefghijklmnop", range(1, 17), k=rng.randint(1, max_words))
        )

    templates = [(f"t{n}", random_line(12)) for n in range(10)]
    texts = {n: "\n".join(random_line(25) for _ in range(4)) for n in range(60)}
    expected = {
        (doc_id, block, label, containment)
        for doc_id, text in texts.items()
        for block, line in enumerate(text.split("\n"))
        for label, template in templates
        if (
            containment := len({*line.split()} & {*template.split()})
            / len({*template.split()})
        )
        >= threshold
    }
    rows = scan_licenses(
        make_documents_df(spark, texts), [], templates, threshold
    ).collect()
    assert (
        sorted((row.doc_id, *match) for row in rows for match in row.matches)
        == sorted(expected)
        != []
    )


def test_most_specific_short_notice_determines_label(spark):
    expected = {
        "under the terms of the GNU Lesser General Public License": ["lgpl"],
        "under the terms of the GNU Affero\nGeneral Public License": ["agpl"],
        "Under the GNU Lesser General Public License.\n\nOr under the GNU General Public License.": [
            "gpl",
            "lgpl",
        ],
        "Text: CC BY 4.0": ["cc-by"],
        "Licensed under CC BY-SA 4.0.": ["cc-by-sa"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "// SPDX-License-Identifier: MIT": ["mit"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        f"All {prose(1, 200)} rights {prose(2, 200)} reserved".replace("\n", " "): [],
    }
    rows = sorted(
        scan_licenses(make_documents_df(spark, enumerate(expected))).collect()
    )
    assert [(row.labels, row.score) for row in rows] == [
        (labels, bool(labels)) for labels in expected.values()
    ]


def test_phrases_and_wrapped_notices_match_brute_force(spark):
    rng = random.Random(7)
    template = list("abcade")
    phrase = list("aba")
    texts = [
        [rng.choices("abcdexyz", k=rng.randint(0, 9)) for _ in range(12)]
        for _ in range(40)
    ]

    def brute_force_scan(lines: list[list[str]]) -> tuple:
        words = sum(lines, [])
        blocks = [block for block, line in enumerate(lines) for _ in line]
        runs = []
        for start in (start for start, word in enumerate(words) if word in template):
            matched = set(words[start : start + 12]) & set(template)
            positions = [
                n
                for n in range(
                    start, max(words.index(word, start) for word in matched) + 1
                )
                if words[n] in matched
            ]
            if (
                len(matched) >= 4
                and words[start] not in words[start + 1 : positions[-1] + 1]
            ):
                runs.append(
                    (
                        (
                            len(matched),
                            sum(
                                words[n] == word for n, word in zip(positions, template)
                            ),
                            -start,
                        ),
                        positions,
                    )
                )
        wrapped = [
            (blocks[positions[0]], "t", score[0] / 5)
            for score, positions in runs
            if not any(
                other_score > score
                and other[0] <= positions[-1]
                and positions[0] <= other[-1]
                for other_score, other in runs
            )
            if all(
                len(set(lines[blocks[n]]) & set(template)) < score[0] for n in positions
            )
        ]
        starts = [n for n in range(len(words)) if words[n : n + 3] == phrase]
        return (
            len(words),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            sorted(wrapped),
        )

    docs = make_documents_df(
        spark, enumerate("\n".join(map(" ".join, lines)) for lines in texts)
    )
    rows = sorted(
        scan_licenses(
            docs, [("p", " ".join(phrase))], [("t", " ".join(template))], 0.8
        ).collect()
    )
    assert [(*row[1:5], [*map(tuple, row.wrapped)]) for row in rows] == [
        *map(brute_force_scan, texts)
    ]
    assert sum(len(row.wrapped) for row in rows) > 40 and any(
        row.n_base for row in rows
    )


def test_scans_document_with_many_notices_in_linear_time(spark):
    text = "All rights reserved.\n" * 50_000 + "under the MIT license"
    start_time = time.monotonic()
    (row,) = scan_licenses(make_documents_df(spark, {1: text})).collect()
    assert (len(row.matches), row.wrapped, row.first_word) == (50_000, [], 150_000)
    assert time.monotonic() - start_time < 90
