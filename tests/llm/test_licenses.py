"""Test license scanning on synthetic notices and against a brute-force scan with every rule."""

import random
import re

from answercast.llm.license_rules import HINT, NAME, RULES, Rule
from answercast.llm.licenses import scan_licenses
from tests.llm.corpora import documents, prose, has_python_udf

LICENSE_BY_NOTICE = {
    "Released under the MIT License.": "mit",
    "# SPDX-License-Identifier: MIT-0": "mit-0",
    "Der Hund spielt mit dem Ball, cc an alle.": "",
    "Licensed under the Apache License,\n * Version 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": "apache-2-llvm",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "GNU Lesser General Public Licence v2.1": "lgpl-2.1",
    "GNU Affero General Public License": "agpl",
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version": "gpl-2-or-later",
    "Dual licensed: GPLv2 and the 3-Clause BSD License": "bsd-3-clause,gpl-2",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by/4.0/": "cc-by",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
    "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Copyright (c) 2020 Example. All rights reserved.": "all-rights-reserved,copyright-notice",
    "This file is not licensed under the MIT license.": "license-denied",
    "submit licenses; the transmit license": "",
}


def brute_force_license_scan(text, rules):
    normalized = (
        " "
        + " ".join(
            re.findall("[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())
        )
        + " "
    )
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule.label,
            rule.priority,
            rule.pinned,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def suppresses(other, hit):
        contains = (
            other[0] <= hit[0]
            and hit[1] <= other[1]
            and (other[:2] != hit[:2] or other[5] < hit[5])
        )
        return (
            other[0] <= hit[1]
            and hit[0] <= other[1]
            and (other[3] > hit[3] or (other[3] == hit[3] and contains))
        )

    return sorted(
        hit
        for hit in detections
        if hit[4] or not any(suppresses(other, hit) for other in detections)
    )


def collect_license_matches(spark, texts, rules=RULES):
    return sorted(scan_licenses(documents(spark, enumerate(texts)), rules).collect())


def test_assigns_expected_labels_to_notices(spark):
    assert len(RULES) > 200
    assert [
        ",".join(row.labels)
        for row in collect_license_matches(spark, LICENSE_BY_NOTICE)
    ] == list(LICENSE_BY_NOTICE.values())


def test_prefiltering_and_windowed_suppression_match_brute_force(spark):
    rng = random.Random(3)
    phrases = [
        *LICENSE_BY_NOTICE,
        *(
            re.sub(r"\(\?<!.*?\)|\(\?:|\[cs?|[^a-z0-9 |]", "", rule.pattern)
            for rule in RULES
        ),
    ]
    texts = [
        " ".join(rng.choice([rng.choice(phrases), prose(rng, 2)]) for _ in range(12))
        for _ in range(200)
    ] + phrases
    detections = [
        list(map(tuple, row.detections))
        for row in collect_license_matches(spark, texts)
    ]
    assert detections == [brute_force_license_scan(text, RULES) for text in texts]


def test_resolves_overlaps_by_priority_containment_order_and_pinning(spark):
    rules = [
        Rule("outer", ("b",), "a b c", NAME),
        Rule("same", ("b",), "a b c", NAME),
        Rule("inner", ("b",), "b c", NAME),
        Rule("crossing", ("d",), "c d", NAME),
        Rule("weak", ("e",), "d e", HINT),
        Rule("pinned", ("b",), "b", HINT, pinned=True),
        Rule("gated", ("absent",), "e", NAME),
    ]
    (row,) = collect_license_matches(spark, ["x A-b, c d e"], rules)
    assert [detection[:3] for detection in row.detections] == [
        (1, 3, "outer"),
        (2, 2, "pinned"),
        (3, 4, "crossing"),
    ]
    assert (row.n_words, row.score) == (6, 0.6)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (1, ""),
        (None, "MIT license"),
        (2, "word " * 300_000 + "CC0. " * 5000),
    ]
    result_df = scan_licenses(documents(spark, rows))
    actual = [
        (row.doc_id, row.n_words, len(row.detections), row.score)
        for row in result_df.collect()
    ]
    assert actual == [
        (1, 0, 0, 0.0),
        (1, 0, 0, 0.0),
        (None, 2, 1, 0.6),
        (2, 305_000, 5000, 0.6),
    ]
    assert not has_python_udf(result_df)
    assert collect_license_matches(spark, []) == []
