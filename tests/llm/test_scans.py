"""License, personal data and secret scans; all names, numbers and tokens are made up for the tests."""

from __future__ import annotations

import re

from quaystone.llm.licenses import PHRASES, detect_licenses
from quaystone.llm.personal_data import find_personal_data, span_digests
from quaystone.llm.secret_scan import filter_findings, find_candidates

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(map(int, str(int(c) * (1 + i % 2)))) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> str:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_spans_equal_the_plain_patterns(table):
    texts = {
        1: None, 2: "", 3: "a@b.c_d@e.fg x.@y and z@q", 4: "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004",
        5: "4111 1111 1111 1111-2 5", 6: "4111-1111-1111-1111 +1 (22) 333-4444) ", 7: "é4111111111111111😀 a@b.co", 8: "1" * 20_000,
        9: "a" * 20_000, 10: "+12 +1234567 +12345678", 11: "1.1" * 500, 12: "tel +49 30 123456 tel +49 30 123456",
    }
    rows = {r.doc_id: r.spans for r in span_digests(find_personal_data(table(texts))).collect()}
    assert rows == {i: plain_spans(t) for i, t in texts.items()}


def test_account_numbers_need_their_remainder_and_context_raises_the_score(table):
    texts = {1: "iban GB82 WEST 1234 5698 7654 32", 2: "iban GB83 WEST 1234 5698 7654 32", 3: "GB82WEST12345698765432"}
    rows = {r.doc_id: r for r in span_digests(find_personal_data(table(texts))).collect()}
    assert [rows[i].spans for i in (1, 2, 3)] == ["iban:5:32", "", "iban:0:22"]
    assert rows[1].top_score > rows[3].top_score


def test_account_numbers_end_where_their_country_says(table):
    texts = {1: "ES91 2100 0418 4502 0005 1332 BIC X", 2: "AT61 1904 3002 3457 3201 BE68 5390 0754 7034 12",
             3: "ES91 2100 0418 4502 0005 1332", 4: "ES9121000418450200051332A"}
    rows = {r.doc_id: r.iban for r in find_personal_data(table(texts)).collect()}
    assert [[(s.start, s.end) for s in rows[i]] for i in texts] == [[(0, 29)], [(0, 24), (25, 44)], [(0, 29)], []]


def test_license_places_and_suppression(table):
    texts = {
        1: None, 2: "", 3: "MIT License, mit-license and CC BY", 4: "Licensed under the Apache License, Version 2.0.",
        5: "mit einer Lizenz", 6: "the GNU General\nPublic License", 7: "summit license", 8: "Creative Commons Attribution-ShareAlike",
        9: "mit license " * 2000,
    }
    rows = {r.doc_id: r for r in detect_licenses(table(texts)).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [k for k in range(len(words)) for p in PHRASES if words[k:k + len(p.split())] == p.split()]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(places))
        assert (rows[i].first_word, rows[i].last_word) == (min(places, default=None), max(places, default=None))
    assert [rows[i].labels for i in (3, 4, 5, 6, 7, 8)] == ["cc-by,mit", "apache", "", "gpl", "", "cc-by-sa"]
    assert rows[4].score == 1.0 and rows[5].score == 0.0


def test_joined_versions_identifiers_and_short_names(table):
    known = {
        "GPLv2": "gpl", "GPLv3 or later": "gpl", "LGPLv3": "lgpl", "AGPLv3": "agpl", "EPLv2": "epl", "Apache2": "apache",
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: Zlib": "zlib",
        "SPDX-License-Identifier: EPL-2.0": "epl", "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by,cc-by-sa",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl", "licensed under MIT": "mit", "released under the BSD": "bsd",
        "geh mit uns": "", "a ruby and a python": "",
    }
    rows = {r.doc_id: r for r in detect_licenses(table(dict(enumerate(known)))).collect()}
    assert {text: rows[i].labels for i, text in enumerate(known)} == known


def test_key_names_are_no_part_of_a_value(table):
    # The values are made up for the test.
    value = "0123456789abcdef" * 2
    texts = {1: f"token={value}", 2: f"{value}==", 3: "password=abc12345", 4: f'{{"token": "{value}"}}'}
    rows = {r.doc_id: (r.start, r.value, r.before) for r in find_candidates(table(texts)).collect()}
    assert rows == {1: (6, value, "token="), 2: (0, value + "==", ""), 3: (9, "abc12345", "password="),
                    4: (11, value, '{"token": "')}


def test_forest_drops_false_findings(spark, table):
    def value(i: int) -> str:
        return f"{(i * 7919 + 13) ** 9:040x}"[-40:]

    texts = {i: f'settings here token = "{value(i)}" end' if i % 2 else f"merged in commit {value(i)} today" for i in range(80)}
    findings = find_candidates(table(texts | {100: None, 101: ""}))
    labelled = findings.where("doc_id < 60").selectExpr("value", "path", "before", "after", "doc_id % 2 = 1 AS is_secret")
    rows = {r.doc_id: r for r in filter_findings(findings, labelled).collect()}
    assert len(rows) == 80
    assert all(rows[i].is_secret == bool(i % 2) for i in range(60, 80))
    assert {r.is_secret for r in filter_findings(findings, labelled.where("false")).collect()} == {True}
    assert filter_findings(findings.where("false"), labelled).collect() == []
