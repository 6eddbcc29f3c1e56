import re

import pytest

from kairos.llm import licenses

TEXTS = [
    (1, None), (2, ""), (3, "..."), (4, "Licensed under CC BY-NC 4.0."), (5, "cc by cc BY cc\nby"),
    (6, "GNU Lesser General Public License; all rights\treserved. " * 40),
    (7, "x\n# SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause\ny"),
    (8, "éall rights reservedé"), (8, "éall rights reservedé"), (None, "CC_BY accbyte cc by"), (9, "word " * 200_000 + "cc by"),
]


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places}))


def test_notices_equal_brute_force(spark):
    docs = spark.createDataFrame([(*r, 1) for r in TEXTS], "doc_id long, text string, licenses_ int")
    got = licenses.scan_licenses(docs).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        x = r.licenses
        assert (x.n_words, x.n_base, x.first_word, x.last_word, x.base_labels) == brute_force(r.text)
        assert set(x.base_labels) <= set(x.labels) and 0 <= x.score <= 1
    by_id = {r.doc_id: r.licenses for r in got}
    assert by_id[4].labels == ["cc-by", "cc-by-nc"] and by_id[4].score == 0.2
    assert by_id[7].labels == ["bsd-3-clause", "gpl-2.0-only", "mit"] and by_id[7].score == 1.0
    assert by_id[1].labels == [] and by_id[1].score == licenses.UNKNOWN


@pytest.mark.parametrize("expression, names, value", [
    ("MIT", ["mit"], 1.0), ("MIT AND GPL-3.0", ["mit", "gpl-3.0"], 0.3), ("MIT or GPL-3.0 and MPL-2.0", ["mit", "gpl-3.0", "mpl-2.0"], 1.0),
    ("(MIT or GPL-3.0) and MPL-2.0", ["mit", "gpl-3.0", "mpl-2.0"], 0.6), ("GPL-2.0 WITH Classpath-exception-2.0", ["gpl-2.0"], 0.5),
    ("MIT is what we use", ["mit"], 1.0), ("", [], None), (") (", [], None), ("AND", [], None), ("((MIT", ["mit"], 1.0),
    ("NOASSERTION", ["noassertion"], 0.5), ("CC-BY-NC-4.0 OR CC-BY-4.0", ["cc-by-nc-4.0", "cc-by-4.0"], 0.9),
])
def test_expressions(expression, names, value):
    assert licenses.evaluate_expression(expression) == (names, value)


def test_long_expressions_are_read_to_their_end():
    tag = "SPDX-License-Identifier: "
    found = licenses.scan_text(tag + "MIT AND " * 200 + "GPL-3.0-only is what we use " + "word " * 300 + tag + "Zlib")
    assert found["labels"] == ["gpl-3.0-only", "mit", "zlib"] and found["score"] == 0.3


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prose_ends_an_expression():
    assert licenses.evaluate_expression("GPL-2.0 or later") == (["gpl-2.0"], 0.3)
    assert licenses.evaluate_expression("MIT and others") == (["mit"], 1.0)
    assert licenses.evaluate_expression("(GPL-2.0 WITH Classpath-exception-2.0) OR LicenseRef-own and more")[0] == ["gpl-2.0", "licenseref-own"]


def test_longer_notices_and_licence_texts():
    lesser = licenses.scan_text("Under the GNU Lesser General Public License.")
    assert (lesser["score"], lesser["n_base"], lesser["base_labels"], lesser["labels"]) == (0.5, 1, ["gpl"], ["gpl", "lgpl"])
    both = licenses.scan_text("General Public License, or Lesser General Public License")
    assert both["score"] == 0.3
    mit = licenses.scan_text("Permission is hereby granted, free of charge, to any person obtaining a copy of this")
    assert (mit["labels"], mit["score"]) == (["mit"], 1.0)
    assert licenses.scan_text("CC BY-NC 4.0")["score"] == 0.2 == licenses.scan_text("cc by nc")["score"]
    named = licenses.scan_text("Creative Commons Attribution, all rights reserved")
    assert (named["base_labels"], named["labels"]) == (["reserved"], ["cc-by", "reserved"])
