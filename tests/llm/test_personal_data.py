import os
import re

from kairos.llm import personal_data as pd_

# Invented addresses and numbers, made up for these tests.
TEXTS = [
    None, "", "no data", "a.b+c@mail.example.com, x@y.z@q.r.s and _x@y", "é€ 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 001.002.003.0004",
    "4111 1111 1111 1111 4111-1111-1111-1112 12 34", "+1 (017) 555-7713 +49.30.1234567890123 call 212-555-0147 now",
    'token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"', "1" * 20_000, "a" * 50_000 + "@", "7" * 15 + "@b.co +4111111111111111",
    "x@a.b " * 700 + "1.1.1.1", "\x01a@b.c\n\n+1234567890", "1.2.3.4" * 3, "😀 a@b.c 😀 5.6.7.8",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute_force(text):
    """Strict values by the plain patterns, in order."""
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(d := re.sub(r"\D", "", v)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub(r"\D", "", v)) <= 15),
    }
    found = [(m.start(), k, kind, m.end()) for k, (kind, (p, ok)) in enumerate(checks.items())
             for m in re.finditer(p, text or "", re.ASCII) if ok(m[0])]
    return [(kind, start, stop) for start, _, kind, stop in sorted(found)]


def test_checked_values_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string").repartition(3)
    got = pd_.find_personal_data(docs, pd_.SpanModel([], {})).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        if r.text and r.text.startswith("aaaa"):  # the plain pattern takes minutes here
            assert r._base == []
        else:
            assert [(x.kind, x.start, x.stop) for x in r._base] == brute_force(r.text)
        # National numbers and secrets pass a check of their own.
        more = {6: ["phone"], 7: ["secret"]}.get(r.doc_id, [])
        assert [x for x in r._spans if x in r._base] == r._base and [x.kind for x in r._spans if x not in r._base] == more


def test_trees_take_mistyped_values(spark):
    good = ["4111111111111111", "5500005555555559", "4012888888881881", "378282246310005"]
    rows = [f"text {i} card {good[i % 3]} end" for i in range(300)] + [f"number{i} {i:013d}{i % 7}{i % 3}x" for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows + ["my card 4111111111111112 ok"])], "doc_id long, text string")
    model = pd_.fit_span_model(docs)
    got = {r.doc_id: r for r in pd_.find_personal_data(docs, model).collect()}
    assert [(x.kind, x.start, x.stop) for x in got[600]._spans] == [("card", 8, 24)] and got[600]._base == []
    assert sum(len(got[i]._spans) > len(got[i]._base) for i in range(300, 600)) == 0


def test_redaction(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, _ends_ int")
    model = pd_.SpanModel([], {})
    got = {r.doc_id: r.text for r in pd_.redact(docs, model).collect()}
    assert got[0] is None and got[1] == "" and got[3] == "<email>, <email>@q.r.s and _x@y"
    assert got[14] == "😀 <email> 😀 <ip>" and got[11] == "<email> " * 700 + "<ip>"
    for i, text in enumerate(TEXTS):
        if text and len(text) < 50_000:
            for _, start, stop in brute_force(text):
                assert text[start:stop] not in got[i]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pd_.redact_personal_data(empty).count() == 0


def test_query_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = pd_.personal_data_spans(spark, folder).collect()
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert sum(r.n_email for r in got) > 0


def test_rare_secrets_and_national_numbers_are_reported(spark):
    docs = spark.createDataFrame([(1, TEXTS[7]), (2, "212-555-0147"), (3, "words only")], "doc_id long, text string")
    found = pd_.find_personal_data(docs, pd_.fit_span_model(docs))
    assert {r.doc_id: [s.kind for s in r._spans] for r in found.collect()} == {1: ["secret"], 2: ["phone"], 3: []}


def test_a_dropped_span_hides_none_that_follows(spark):
    spans = [(i * 10, i * 10 + 15) for i in range(1000)] + [(20_000, 20_100)] + [(20_000 + i, 20_001 + i) for i in range(1, 120)]
    frame = spark.createDataFrame([(1, spans), (2, [])], "id long, spans array<struct<start: int, stop: int>>")
    kept = {r.id: [tuple(s) for s in r.kept] for r in frame.selectExpr("id", f"{pd_.without_overlaps('spans')} AS kept").collect()}
    want = []
    for start, stop in spans:
        if not want or start >= want[-1][1]:
            want.append((start, stop))
    assert kept == {1: want, 2: []} and len(want) == 521
