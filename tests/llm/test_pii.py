"""Personal data: fixed patterns against plain regular expressions, bootstrapping, masking.

All names and numbers are made up for the tests.
"""

import random
import re
import time

from vendorlens.llm.pii import base_spans, candidates, find_personal_data, mask_personal_data


def plain(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub(r"\D", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_fixed_patterns_against_plain_expressions():
    rng = random.Random(8)
    bits = ["a", "@", "b.co", ".", "-", " ", "+", "1", "23", "4.5", "255", "256", "(", ")", "é", "0000", "%", "4539578763621486",
            "+49 30 1234567", "7.7.7.7", "x@y.z"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randrange(1, 14)))
        assert base_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    began = time.time()
    for unit in ("1", "a", "1 ", "@", "+", "+1", "1.", "a@", "é1", "-"):
        base_spans(unit * 200_000)
    assert time.time() - began < 20


def rows(spark):
    texts = [f"Write to mailbox: user{i}@mail.example.com today" for i in range(8)]
    texts += ["Write to mailbox: root@intranet now", "We met root2@intranet there", None, "", "Total 12345678 items"]
    texts += [f"Total {n} items" for n in range(10**7, 10**7 + 9)]
    return spark.createDataFrame([(i, t, [i]) for i, t in enumerate(texts)], "doc_id long, text string, base array<int>")


def test_patterns_find_unseen_identifiers(spark):
    got = {r.doc_id: r for r in find_personal_data(rows(spark)).collect()}
    assert [tuple(s) for s in got[8].found] == [("email", 18, 31)]
    assert len(got) == 22 and [d for d, r in got.items() if r.found] == [8]
    assert [tuple(s) for s in got[0].base] == [("email", 18, 40)]


def test_numbers_in_groups_are_one_candidate(spark):
    found = lambda t: [t[a:b] for a, b in candidates(t, base_spans(t))]
    assert found("Call 555 123 4567, or (555) 123-4567.") == ["555 123 4567", "(555) 123-4567"]
    assert found("In 2020. 15 came, 12 345kg, 1 2 3") == []
    assert found("ids 12345678 23456789 34567890 and 1234567 7.7.7.7") == ["12345678", "23456789", "34567890", "1234567"]
    texts = [f"Phone: +49 30 12345{i:02}" for i in range(20)] + ["Phone: 555 123 4567 today"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.text for r in mask_personal_data(docs).collect()} == {"Phone: [phone]", "Phone: [phone] today"}
    began = time.time()
    for unit in ("1 ", "(1 ", "1) ", "1-", "1.", "(", "1, ", "12 3a ", "1)"):
        assert len([*candidates(unit * 100_000, [])]) < 100_000
    assert time.time() - began < 20


def test_masking(spark):
    docs = rows(spark)
    got = mask_personal_data(docs)
    assert got.columns == docs.columns
    text = {r.doc_id: r.text for r in got.collect()}
    assert text[3] == "Write to mailbox: [email] today" and text[8] == "Write to mailbox: [email] now"
    assert text[9] == "We met root2@intranet there" and text[10] is None and text[11] == ""


def test_rows_are_masked_by_themselves(spark):
    texts = [(None, "Mail a@b.example now"), (None, "nothing here to be masked"), (7, "Call +49 30 1234567 now"),
             (7, "a clean text that stays whole"), (7, None), (None, None), (None, "Mail a@b.example now")]
    got = mask_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    want = [(None, "Mail [email] now"), (None, texts[1][1]), (7, "Call [phone] now"), *texts[3:6], (None, "Mail [email] now")]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
