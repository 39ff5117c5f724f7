from __future__ import annotations

import hashlib
import random
import re

import pytest

from loglens.llm.personal_data import redact, span_digests, with_personal_data


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()]
    doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
    return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= sum(c.isdigit() for c in v) <= 15),
}


@pytest.fixture(scope="module")
def texts():
    """Made-up fragments in random order: no real address or number is meant."""
    random.seed(9)
    parts = ["a.b@c.d", "@", "_", "10.20.30.40", "999", ".", "+1 (", "555", "-", " ", "é", "🙂", "x", "0004", "4242424242424242", "+49 30 ", "\n"]
    mixed = ["".join(random.choices(parts, k=random.randrange(25))) for _ in range(600)]
    return [*mixed, None, "", "w" * 40_000, "1" * 30_000, "1.2.3." * 3000, "a.b" * 9000 + "@", " q@r.st" * 500]


def test_base_kinds_equal_plain_matching(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    for row in span_digests(docs).collect():
        found = []
        for rank, (kind, (pattern, valid)) in enumerate(PLAIN.items()):
            matches = [m for m in re.finditer(pattern, texts[row.doc_id] or "") if valid(m.group())]
            assert row[f"n_{kind}"] == len(matches)
            found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in matches]
        assert row.base_sha256 == hashlib.sha256(",".join(f[2] for f in sorted(found)).encode()).hexdigest()


def test_checked_and_context_kinds(spark):
    rows = [("to GB82 WEST 1234 5698 7654 32.",), ("to GB83 WEST 1234 5698 7654 32.",), ("my ssn: 123-45-6789",), ("part 123-45-6789",)]
    found = with_personal_data(spark.createDataFrame(rows, "text string")).collect()
    assert [[s.kind for s in r.personal_data] for r in found] == [["account"], [], ["social_security"], []]


def test_card_with_a_separator_after_every_digit(spark):
    # Made-up use of a well-known test number.
    rows = [(" ".join("4242424242424242"),), ("-".join("4242424242424242"),)]
    assert [r.text for r in redact(spark.createDataFrame(rows, "text string")).collect()] == ["[CARD]", "[CARD]"]


def test_every_member_of_a_list_has_its_context(spark):
    # Made-up numbers.
    numbers = [f"{n}-45-6789" for n in range(123, 143)]
    rows = [("SSN: " + ", ".join(numbers) + " and 234-56-7891",), ("SSN of A 123-45-6789, of B 234-56-7891",), ("part " + ", ".join(numbers),)]
    found = with_personal_data(spark.createDataFrame(rows, "text string")).collect()
    assert [len(r.personal_data) for r in found] == [21, 2, 0]


def test_account_ends_at_its_countrys_length(spark):
    # Account numbers from the published examples of the format.
    spanish, austrian = "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201"
    rows = [(f"{spanish} BIC X",), (f"{austrian} 12 BANK",), (f"{spanish} {austrian} NO93 8601 1117 947",), (spanish.replace(" ", "") + " OR",)]
    clean = [r.text for r in redact(spark.createDataFrame(rows, "text string")).collect()]
    assert clean == ["[ACCOUNT] BIC X", "[ACCOUNT] 12 BANK", "[ACCOUNT] [ACCOUNT] [ACCOUNT]", "[ACCOUNT] OR"]


def test_context_raises_the_score(spark):
    rows = [("phone: +1 (555) 010-0199",), ("+1 (555) 010-0199",)]
    with_word, without = with_personal_data(spark.createDataFrame(rows, "text string")).collect()
    assert with_word.personal_data[0].score > without.personal_data[0].score


def test_redaction(spark):
    rows = [(1, "write to é.a@b.cd or +1 555 010 0199 4242!", 0), (2, "nothing here", 7), (3, None, None)]
    docs = spark.createDataFrame(rows, "_id int, text string, n_chars int")
    assert [tuple(r) for r in redact(docs, "text", "n_chars").orderBy("_id").collect()] == [
        (1, "write to é[EMAIL] or [PHONE]!", 29),
        (2, "nothing here", 7),
        (3, None, None),
    ]
    assert redact(docs.limit(0)).count() == 0


def test_very_many_matches(spark):
    """A megabyte of made-up addresses, in many slices, with the same result as its parts alone."""
    line = "é a.b@cd.ef, +1 555 010 0199; "
    many = 33_000
    docs = spark.createDataFrame([(line * many,), (line,)], "text string")
    long, short = [r.text for r in redact(docs).collect()]
    assert short == "é [EMAIL], [PHONE]; " and long == short * many
    whole, one = (r.personal_data for r in with_personal_data(docs).collect())
    assert [(s.start, s.end, s.kind) for s in whole[-2:]] == [(s.start + len(line) * (many - 1), s.end + len(line) * (many - 1), s.kind) for s in one]
