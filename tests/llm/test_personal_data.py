"""Personal data against a plain search by the same patterns. All names, numbers and addresses are made up."""

import random
import re

from pyspark.sql import functions as F

from keyrail.llm import personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def known_spans(text):
    def size(token):
        return len(re.sub("[^0-9]", "", token))

    checks = [
        ("email", EMAIL, lambda t: True),
        ("ip", IP, lambda t: all(int(part) <= 255 for part in t.split("."))),
        ("card", CARD, lambda t: 14 <= size(t) <= 19 and luhn(re.sub("[^0-9]", "", t))),
        ("phone", PHONE, lambda t: 10 <= size(t) <= 15),
    ]
    found = [(m.start(), order, m.end(), kind) for order, (kind, pattern, check) in enumerate(checks) for m in re.finditer(pattern, text or "") if check(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def found_spans(spark, texts, kinds=personal_data.KINDS):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).select("row.doc_id", "spans").collect()
    return [[(s.kind, s.start, s.end) for s in r.spans if s.kind in kinds] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_certain_kinds_match_a_plain_search(spark):
    texts = [
        None,
        "",
        "Écrire à zoé.m@example.org, b@c.d%e@f.g._h@i.j or a@@b.c a@b a@b..c x@y.z-",
        "10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 1.2.3 12345678901234567890.1.1.1 \U0001f600 9.9.9.9",
        "4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111111111111 5 5  5500005555555559 3782 822463 10005",
        "+34 600 123 456, +1 (555) 010-9999. +1 2 and +12345678901234567 or +44 20 7946 0958 +44 20 7946 0959",
        "1" * 40_000 + " " + "a" * 40_000 + " " + "1 " * 20_000 + "a@" + "b." * 20_000 + "c",
    ]
    dealt = random.Random(5)
    pieces = ["1", "22", "4111111111111111", ".", "-", " ", "+", "@", "a", "b.c", "(", "255", "%", "é", "00", "\n"]
    texts += ["".join(dealt.choices(pieces, k=60)) for _ in range(400)]
    assert found_spans(spark, texts, personal_data.CERTAIN) == [known_spans(t) for t in texts]


def test_checks_and_context_decide_the_other_kinds(spark):
    texts = [
        "Pay to DE89 3704 0044 0532 0130 00 today",
        "Pay to DE89 3704 0044 0532 0130 01 today",
        "GB82WEST12345698765432",
        "Call me: 600 123 456",
        "Chapters 600 123 456",
        "Tel. +34 600 123 456",
    ]
    assert found_spans(spark, texts) == [[("iban", 7, 34)], [], [("iban", 0, 22)], [("local_phone", 9, 20)], [], [("phone", 5, 20)]]


def test_mask_keeps_rows_and_columns(docs, no_docs):
    masked = personal_data.mask_personal_data(docs.withColumn("text", F.concat("text", F.lit(" x@example.org 10.0.0.1"))))
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert all(t.text is None or t.text.endswith(" [email] [ip]") for t in masked.select("text").collect())
    assert personal_data.mask_personal_data(no_docs).count() == 0
