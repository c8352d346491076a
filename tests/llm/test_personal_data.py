"""How much planted personal data is found, and that clean texts stay clean.

All keys, tokens, numbers and addresses here are made up for the test.
"""

import random
import string

from pyspark.sql import functions as F

from tagpulse.llm import personal_data
from tagpulse.llm.personal_data import find_personal_data


def _planted(rng):
    some = lambda signs, k: "".join(rng.choices(signs, k=k))
    word, upper, digit, hexa = string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.digits, "0123456789abcdef"
    return {
        "mail": f"{some(string.ascii_lowercase, 6)}@{some(string.ascii_lowercase, 5)}.example",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "phone": f"+44 20 {some(digit, 4)} {some(digit, 4)}",
        "assigned": f'password = "{some(word, 12)}"',
        "access key": "AKIA" + some(upper, 16),
        "forge token": "ghp_" + some(word, 36),
        "web token": f"eyJ{some(word, 20)}.{some(word, 40)}.{some(word, 43)}",
        "private key": f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{some(upper, 8)}\n\n{some(word, 300)}\n-----END RSA PRIVATE KEY-----",
        "long ip6": ":".join(some(hexa, 4) for _ in range(8)),
        "short ip6": f"2001:db8::{some('123456789', 2)}:{some(hexa, 3)}",
    }


def test_planted_spans_are_found_whole(spark):
    rng = random.Random(8)
    rows = [(kind, f"Some words before {value} and some after.", value) for _ in range(20) for kind, value in _planted(rng).items()]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, kind string, text string, value string")
    missed = []
    for row in find_personal_data(docs, ["doc_id", "kind", "text", "value"]).collect():
        spans = [s for column in ("email", "ip", "card", "phone", "added") for s in row[column]]
        start = row.text.index(row.value)
        if not any((s.start, s.end) == (start, start + len(row.value)) for s in spans):
            missed.append((row.kind, row.value))
    assert len(missed) <= 0.1 * len(rows), missed


def test_a_token_inside_an_assigned_secret_is_one_span(spark):
    text = "set token = ghp_" + "a1B2" * 9 + " here"
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string"), ["doc_id"]).first()
    assert [(s.type, s.start, s.end) for s in row.added] == [("secret", 4, len(text) - 5)]


def test_clean_texts_stay_clean(spark):
    texts = [
        "At 12:30:45 the std::vector<int> had 10::20 and face::detect in it", "The adapter aa:bb:cc:dd:ee:ff answered", "a ratio of 3:4:5 and 16:9",
        "commit e83c5163316f89bfbde7d9ab23ca2e25604af290", "-----BEGIN CERTIFICATE-----\nabc\n-----END CERTIFICATE-----", "-----BEGIN RSA PRIVATE KEY----- is how a key begins",
        "Version 1.2.3 of 2024-05-06", "The token ring and the password manager", "sk-learn and eyJ are short", "AKIA stands at the start",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = find_personal_data(docs, ["doc_id"]).filter("size(added) + size(email) + size(ip) + size(card) + size(phone) > 0")
    assert [r.doc_id for r in found.collect()] == []


def test_trees_learn_from_every_settled_candidate(spark, monkeypatch):
    weights = []

    class Trees(personal_data.GBTClassifier):
        def fit(self, rows):
            weights.append(rows.agg({"n": "sum"}).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    text = F.concat(F.lit("call +44 20 "), F.col("id") + 10_000_000, F.lit(" on 2024-05-06 or write"))
    docs = spark.range(30_000).select("id", text.alias("text"))
    assert find_personal_data(docs, ["id"]).filter("size(phone) = 1").count() == 30_000
    assert weights[0] > 40_000  # three quarters of the numbers, and all or none of the dates
