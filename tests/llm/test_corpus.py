"""Corpus operators on small made-up texts, against brute-force versions and exact round trips."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tagpulse.llm import bpe, language, licence_scan, line_templates, maxent, page_templates, personal_data, quality_rules, queries, simhash, suffix_match

DOCS = "doc_id long, text string, lang string, source string, row string"


def _docs(spark, texts, lang="en"):
    """Documents with a column whose name an operator also uses inside."""
    return spark.createDataFrame([(i, t, lang, "web", "own") for i, t in enumerate(texts)], DOCS)


def _prose(seed, n, words=("red", "green", "blue", "stone", "river", "lamp", "chair", "cloud", "north", "paper")):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randrange(5)) * rng.randrange(2) for _ in range(n))


def test_word_bpe_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = bpe.tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.load_encoder(path)
    rng = random.Random(3)
    letters = "abcdeeethinsor'.,<|>/w019 \n\tßéΣσς漢字🙂"
    texts = ["", "a" * 900, "ΑΣ Σας", "İstanbul ﬁ", "x<|endoftext|>y", "don't I'LL", "² 12", *("".join(rng.choices(letters, k=40)) for _ in range(3000))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, text
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("list_limit", [1, 16])
def test_simhash_groups_equal_all_pairs(spark, list_limit):
    base = _prose(1, 80).split()
    texts = [None, "", " \n", "one two", *(_prose(i, 30) for i in range(20))]
    for i in range(40):
        near = list(base)
        near[i] = "changed"
        texts.append(" ".join(near))

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = simhash.near_duplicates(_docs(spark, texts), list_limit=list_limit).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (p, group[i]) for i, p in enumerate(prints)}
    kept = simhash.drop_near_duplicates(_docs(spark, texts).union(_docs(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns[-1] == "row"


def test_benchmark_matches_equal_a_plain_search_and_blocks_change_nothing(spark):
    items = [_prose(50 + i, 14) for i in range(6)] + ["red stone", "", None]
    docs = [None, "", "!!", items[0], "x " + items[1] + " y " + items[1], _prose(9, 60) + " RED Stone", items[2][:-30]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {}
    for i, text in enumerate(docs):
        words = [w.decode() for w in suffix_match.words_of(text or "")]
        hit = set()
        for item in items:
            wanted = [w.decode() for w in suffix_match.words_of(item or "")]
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else set()
            hit |= {k + j for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows for j in range(size)}
        expected[i] = (len(words), len(hit))
    for block_words in (2_000_000, 20):
        found = suffix_match.match_benchmark(_docs(spark, docs), bench, ["doc_id"], block_words=block_words)
        assert {r.doc_id: (r.n_words, r.n_hit) for r in found.collect()} == expected
    clean = suffix_match.drop_contaminated(_docs(spark, docs), bench)
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, n) in expected.items() if n == 0}
    longest = suffix_match.match_benchmark(_docs(spark, docs[3:4]), bench, ["doc_id"]).first().matches[0]
    assert longest.length == 14 and longest.item_id == "0"


def test_benchmark_items_without_an_id_are_searched_for_but_not_listed(spark, tmp_path):
    items = [_prose(50, 14), _prose(51, 14)]
    docs = _docs(spark, [items[0], f"{items[0]} and {items[1]}", _prose(52, 30)])
    bench = spark.createDataFrame([(None, items[0]), (5, items[1])], "item_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in queries.benchmark_leaks(spark, str(tmp_path)).collect()}
    assert found == {0: (14, 0, True), 1: (28, 1, True), 2: (0, 0, False)}
    assert [r.doc_id for r in suffix_match.drop_contaminated(docs, bench).collect()] == [2]


def test_language_is_learned_and_texts_without_letters_are_undetermined(spark):
    words = {"en": "the and with house from water there", "de": "der und mit haus von wasser nicht", "fr": "le et avec maison dans eau pas"}
    rng = random.Random(5)
    make = lambda lang: " ".join(rng.choices(words[lang].split(), k=25))
    train = spark.createDataFrame([(make(lang), lang) for lang in words for _ in range(20)] + [("x", None), (None, "en")], "text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.train_language_model(train, path)
    texts = [make("de"), make("fr"), make("en"), None, "12 !?", "é" * 5000]
    rows = language.identify_languages(_docs(spark, texts), ["doc_id"], model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows][:5] == ["de", "fr", "en", "und", "und"] and all(0 <= r.score <= 1 for r in rows)
    assert language.drop_unidentified(_docs(spark, texts), path).count() == 4


def test_long_runs_of_unknown_letters_neither_spoil_the_model_nor_the_score():
    pieces = ["▁the", "▁der", "t", "h", "e"]
    strange = language.stretches(language.split_words("ሀ" * 200))
    words = ["the", "der", *dict.fromkeys(strange)]
    counts = np.array([[9.0, 0.0], [0.0, 9.0], *([1.0, 1.0] for _ in words[2:])])
    model = language.LanguageModel(["en", "de"], pieces, language.fit_pieces(pieces, words, counts))
    languages, scores = model.predict(["the the", "der", "ሀ" * 200, "the " + "ሀ" * 200])
    assert languages[:2] == ["en", "de"] and languages[3] == "en" and all(0 <= s <= 1 for s in scores)


def test_forward_pass_sums_all_segmentations():
    pieces = ["▁a", "a", "b", "ab", "▁ab", "▁"]
    p = [[0.1], [0.2], [0.3], [0.15], [0.05], [0.2], [0.0]]
    lattice = language.Lattice(language.piece_matcher(pieces), ["ab", "b"])
    alpha = lattice.forward(np.array(p))[lattice.last][:, 0]
    assert alpha[0] == pytest.approx(0.2 * 0.2 * 0.3 + 0.2 * 0.15 + 0.1 * 0.3 + 0.05) and alpha[1] == pytest.approx(0.2 * 0.3)


def test_recurring_templates_go_from_all_but_the_first_document(spark):
    shared = "Please read the terms of use before you go on"
    texts = [f"{_prose(i, 12)}\n{shared}\nUser {i} logged in at 10:0{i}\nok" for i in range(4)] + [None, ""]
    clean = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(_docs(spark, texts)).collect()}
    assert clean[0] == texts[0] and clean[4] is None and clean[5] == ""
    assert all(clean[i] == f"{_prose(i, 12)}\nok" for i in (1, 2, 3))


def test_long_lines_recur_from_two_documents_and_unspaced_scripts_count_by_letters(spark):
    long = _prose(7, 60).split()
    near = " ".join([*long[:-1], "changed"])
    three = ["未经许可不得转载本网站的任何内容", "สงวนลิขสิทธิ์ตามกฎหมายห้ามคัดลอก", "首页"]
    texts = ["\n".join([" ".join(long), "See you soon", *three]), "\n".join([near, "See you soon", *three]), "\n".join(["own words", *three])]
    clean = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(_docs(spark, texts)).collect()}
    assert clean == {0: texts[0], 1: "See you soon\n首页", 2: "own words\n首页"}


def test_base_spans_equal_plain_patterns_and_secrets_are_added(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    # Made-up addresses and numbers, and one made-up secret.
    texts = [
        None, "", "a@b.c_d@e.f x@y", "é😀 +1 (234) 555-1234 ++1234567890", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "4111 1111 1111 1111 4111-1111-1111-1112",
        "7" * 3000, 'token = "0123456789abcdef0123"',
    ]

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in value.split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    for row in personal_data.find_personal_data(_docs(spark, texts), ["doc_id"]).collect():
        for kind, pattern in patterns.items():
            expected = [m.span() for m in re.finditer(pattern, texts[row.doc_id] or "") if valid(kind, m.group())]
            assert [(s.start, s.end) for s in row[kind]] == expected, (kind, texts[row.doc_id])
        assert [s.type for s in row.added] == (["secret"] if row.doc_id == 7 else [])


def test_candidates_are_found_whole_in_running_prose(spark):
    # Made-up numbers and a made-up secret; the account numbers are the well-known examples of their format.
    secret = "token=" + "aB3." * 120
    cases = [
        ("number", "Call 212-555-0147 today", "212-555-0147"), ("number", "Ring (212) 555-0147. 3 of us are here", "(212) 555-0147"),
        ("number", "au 01.23.45.67.89 .", "01.23.45.67.89"), ("account", "an DE89370400440532013000 zahlen", "DE89370400440532013000"),
        ("account", "IBAN DE89 3704 0044 0532 0130 00, danke", "DE89 3704 0044 0532 0130 00"),
        ("account", "to GB82 WEST 1234 5698 7654 32 by May", "GB82 WEST 1234 5698 7654 32"),
        ("account", "sur FR1420041010050500013M02606.", "FR1420041010050500013M02606"),
        ("account", "BE68 5390 0754 7034 BIC follows", "BE68 5390 0754 7034"),
        ("address", "write to anna.b (at) mail dot example now", "anna.b (at) mail dot example"), ("secret", f"set {secret} here", secret),
    ]
    rows = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(cases)], "i int, text string")
    found = rows.select("i", *(personal_data._propose(F.col("text"), kind).alias(kind) for kind in personal_data.CANDIDATES))
    for row in found.collect():
        kind, text, value = cases[row.i]
        assert [(s.start, s.end, s.value) for s in row[kind]] == [(text.index(value), text.index(value) + len(value), value)]


def test_open_candidates_are_judged_by_what_settled_ones_teach(spark):
    # Made-up phone numbers, mail addresses, dates and versions.
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choices("23456789", k=n))
    texts = []
    for i in range(150):
        texts += [f"Call +1 ({digits(3)}) {digits(3)}-{digits(4)} now", f"mail name{i}@host{i}.example now"]
        texts += [f"on 20{i % 90 + 10}-0{i % 9 + 1}-1{i % 10} it was", f"version {i}.0.{digits(5)}.{digits(4)} is out"]
    open_ones = ["Call (212) 555-0147 today", "write to anna.bell (at) mail dot example now"]
    found = personal_data.find_personal_data(_docs(spark, [*open_ones, *texts]), ["doc_id"]).filter("size(added) > 0").collect()
    assert {r.doc_id: [s.value for s in r.added] for r in found} == {0: ["(212) 555-0147"], 1: ["anna.bell (at) mail dot example"]}


def test_quality_measures_and_fences(spark):
    texts = [_prose(i, 40) for i in range(60)] + [None, "a b", " ".join(["same words again"] * 30), " ".join(w + "###" for w in _prose(99, 40).split())]
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(_docs(spark, texts), ["doc_id"], language_docs=10).collect()}
    assert sum(rows[i].kept for i in range(60)) == 60 and not any(rows[i].kept for i in range(60, 64))
    assert rows[62].n_repeat_words == 90 and rows[62].base_failed and not rows[63].base_failed and rows[63].n_symbols == 120


def test_scores_equal_plain_unigrams_and_improve_on_them(spark):
    texts = [" ".join(["the cat sat", "on a mat"][k % 2] for k in range(i, i + 9)) + f" odd{i}" for i in range(40)] + [None, ""]
    docs = _docs(spark, texts)
    train = docs.filter("doc_id % 4 > 0")
    words = {i: [*(t or "").split(), "\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 4 for w in ws)
    floor = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    rows = maxent.score_texts(docs, ["doc_id"], train).collect()
    for r in rows:
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - floor for w in words[r.doc_id]))
        assert (r.n_tokens, r.n_known) == (len(words[r.doc_id]), sum(w in counts for w in words[r.doc_id]))
    unseen = [r for r in rows if r.doc_id % 4 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_main_text_comes_from_the_host_template(spark):
    page = (
        '<html><body><div class="top"><a>Home</a></div><div class="sidebar">Side</div><div class="story"><h1>T {0} &amp; co</h1>'
        '<p>First  {0}\n text <b>bold</b><p>Second {0} {1}</div><form>Mail</form><div class="comments"><p>Nice</p></div><script>"</p>"</script></body>'
    )
    rows = [(i, f"https://a.example/{i}", page.format(i, "long text " * 20)) for i in range(5)] + [(5, None, None), (6, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_templates.extract_main_text(pages).collect()}
    assert found[3] == f"T 3 & co\n\nFirst 3 text bold\n\nSecond 3 {('long text ' * 20).strip()}" and found[5] == found[6] == ""


def test_licences_are_found_and_inherited_from_the_nearest_folder(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/y.py", None), ("a/b/z.py", "# All rights reserved.\ncode"), ("a/b/z.py", "code"), (None, "text"),
    ]
    rows = licence_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.origin) for r in rows} == {
        "LICENSE": ("MIT", "own"), "a/x.py": ("MIT", "inherited"), "a/b/LICENSE.txt": ("Apache-2.0", "own"),
        "a/b/c/y.py": ("Apache-2.0", "inherited"), "a/b/z.py": ("LicenseRef-proprietary", "own"),
    }


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    bench = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [
        line_templates.drop_recurring_lines(docs), simhash.near_duplicates(docs), simhash.drop_near_duplicates(docs),
        suffix_match.match_benchmark(docs, bench, ["doc_id"]), language.drop_unidentified(docs, path), bpe.encode_texts(docs, ["doc_id"]),
        quality_rules.apply_quality_rules(docs, ["doc_id"]), personal_data.find_personal_data(docs, ["doc_id"]), maxent.score_texts(docs, ["doc_id"], docs),
        page_templates.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
        licence_scan.scan_licences(spark.createDataFrame([], "path string, text string")),
    ]
    assert all(r.select(F.count("*")).first()[0] == 0 for r in results)
