"""Document operators against plain versions of themselves. All texts are made up for the tests."""

import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from clickcredit.llm import language, licences, near_duplicates, personal_data, quality
from clickcredit.llm.licence_texts import TEMPLATES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, signature string, score int"


def documents(spark, texts, langs=None):
    """Rows of documents with two extra columns whose names the operators use themselves."""
    rows = [(i, t, langs[i] if langs else "en", None, None if t is None else len(t), "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_words(rng, n, letters="abcdefghij"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def words_of(text):
    spaced = []
    for char in text.lower():
        if char != "_" and unicodedata.category(char)[0] not in "LMN":
            char = " "
        elif unicodedata.name(char, "").startswith(("CJK", "HIRAGANA", "KATAKANA", "THAI")):
            char = f" {char} "
        spaced.append(char)
    return "".join(spaced).split()


def shingles(text, width=5):
    words = words_of(text or "")
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def brute_force_links(texts):
    sets = [shingles(t) for t in texts]
    links = {i: set() for i in range(len(texts))}
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i].add(j)
                links[j].add(i)
    root = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        root[i] = min(seen)
    return {i: (root[i], len(links[i])) for i in links}


def near_copies():
    rng = random.Random(4)
    texts = [None, "", "  ...\n", "one two", "One, two!", "one two three four five six", "long " * 30000]
    for _ in range(12):
        base = made_up_words(rng, rng.randint(20, 150))
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(["changed", "other", "x"])
            texts.append(" ".join(copy))
    base = made_up_words(rng, 200, "abcdeéßжक")
    for left, right, gap in (('"', '"', " "), ("“", "”", " "), ("«", "»", "\u00a0"), ("—", "…", "\u3000")):
        texts.append(gap.join(f"{left}{word}{right}" if i % 20 == 0 else word for i, word in enumerate(base)))
    for letters in ("天地玄黄宇宙洪荒日月盈昃", "กขคงจิีุู", "あいうえおカキクケコ漢字"):
        base = [rng.choice(letters) for _ in range(120)]
        texts += ["".join(base), "".join([*base[:60], "、", *base[60:]]), "".join([*base[:60], "x2", *base[61:]])]
    return texts


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)  # groups reach over several blocks
    texts = near_copies()
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert found == brute_force_links(texts)


def test_one_document_of_each_class_stays(spark):
    texts = near_copies()
    docs = documents(spark, texts)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root for root, _ in brute_force_links(texts).values()})


def test_rows_that_repeat_an_id_are_copies(spark):
    docs = documents(spark, ["a b c d e f g", "quite another text than the first one"])
    twice = docs.unionByName(docs)
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicates(twice).collect()) == [
        (0, 0, 1), (0, 0, 1), (1, 1, 1), (1, 1, 1)
    ]
    assert near_duplicates.without_near_duplicates(twice).count() == 2


def test_only_rows_with_like_texts_are_copies_whatever_their_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(made_up_words(rng, 40)) for _ in range(4))
    near = f"{b} more"
    rows = [(None, a), (None, b), (None, None), (None, None), (7, c), (7, d), (7, near), (8, d), (None, a), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(tuple(r) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == Counter(
        {(None, None, 1): 2, (None, 7, 1): 1, (None, None, 0): 2, (7, 7, 0): 1, (7, 7, 1): 2, (8, 7, 1): 1, (9, 9, 0): 1}
    )
    kept = Counter(tuple(r) for r in near_duplicates.without_near_duplicates(docs).collect())
    assert kept == Counter([(None, a), (None, None), (None, None), (7, c), (7, d), (7, near), (9, "")])


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns():
    rng = random.Random(3)
    alphabets = ["@.ab-1 ", "0123.. ", "01 -+().5", "+1234567890 -()", "4111 1-@.a", "25.5@+0 "]
    seen = Counter()
    for _ in range(30000):
        letters = rng.choice(alphabets)
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(45)))
        expected = [
            (kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])
        ]
        found = [span for span in personal_data.find_personal_data(text) if span[0] in personal_data.BASE_KINDS]
        assert sorted(found) == sorted(expected), text
        seen.update(kind for kind, *_ in expected)
    assert min(seen[kind] for kind in PATTERNS) > 50


def test_personal_data_is_masked(spark):
    # Invented values: none belongs to anyone.
    texts = [
        "mail jo@mail.example.com or call +1 (555) 010-4477.", None, "", "IBAN: XY12000011112222 at https://jo:pw@host.example/x",
        'token = "0f3e8a77b1c2d4e5"', "nothing, not even account holders",
    ]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in personal_data.masked(docs).collect()}
    assert [rows[i].text for i in range(6)] == [
        "mail [EMAIL] or call [PHONE].", None, "", "IBAN: [ACCOUNT] at [LINK]", 'token = "[ACCOUNT]"', texts[5],
    ]
    assert rows[0].n_chars == len(rows[0].text) and rows[1].n_chars is None and rows[0].signature == "kept"
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert (found[0].n_email, found[0].n_phone, found[0].spans) == (1, 1, "email:5:24,phone:33:50")
    assert found[1].spans == "" and found[1].base_sha256 == found[2].base_sha256


def test_whole_accounts_and_secrets_are_masked():
    # Made up for the test: the IBANs are the usual printed examples, the secrets open nothing.
    cases = {
        "IBAN: DE89 3704 0044 0532 0130 00 by May": "IBAN: [ACCOUNT] by May",
        "iban GB82 WEST 1234 5698 7654 32, thanks": "iban [ACCOUNT], thanks",
        "IBAN BE68 5390 0754 7034 WITH a fee": "IBAN [ACCOUNT] WITH a fee",
        "IBAN: DE88 3704 0044 0532 0130 00": "IBAN: DE88 3704 0044 0532 0130 00",
        "token: eyJhbGciOi.eyJzdWIiOiJ4.c2ln_-bmF0dXJl end": "token: [ACCOUNT] end",
        "token=ab/cd+ef/12345678==, next": "token=[ACCOUNT], next",
        "token abc/def+12345/x.y": "token [ACCOUNT]",
        'Token: Bearer abc.def.ghi': "Token: Bearer [ACCOUNT]",
        '{"password": "correct horse, battery", "n": 1}': '{"password": "[ACCOUNT]", "n": 1}',
        "password = hunter!": "password = [ACCOUNT]",
        "secret_key='a b'": "secret_key='[ACCOUNT]'",
        "the password is required, the token's owner isn't": "the password is required, the token's owner isn't",
        "a secret garden; tokenize(text[:1024])": "a secret garden; tokenize(text[:1024])",
    }
    assert {text: personal_data.mask(text) for text in cases} == cases


def test_licences_are_found_where_they_are(spark):
    rng = random.Random(8)
    texts, expected = ["", None, "MIT"], set()
    for template, (name, text) in enumerate(TEMPLATES):
        for before, after in ((0, 0), (7, 50), (400, 3)):
            words = text.split()
            if len(words) > 20:
                words[10] = "altered"
            expected.add((len(texts), template))
            texts.append(" ".join([*made_up_words(rng, before), *words, *made_up_words(rng, after)]))
    found = {(r.doc_id, r.template) for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert expected <= found
    # besides, only a template whose shingles the text does hold
    for doc, template in found - expected:
        held = shingles(TEMPLATES[template][1], 3)
        assert len(held & shingles(texts[doc], 3)) >= 0.8 * len(held)


def test_like_licences_are_told_apart():
    templates = licences.Templates.of(TEMPLATES)
    grant = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published"
        " by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    bsd = {name: text for name, text in reversed(TEMPLATES) if "SPDX" not in text}
    cases = [
        ("Licensed under CC BY 4.0", {"CC-BY-4.0"}),
        ("Licensed under CC BY-SA 4.0", {"CC-BY-SA-4.0"}),
        ("Text: https://creativecommons.org/licenses/by-nc-nd/3.0/ and more", {"CC-BY-NC-ND-3.0"}),
        (grant.format("General Public License", "2"), {"GPL-2.0"}),
        (grant.format("General Public License", "3"), {"GPL-3.0"}),
        (grant.format("Lesser General Public License", "3"), {"LGPL-3.0"}),
        (grant.format("Affero General Public License", "3"), {"AGPL-3.0"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License.", {"GPL"}),
        (bsd["BSD-2-Clause"], {"BSD-2-Clause"}),
        (bsd["BSD-3-Clause"].replace("the copyright holder", "Example Inc."), {"BSD-3-Clause"}),
        ("Licensed under the MIT license. Licensed under the Apache License, Version 2.0.", {"MIT", "Apache-2.0"}),
        *((text, {name}) for name, text in TEMPLATES if len(text) > 5000),
    ]
    found = licences.find_licences([text for text, _ in cases], templates)
    for at, (text, names) in enumerate(cases):
        assert {templates.names[template] for i, template, _ in found if i == at} == names, text[:200]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    alphabets = {"aa": "abcdefg", "bb": "efghijk", "cc": "äöüabc"}
    langs = [rng.choice(list(alphabets)) for _ in range(300)]
    texts = [" ".join(made_up_words(rng, 30, alphabets[name])) for name in langs]
    texts[:4], langs[3:5] = [None, "", "12 !? 34", "a" * 200000], ["aa", None]
    docs = documents(spark, texts, langs)
    model = language.train(docs.where("doc_id < 200"))
    rows = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3 and rows[3].lang_pred == "aa"
    assert np.mean([rows[i].lang_pred == langs[i] for i in range(200, 300)]) > 0.97
    kept = language.in_known_language(docs, model)
    assert kept.schema == docs.schema and kept.count() == 297
    assert language.identify(docs, language.train(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_rare_languages_are_learned_or_left_out(spark):
    """A language with few texts among many, and one whose only text has no letters."""
    rng = random.Random(6)
    texts = [" ".join(made_up_words(rng, 20, "abcdefg")) for _ in range(2000)]
    rare = [" ".join(made_up_words(rng, 20, "uvwxyz")) for _ in range(12)]
    docs = documents(spark, [*texts, *rare, "12 34", "ščř žýá íéů"], ["aa"] * 2000 + ["bb"] * 12 + ["cc", None])
    model = language.train(docs, sample_texts=60)
    assert model.languages == ["aa", "bb"]
    found = [r.lang_pred for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert found[:2013] == ["aa"] * 2000 + ["bb"] * 12 + ["und"]


def test_language_scores_equal_a_plain_count(spark):
    """Scores do not depend on the texts beside a text, and repeated n-grams count each time."""
    rng = random.Random(7)
    texts = [" ".join(made_up_words(rng, rng.randrange(1, 5), "abcde")) for _ in range(40)]
    model = language.train(documents(spark, texts, ["aa", "bb"] * 20))
    docs = documents(spark, texts)
    scores = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs.repartition(3), model).collect()}
    for i, text in enumerate(texts):
        total = model.prior.copy()
        for bucket in language._buckets([text])[0]:
            total += model.weights[:, bucket]
        posterior = np.exp(total - total.max()) / np.exp(total - total.max()).sum()
        assert scores[i] == (model.languages[total.argmax()], pytest.approx(posterior.max(), rel=1e-4))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    good = [rng.random() < 0.7 for _ in range(400)]
    texts = [" ".join(made_up_words(rng, 40)).capitalize() + "." for _ in good]
    texts = [t if g else rng.choice([t.upper().replace(" ", "!! "), " ".join([w for w in t.split() for _ in range(6)])]) for t, g in zip(texts, good)]
    texts[:2] = [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i < 250], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.assess(docs, model).collect()}
    assert len(scores) == 400 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= quality.GOOD) == good[i] for i in range(250, 400)]) > 0.95
    assert quality.good_documents(docs, model).schema == docs.schema
    # without labels nothing is known, and nothing goes
    assert quality.good_documents(docs, quality.train(docs, labels.limit(0))).count() == 400


@pytest.mark.parametrize(
    "operator",
    [near_duplicates.near_duplicates, near_duplicates.without_near_duplicates, personal_data.personal_data, personal_data.masked, licences.scan_licences],
)
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
