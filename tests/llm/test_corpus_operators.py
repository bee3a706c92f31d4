"""Text operators against plain Python versions, on small corpora made up for the tests."""

from __future__ import annotations

import base64
import collections
import datetime
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import (
    bpe,
    decontamination,
    fingerprints,
    language_model,
    languages,
    near_duplicates,
    pseudonyms,
    repeated_passages,
    toxicity,
    warc,
)

SPACES = "[^\x20\x09-\x0d]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(draw, n, letters="abcdefg"):
    return [draw.choice(letters) + draw.choice(letters) + draw.choice(letters) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages and odd texts."""
    draw = random.Random(7)
    out = []
    for _ in range(12):
        words = sentence(draw, draw.randint(3, 160))
        out += [" ".join(words)] * draw.randint(1, 3)
        for _ in range(3):
            changed = list(words)
            for _ in range(draw.randint(0, 3)):
                changed[draw.randrange(len(changed))] = "new"
            out.append("  ".join(changed).replace("aa", "AA"))
    passage = sentence(draw, 30)
    out += [" ".join(sentence(draw, 40) + passage + sentence(draw, n)) for n in (0, 5, 50)]
    out += [None, "", " \t\n", "É é", "x", "to " * 70, "w\x1cx y z", "q" * 9000, "1 2 3 !"]
    draw.shuffle(out)
    return dict(enumerate(out, 5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like those that the operators add or use within.
    rows = [(i, t, "x", 1, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, window string, block int, key string")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_near_duplicate_groups_match_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(SPACES, lower(t))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert by_id(near_duplicates.near_duplicates(docs), "n_shingles", "component_id", "kept") == want
    assert near_duplicates.drop_near_duplicates(docs).count() == sum(w[2] for w in want.values())


def test_documents_without_id_stay(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (None, "g h i j k l")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id for r in kept.collect()} == {1, None}


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = by_id(near_duplicates.near_duplicates(docs), "component_id")
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 100)
    assert by_id(near_duplicates.near_duplicates(docs), "component_id") == whole


def test_signatures_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 2**64, 1500, dtype=np.uint64)
    a, b = values[:1000], values[500:]
    both = near_duplicates.min_max_signature(np.concatenate([a, b]), np.array([0, 1000]), 400)
    assert abs((both[0] == both[1]).mean() - 1 / 3) < 0.06


def test_repeated_passages_match_brute_force(docs, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        words = re.findall(SPACES, t or "")
        cut = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                cut[k : k + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(cut), " ".join(w for w, c in zip(words, cut) if not c))
    assert any(w[1] for w in want.values())
    assert by_id(repeated_passages.remove_repeated_passages(docs), "n_words", "n_removed", "kept_text") == want


def test_contamination_matches_brute_force(spark, docs, texts):
    def words_of(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))

    draw = random.Random(3)
    long = [t for t in texts.values() if t and len(t.split()) > 40]
    items = [(n, " ".join(draw.choice(long).split()[n : n + 20]).upper()) for n in range(8)]
    items += [(8, items[0][1]), (9, None), (10, "..."), (11, "É"), (12, "never seen anywhere"), (None, "to to"), (13, "to to to")]
    windows = collections.defaultdict(set)
    for n, t in items:
        w = words_of(t)
        if n is not None and w:
            for k in range(max(1, len(w) - 12)):
                windows[tuple(w[k : k + 13])].add(n)
    want = {}
    for i, t in texts.items():
        w, hit, found = words_of(t), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k + 1, k + 1 + len(window)))
                    found |= names
        want[i] = (len(w), sorted(hit), sorted(map(str, found)), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = by_id(decontamination.find_contamination(docs, benchmark), "n_words", "hit_words", "items", "contaminated")
    assert {i: (n, sorted(h), s, c) for i, (n, h, s, c) in got.items()} == want
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, w in want.items() if not w[3]}


def test_passages_that_share_a_hash_are_told_apart(spark, monkeypatch):
    windows = decontamination._windows

    def colliding(hashes, length):
        same = F.lit(0).cast("bigint") if length == decontamination.WINDOW_WORDS else None
        return F.transform(
            windows(hashes, length),
            lambda w: F.struct(w["at"].alias("at"), w["length"].alias("length"), (w["window"] if same is None else same).alias("window")),
        )

    monkeypatch.setattr(decontamination, "_windows", colliding)
    passage = "a b c d e f g h i j k l m"
    texts = [(1, f"x {passage} y"), (2, passage.replace("m", "other") + " and more words")]
    benchmark = spark.createDataFrame([(7, passage), (8, "n o p q r s t u v w x y z")], "item_id long, text string")
    found = by_id(decontamination.find_contamination(spark.createDataFrame(texts, "doc_id long, text string"), benchmark), "hit_words", "items")
    assert {i: (sorted(hit), items) for i, (hit, items) in found.items()} == {1: (list(range(2, 15)), ["7"]), 2: ([], [])}


def test_decontamination_runs_no_python(docs):
    plan = decontamination.find_contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))
    assert not re.search("Python|Arrow|Pandas", plan._jdf.queryExecution().executedPlan().toString())


def test_tokens_match_the_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    coded = bpe.decode_documents(bpe.encode_documents(docs, path), path)
    for i, (ids, decoded) in by_id(coded, "token_ids", "decoded").items():
        want = reference.encode(texts[i] or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == (texts[i] or "")


def test_tokens_of_long_pieces_and_broken_characters():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        coder = bpe.BytePairCoder(f.read())
    draw = random.Random(5)
    for letters in ("ab", "=-", "thein", " \n", "é日"):
        text = "".join(draw.choice(letters) for _ in range(3000)) + "<|endoftext|> it's"
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
    ids = [draw.randrange(50257) for _ in range(400)]
    assert coder.decode(np.array(ids, "<u4").tobytes()) == reference.decode(ids, skip_special_tokens=False)


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_CHARS", 400)
    monkeypatch.setattr(warc, "CHUNK_CHARS", 90)
    pages = [(1, "http://a/ b\n", "é" * 1000), (2, None, None), (3, "u", ""), (4, "u", "é" * 1000), (5, "u", "x\r\n\r\nWARC/1.1\r\n\r\n" * 9)]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id bigint, url string, html string, record_id int")
    warc.write_archives(frame, f"{tmp_path}/warc")
    got = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        record, payload = got[f"<urn:page:{i}>"], (html or "").encode()
        first = {4: 1, 3: 2}.get(i)
        assert record.record_type == ("revisit" if first else "response")
        assert record.refers_to == (f"<urn:page:{first}>" if first else None)
        assert record.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if not first:
            assert bytes(record.payload) == payload


def test_incomplete_segments_have_no_payload():
    content = b"HTTP/1.1 200 OK\r\n\r\nbody"
    assert warc.http_payload([(1, content)], None) == b"body"
    assert warc.http_payload([(1, content[:9]), (2, content[9:])], len(content)) == b"body"
    assert warc.http_payload([(1, content[:9]), (2, content[9:])], len(content) + 1) is None
    assert warc.http_payload([(1, content[:9]), (3, content[9:])], len(content)) is None
    assert warc.http_payload([(1, content[:9])], -1) is None
    assert warc.unchunked(b"4;x=1\r\nab\r\n\r\n0\r\n\r\n") == b"ab\r\n"
    assert warc.unchunked(b"5\r\nab\r\n") is None


@pytest.mark.parametrize("section_tokens", [language_model.SECTION_TOKENS, 300])
def test_language_model_scores(docs, texts, monkeypatch, section_tokens):
    monkeypatch.setattr(language_model, "SECTION_TOKENS", section_tokens)
    held = docs.withColumn("held_out", F.col("doc_id") % 4 == 0)
    got = by_id(language_model.score_texts(held), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    words = {i: [*re.findall(SPACES, lower(t)), None] for i, t in texts.items()}
    counts = collections.Counter(w for i, ws in words.items() if i % 4 for w in ws)
    total, scale = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    assert set(got) == set(words)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 0.1) / scale) for w in ws)
        assert got[i][:4] == (i % 4 == 0, len(ws), sum(w in counts for w in ws), total)
        assert got[i][4] == pytest.approx(base) and got[i][5] < 0


@pytest.mark.parametrize("frequent_share", [1, 10, 1000])  # no word, those that follow, and all words are frequent
def test_words_with_one_ending_are_followed_by_their_own(spark, monkeypatch, frequent_share):
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", frequent_share)
    pairs = [(a + "alt", ("pepper", "traffic")[n % 2]) for n, a in enumerate("bcdfghjklmnp")]
    rows = [(" ".join(p), False) for p in pairs * 20] + [(f"{a} {b}", True) for a, _ in pairs for b in ("pepper", "traffic")]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, held_out boolean")
    got = by_id(language_model.score_texts(frame), "score")
    for i, (text, held) in enumerate(rows):
        if held and tuple(text.split()) in pairs:
            other = next(k for k, r in enumerate(rows) if r[1] and r[0].split()[0] == text.split()[0] and r[0] != text)
            assert got[i][0] > got[other][0] + 0.5


def test_probabilities_after_a_word_add_up():
    word, context, before, count = np.array([0, 0, 1, 2]), np.array([1, 1, 1, 3]), np.array([0, 1, 1, 2]), np.array([50, 1, 2, 9])
    for b, c in ((0, 1), (1, 1), (2, 3), (3, 1)):
        asked = np.arange(4), np.full(4, c), np.full(4, b)
        assert language_model.section_probabilities(word, context, count, 3, asked, 1, before).sum() == pytest.approx(1.0)


def test_probabilities_in_a_section_add_up():
    word, context, count = np.array([0, 0, 1, 2]), np.array([0, 1, 1, 3]), np.array([50, 1, 2, 9])
    for c in (0, 1, 2, 3):
        every = language_model.section_probabilities(word, context, count, 3, (np.arange(4), np.full(4, c)), seed=1)
        assert every.sum() == pytest.approx(1.0)


def test_languages_of_plain_and_mixed_texts(spark):
    draw = random.Random(2)

    def text(letters, n):
        return " ".join(sentence(draw, n, letters))

    rows = [(text("abcde", 60), "aa") for _ in range(20)] + [(text("vwxyz", 60), "zz") for _ in range(20)] + [(None, "aa"), ("abc", None)]
    model = languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(1, text("abcde", 30)), (2, text("vwxyz", 3)), (3, text("abcde", 60) + " " + text("vwxyz", 40)), (4, None), (5, "12 !"), (6, "")]
    got = by_id(languages.identify_languages(spark.createDataFrame(asked, "doc_id bigint, text string"), model), "lang_pred", "lang_score", "languages")
    assert [got[i][0] for i in range(1, 7)] == ["aa", "zz", "aa", "und", "und", "und"]
    assert got[3][2]["aa"] == pytest.approx(0.6, abs=0.03) and set(got[1][2]) == {"aa"}
    assert all(0 <= g[1] <= 1 for g in got.values())


def test_gibberish_and_unwanted_languages_go(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(sentence(draw, 60, letters)), lang) for i, (letters, lang) in enumerate([("abcde", "aa"), ("vwxyz", "zz")] * 20)]
    # Keys and addresses made up for the test.
    rows += [(100, "Qhj kqxj jqkh hxqj kjxh " * 9, None), (101, "token=8f3a9c0e77bd1f jo.42@mail6.example.com abc dea", None), (102, "12 !", "aa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = languages.keep_identified(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 101]
    assert sorted(r.doc_id for r in languages.keep_identified(docs, {"aa"}).collect()) == [*range(0, 40, 2), 101]


def test_small_parts_and_all_languages_of_a_text_are_found(spark):
    draw = random.Random(9)
    letters = {"aa": "abcde", "ff": "fghij", "kk": "klmno", "zz": "vwxyz"}
    rows = [(" ".join(sentence(draw, 60, some)), lang) for lang, some in letters.items() for _ in range(20)]
    model = languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    long = " ".join(sentence(draw, 19810, "abcde") + sentence(draw, 190, "vwxyz"))
    every = " ".join(w for some in letters.values() for w in sentence(draw, 50, some))
    asked = spark.createDataFrame([(1, long), (2, every)], "doc_id bigint, text string")
    got = by_id(languages.identify_languages(asked, model), "lang_pred", "languages")
    assert got[1][0] == "aa" and set(got[1][1]) == {"aa", "zz"} and set(got[2][1]) == set(letters)


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_letters_are_kept_with_and_without_labels(spark, lang):
    rows = [(1, "some words", lang), (2, "é", None), (3, None, lang), (4, "12 !", lang), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in languages.keep_identified(docs).collect()) == [1, 2]


def test_fingerprints_follow_edits(docs, texts):
    got = by_id(fingerprints.compare_with_edits(docs), "edited_text", "fingerprint", "edited_fingerprint", "near_edited")
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after = texts[i] or "", texts[following] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        a, b = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
        assert got[i] == (edited, a, b, fingerprints.likeness(a, b))
    draw = random.Random(4)
    one, other = " ".join(sentence(draw, 300)), " ".join(sentence(draw, 300, "mnopqrs"))
    assert fingerprints.likeness(*map(fingerprints.fingerprint, (one, "moved " * 5 + one))) > 0.8
    assert fingerprints.likeness(*map(fingerprints.fingerprint, (one, other))) < 0.1


def test_fingerprints_stay_alike_when_passages_move_the_rest():
    draw = random.Random(8)
    words = sentence(draw, 6000, "abcdefghijklmnopqrstuvwxyz")
    one = " ".join(words)
    inserted = " ".join(words[:3000] + ["new"] * 60 + words[3000:])
    thinned = " ".join(w for n, w in enumerate(words) if n % 200 > 4)
    for other in (inserted, thinned):
        assert fingerprints.likeness(*map(fingerprints.fingerprint, (one, other))) > 0.85
        assert fingerprints.likeness(*map(fingerprints.fingerprint, (other, one))) > 0.85


def test_broken_records_do_not_stop_the_reader():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %s\r\n\r\n%s\r\n\r\n"
    archive = record % (b"2", b"ab") + record % (b"x", b"lost") + record % (b"", b"") + record % (b"3", b"cde")
    found = [(h["warc-type"], content) for h, content in warc.parse_records(archive)]
    assert found == [("response", b"ab"), ("broken", b""), ("broken", b""), ("response", b"cde")]


def test_toxicity_is_learned_and_sees_through_spelling(spark):
    draw = random.Random(6)
    rows = [(" ".join(sentence(draw, 30)) + (" blockhead" if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(80)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"), ["wooden blockhead"])
    asked = ["you blockhead", "B1ockhe4d!", "blоckheаds", "a wooden blockhead", "fine words", "", None]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string"), lexicon)
    got = by_id(scored, "toxicity")
    assert [got[i][0] >= 0.5 for i in range(7)] == [True, True, True, False, False, False, False]


def test_toxicity_learns_phrases_in_which_a_term_is_harmless(spark):
    draw = random.Random(8)
    ends = [" blockhead", " wooden blockhead", "", ""]
    rows = [(n, " ".join(sentence(draw, 30)) + ends[n % 4], "x") for n in range(200)]
    rows += [(n, " ".join(sentence(draw, 9)) + " blockhead", "x") for n in range(200, 400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxicity string")
    labels = spark.createDataFrame([(n, int("head" in t and "wooden" not in t)) for n, t, _ in rows], "doc_id bigint, toxic int")
    lexicon = toxicity.fit_lexicon(toxicity.labelled_sample(docs, labels))
    assert "wooden biockhead" in lexicon.exceptions
    got = {r.doc_id: r.toxicity >= 0.5 for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert got == {r.doc_id: r.toxic == 1 for r in labels.collect()}


def test_copies_of_a_text_do_not_enlarge_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FIT_DOCUMENTS", 100)
    docs = spark.range(5000).selectExpr("id AS doc_id", "'copied' AS text")
    labels = docs.selectExpr("doc_id", "0 AS toxic")
    assert 50 < toxicity.labelled_sample(docs, labels).count() < 150


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data made up for the test.
    text = "4111 1111 1111 1111, +1 (988) 555-2485; 10.0.0.7 on 1999-12-31 = 31.12.1999; DE89 3704 0044 0532 0130 00 jo.42@example.com 123-45-6789"
    same = "4111111111111111 but 4111111111111112, 1.2.3.4.5 and 2020-13-01 are none"
    rows = [(1, text), (2, same), (3, None), (4, "")]
    got = by_id(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id bigint, text string"), "secret"), "text", "n_replaced")
    assert [got[i][1] for i in (1, 2, 3, 4)] == [8, 1, 0, 0] and got[3][0] is None and got[4][0] == ""
    new = got[1][0]
    card = re.match(r"4\d{3}( \d{4}){3}", new)[0].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1] and got[2][0] == same.replace("4111111111111111", card)
    iso, day = re.search(r"\d{4}-\d\d-\d\d", new)[0], re.search(r"\d\d\.\d\d\.(?:19|20)\d\d", new)[0]
    assert datetime.date.fromisoformat(iso).strftime("%d.%m.%Y") == day
    assert pseudonyms.account_remainder(re.search(r"DE[\d ]+\d", new)[0].replace(" ", "")) == 1
    assert not set(re.findall(r"\S*\d\S*", text)) & set(re.findall(r"\S*\d\S*", new)) - {"+1"}
    assert sorted(pseudonyms.permute(i, 1000, b"k") for i in range(1000)) == list(range(1000))


@pytest.mark.parametrize(
    # Personal data and secrets made up for the test.
    ("text", "form"),
    [
        ("+44 20 7946 0958", r"\+44 \d\d \d{4} \d{4}"),
        ("+442079460958", r"\+44\d{10}"),
        ("+352 621 123 456", r"\+352 \d{3} \d{3} \d{3}"),
        ("12 March 1987", r"\d{1,2} [A-Z][a-z]+ (19|20)\d\d"),
        ("March 12, 1987", r"[A-Z][a-z]+ \d{1,2}, (19|20)\d\d"),
        ("12. März 1987", r"\d{1,2}\. \w+ (19|20)\d\d"),
        ("12 de marzo de 1987", r"\d{1,2} de [a-z]+ de (19|20)\d\d"),
        ("1987/03/12", r"(19|20)\d\d/\d\d/\d\d"),
        ("2001:db8::8a2e:370:7334", r"[0-9a-f:]+"),
        ('token = "24be64439e3e49c0"', r'token = "[0-9a-f]{16}"'),
        ("password: Hunter2-xY", r"password: [A-Z][a-z]{5}\d-[a-z][A-Z]"),
    ],
)
def test_other_formats_are_replaced_in_kind(text, form):
    tool = pseudonyms.Pseudonymiser("secret")
    new, found = tool.replace(text)
    assert found == 1 and new != text and re.fullmatch(form, new)
    assert tool.replace(f"a {text} b {text}, c") == (f"a {new} b {new}, c", 2)


def test_spellings_of_a_value_are_linked():
    tool = pseudonyms.Pseudonymiser("secret")
    digits = [re.sub(r"\D", "", tool.replace(t)[0]) for t in ("+44 20 7946 0958", "+442079460958")]
    assert digits[0] == digits[1]
    day = datetime.datetime.strptime(tool.replace("12 March 1987")[0], "%d %B %Y").date()
    assert tool.replace("1987-03-12")[0] == day.isoformat() and tool.replace("1987/03/12")[0] == f"{day:%Y/%m/%d}"
    for plain in ("at 12:30:45", "std::vector", "31 May 12", "a:b:c:d", "+12 apples", "Marching 12, 1987"):
        assert tool.replace(plain) == (plain, 0)


@pytest.mark.parametrize("around", ["{} EUR", "{} PAID IN FULL", "AB12 {} 1", "{0} {0}", "ES00 1111 2222 {}", "{}"])
def test_account_numbers_are_found_among_upper_case_words(around):
    # A sample number, not a real account.
    number = "ES91 2100 0418 4502 0005 1332"
    tool = pseudonyms.Pseudonymiser("secret")
    new, found = tool.replace(number)
    assert found == 1 and new != number and pseudonyms.account_remainder(new.replace(" ", "")) == 1
    assert tool.replace(around.format(number)) == (around.format(new), around.count("{"))


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, held_out boolean, lang string, toxic int")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    results = [
        near_duplicates.near_duplicates(docs),
        repeated_passages.remove_repeated_passages(docs),
        decontamination.find_contamination(docs, bench),
        bpe.encode_documents(docs),
        languages.identify_languages(docs, languages.fit_languages(docs)),
        language_model.score_texts(docs),
        fingerprints.compare_with_edits(docs),
        toxicity.score_toxicity(docs, toxicity.fit_lexicon(docs)),
        pseudonyms.pseudonymise(docs, "k"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_path}/warc")
    assert warc.read_archives(spark, f"{tmp_path}/warc").count() == 0


def test_latin_texts_are_cut_like_all_others():
    for c in map(chr, range(0x260)):
        for text in (c, f"a{c}1", f" {c}{c} x", f"x {c} ", f"?{c}' "):
            assert bpe.cut(text) == bpe.PIECES.findall(text)
