"""Operators on documents, on small made-up tables with nulls, repeated rows and clashing columns."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from keelstream.llm import language_id, licence_scan, mixing, packing, personal_data, simhash
from keelstream.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = {"aa": "tuku manok ola pireko usta moki", "bb": "xerd vlint gorsk brend stulp krant"}


def documents(spark, rows, extra=""):
    rows = [(k, text, lang, source, len(text or "")) for k, text, lang, source in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    for name in extra.split():
        df = df.selectExpr("*", f"'clash' as {name}")
    return df


def invented(lang, n, seed=0):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS[lang].split(), n))


def components_by_search(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 130)] + [(7, 7), (5, 4), (None, 3), (200, 201), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {k: 1 for k in range(1, 61)} | {k: 100 for k in range(100, 130)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_language_of_held_out_texts_and_odd_rows(spark):
    rows = [(k, invented("ab"[k % 2] * 2, 3 + k % 40, k), "ab"[k % 2] * 2, "s") for k in range(200)]
    model = language_id.train_language_model(documents(spark, rows))
    odd = [(1000, None, "aa", "s"), (1001, "", None, None), (1002, "12 + 3! ½ ² ① Ⅷ", "aa", "s"), (1003, invented("bb", 30_000), None, "s")]
    fresh = [(500 + k, invented("ab"[k % 2] * 2, 20, 900 + k), None, "s") for k in range(50)]
    got = {r.doc_id: r for r in language_id.identify_language(documents(spark, odd + fresh + fresh[:1], "score"), model).collect()}
    assert [got[k].lang_pred for k in range(1000, 1004)] == ["und", "und", "und", "bb"]
    assert got[1000].score == 0 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[500 + k].lang_pred == "ab"[k % 2] * 2 for k in range(50)]) > 0.95
    empty = documents(spark, [])
    assert language_id.train_language_model(empty) is None
    assert language_id.identify_language(empty, None).count() == 0
    assert language_id.identify_language(documents(spark, fresh[:1]), None).first().lang_pred == "und"


def test_pipeline_fills_in_missing_languages(spark):
    rows = [(k, invented("ab"[k % 2] * 2, 20, k), "ab"[k % 2] * 2, "s") for k in range(200)]
    rows += [(500, invented("bb", 30, 900), None, "s"), (501, invented("bb", 30, 901), "aa", "s"), (502, "12 + 3!", "aa", "s"), (503, None, None, "s")]
    docs = documents(spark, rows)
    got = corpus_pipeline.known_language(spark, docs, "")
    assert got.columns == docs.columns
    assert {r.doc_id: r.lang for r in got.where("doc_id >= 500").collect()} == {500: "bb", 501: "aa"}


def test_copies_count_once_in_language_training(spark, monkeypatch):
    monkeypatch.setattr(language_id.ByteGRU, "fit", lambda self, texts, labels: sorted(zip(labels, texts, strict=True)))
    rows = [(k, f"text {k % 3} of {lang}", lang, "s") for lang in "abcdefgh" for k in range(300)]
    got = language_id.train_language_model(documents(spark, rows), rows_per_language=4)
    assert got == sorted({(lang, text) for _, text, lang, _ in rows})


def test_network_gradients_match_finite_differences():
    net = language_id.ByteGRU(["aa", "bb"], hidden=3)
    net.params = {k: v.astype(np.float64) for k, v in net.params.items()}
    x, filled, owner = language_id.segments(["abc ab", "cab"])
    label = np.array([0, 1])

    def loss():
        p = net.probabilities(x)[:, label, np.arange(2)]
        return -(np.log(p) * (np.arange(len(x))[:, None] < filled)).sum() / filled.sum()

    found = net.gradients(x, filled, label)
    for name, at in (("Ef", (1, ord("b"))), ("Ub", (4, 1)), ("W", (0, 2)), ("c", (1, 0)), ("Uf", (0, 0))):
        old = net.params[name][at]
        net.params[name][at] = old + 1e-2
        up = loss()
        net.params[name][at] = old - 1e-2
        down = loss()
        net.params[name][at] = old
        assert found[name][at] == pytest.approx((up - down) / 2e-2, abs=2e-4)


def test_fingerprint_by_its_definition():
    text = "One  two\tTHREE four\nfive Éa two three four five"
    words = "one two three four five Éa two three four five".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(7)]
    want = sum((sum(h >> b & 1 for h in hashes) > 3.5) << b for b in range(64))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t") == 0


@pytest.mark.parametrize("distance", [3, 4])
@pytest.mark.parametrize("crowded", [1500, 1])
def test_close_fingerprints_against_all_pairs(spark, distance, crowded):
    rng = np.random.default_rng(distance)
    prints = {int(x) for x in rng.integers(0, 1 << 63, 6)}
    for value in list(prints):
        for _ in range(25):
            value ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False))
            prints.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in prints]
    want = components_by_search(signed, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance)
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance, crowded=crowded)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == want


def test_simhash_groups_of_odd_rows(spark):
    long = invented("aa", 20_000)
    rows = [(5, long, None, "s"), (3, long.upper(), "aa", None), (9, None, None, None), (8, "", "aa", "s"), (7, "lone text here", "aa", "s"), (7, "lone text here", "aa", "s")]
    got = Counter((r.doc_id, r.component_id) for r in simhash.simhash_groups(documents(spark, rows, "fingerprint")).collect())
    assert got == {(5, 3): 1, (3, 3): 1, (9, 8): 1, (8, 8): 1, (7, 7): 2}
    assert simhash.simhash_groups(documents(spark, [])).count() == 0


def test_ids_of_every_letter_with_closing_signs():
    """Made-up words of each letter there is, some of which the tokenizer takes apart, against the tokenizer itself."""
    encoder = packing.WordEncoder(TOKENIZER)
    letters = [c for c in map(chr, range(0x250000 >> 4)) if c.isalpha()]
    texts = [" ".join(f"{a}{b}{sign}" for a in letters[start : start + 300]) for start, (b, sign) in
             zip(range(0, len(letters), 300), [(b, s) for b in ("", "a", "\u095c") for s in (",", "!)", "")] * len(letters), strict=False)]
    texts += ["\u091c\u095c , \u091c\u095c, \u03a3\u03a3 \u03b1\u03a3. \u0130x, a\u0301, A.B 12% \u00bd"]
    want = [e.ids for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want


def test_memory_forgets_what_is_not_used():
    memory = packing.Memory(10)
    for k in range(100):
        new = memory.missing({"often", k})
        assert new == ({"often", k} if k == 0 else {k})
        memory.update(dict.fromkeys(new, b""))
        assert len(memory) + len(memory.older) <= 16


def test_letters_are_encoded_once_in_all_their_forms(monkeypatch):
    encoder, asked = packing.WordEncoder(TOKENIZER), []
    monkeypatch.setattr(encoder, "_encode_letters", lambda words, encode=encoder._encode_letters: asked.extend(words) or encode(words))
    monkeypatch.setattr(encoder, "_encode_each", lambda words, encode=encoder._encode_each: asked.extend(words) or encode(words))
    texts = ["caf\u00e9 Caf\u00e9, CAf\u00e9. caf\u00e9!!", None, " \n"]
    got = encoder.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert asked.count("caf\u00e9") == 1 and len(asked) == len(set(asked))
    asked.clear()
    assert encoder.encode(["caf\u00e9, caf\u00e9."]) and not asked


def test_sorted_input_packs_as_well_as_mixed(spark, monkeypatch):
    monkeypatch.setattr(packing, "PACKED_AT_ONCE", 300)
    sizes = [60] * 300 + [40] * 300
    rows = [(k, " ".join(["a"] * (n - 1)), "aa", "s") for k, n in enumerate(sizes)]
    got = packing.pack_documents(documents(spark, rows).repartitionByRange(6, "doc_id"), TOKENIZER, capacity=100).collect()
    assert len({r.sequence_id for r in got}) <= 1.1 * 300


def test_packing_keeps_every_id_in_place(spark):
    from tokenizers import Tokenizer

    texts = {1: None, 2: "", 3: invented("bb", 9000), 4: "don't, WE'RE ΑΣ! 12ab <|endoftext|> x y", **{k: invented("aa", k % 90, k) for k in range(10, 200)}}
    rows = [(k, t, None, None) for k, t in texts.items()] + [(4, texts[4], None, None)]
    got = packing.pack_documents(documents(spark, rows, "piece").repartition(7), TOKENIZER, capacity=512).collect()
    want = Counter()
    for key, text, *_ in rows:
        ids = Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [1]
        want.update((key, n, at, len(ids[at : at + 512]), zlib.crc32(np.array(ids[at : at + 512], "<u4").tobytes())) for n, at in enumerate(range(0, len(ids), 512)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    filled = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 512 and len(filled) <= 1.1 * sum(filled.values()) / 512 + 1
    assert packing.pack_documents(documents(spark, []), TOKENIZER).count() == 0


def shares(sizes, weights=(1, 2, 3), most=3):
    """Targets by handing out the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in order)
        target = {s: min(target[s], most * sizes[s]) for s in order}
        free = {s for s in free if target[s] < most * sizes[s] - 1e-9}
    return target


@pytest.mark.parametrize("ranges", [7, 100_000])
def test_mix_meets_every_target(spark, ranges):
    rows = [(k, invented("aa", k % 50), None, ["a", "hot", "hot", "hot", None, "z"][k % 6]) for k in range(600)]
    rows += [(1000, "one two", None, "tiny"), (1001, None, None, "void"), (5, "five", None, "a"), (5, "five", None, "a")]
    got = mixing.mix_sources(documents(spark, rows, "taken"), keep=["doc_id", "source", "taken"], rows_per_range=ranges).collect()
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size
    want = shares(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_mixed_documents_are_whole_and_near_target(spark):
    rows = [(k, invented("bb", 1 + k % 9), None, "abc"[k % 3]) for k in range(300)] + [(900, None, "aa", "void")]
    docs = documents(spark, rows, "_size")
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns
    words, texts = Counter(), {(k, t) for k, t, *_ in rows}
    for r in got.collect():
        assert (r.doc_id, r.text) in texts
        words[r.source] += len((r.text or "").split())
    total = sum(len((t or "").split()) for _, t, *_ in rows)
    order = {"a": 1, "b": 2, "c": 3}
    assert all(abs(words[s] - total * w / 7) < 10 or abs(words[s] - total * w / 6) < 10 for s, w in order.items())


def test_personal_data_patterns_and_learned_values(spark):
    # Made-up personal data and credentials.
    text = "é mail a.b+c@x-1.example.org, @x.y a@b ip 1.2.3.4 and 300.1.1.1 card 4111 1111 1111 1111 or 4111111111111112 call +1 (555) 010-9999 now"
    spans = {k: [text[a:b] for n, a, b in personal_data.pattern_spans(text) if n == k] for k in range(4)}
    assert spans == {0: ["a.b+c@x-1.example.org"], 1: ["1.2.3.4"], 2: ["4111 1111 1111 1111"], 3: ["+1 (555) 010-9999"]}
    rows = [(k, f'set password={k:02d}f3a9c27be41d80{k:02d} then "room {k + 100}b" and covid{k}', None, None) for k in range(40)]
    rows += [(100, text, None, None), (101, None, None, None), (102, "", None, None), (103, "7" * 50_000 + "@" * 50_000, None, None), (100, text, None, None)]
    docs = documents(spark, rows, "spans")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, rows[3][1][s.start : s.end]) for s in got[3].spans] == [(4, "03f3a9c27be41d8003")]
    assert got[3].base == [] and got[101].spans == [] and len(got[100].base) == 4
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[3] == 'set password=[secret] then "room 103b" and covid3' and clean[101] is None
    assert "[email]" in clean[100] and "4111 1111" not in clean[100]
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_announced_values_in_groups_and_without_digits(spark):
    # Made-up credentials and identity numbers, beside the usual keys and harmless numbers.
    rows = [(k, f'set password="{k:02d}f3a9c27be41d80{k:02d}" then "room {k + 100}b" and covid{k}19', None, None) for k in range(200)]
    told = {"IBAN: DE89 3704 0044 0532 0130 00": "IBAN: [secret]", "SSN 123 45 6789": "SSN [secret]", "password: correcthorsebattery": "password: [secret]"}
    plain = ["The password reset takes a while", "Rows 12 14 and 2024 01 05 follow", "A secret garden"]
    rows += [(1000 + k, f"{text}.", None, None) for k, text in enumerate([*told, *plain])]
    clean = {r.doc_id: r.text for r in personal_data.redact(documents(spark, rows)).collect()}
    assert [clean[1000 + k] for k in range(6)] == [f"{text}." for text in [*told.values(), *plain]]
    assert clean[7] == 'set password="[secret]" then "room 107b" and covid719'


def test_harmless_text_after_announcing_words_stays(spark):
    # Made-up credentials, beside code, form labels and prose.
    rows = [(k, f'set password="{k:02d}f3a9c27be41d80{k:02d}" then "room {k + 100}b"', None, None) for k in range(200)]
    plain = ["token = None", "password = getpass.getpass()", "Account: savings", "secret = os.environ['SECRET']", "api_key = API_KEY_NAME", "token: string", "Password: required",
             "password=user_password", "token = self.token", "credential: ${CREDENTIAL}", "secret: <your secret>", "password: ********", "account = account_for(user)", "Passport: valid"]
    private = {"password: hunter22x7": "password: [secret]", "token = 'ghp_16C7e42F292c6912E7710c838347Ae178B4a'": "token = '[secret]'", "passphrase: correcthorsebattery": "passphrase: [secret]"}
    rows += [(1000 + k, text, None, None) for k, text in enumerate([*plain, *private])]
    clean = {r.doc_id: r.text for r in personal_data.redact(documents(spark, rows)).collect()}
    assert [clean[1000 + k] for k in range(len(plain) + len(private))] == [*plain, *private.values()]


def test_licence_files_as_they_are_published(spark):
    folder = licence_scan.Path(licence_scan.__file__).parent / "licences"
    heads = {"MIT": ["MIT License", "The MIT License (MIT)", "The MIT License"], "ISC": ["ISC License", "The ISC License"], "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
             "BSD-3-Clause": ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "The 3-Clause BSD License"]}
    owners = ["Copyright (c) 2021 Jane Doe", "Copyright Jane Doe", "Copyright 2019-2021, The Authors. All rights reserved.", "Copyright <YEAR> <COPYRIGHT HOLDER>"]
    files = [(name, f"{head}\n\n{owner}\n\n{(folder / f'{name}.txt').read_text()}") for name, titles in heads.items() for head in titles for owner in owners]
    rows = [(k, text, None, None) for k, (_, text) in enumerate(files)] + [(1000, "MIT License", None, None), (1001, "Copyright Jane Doe\n", None, None)]
    got = sorted((r.doc_id, r.licence_id) for r in licence_scan.scan_licences(documents(spark, rows)).where("line is null").collect())
    assert got == [(k, name) for k, (name, _) in enumerate(files)]


def test_licences_in_any_spelling(spark):
    mit = (licence_scan.Path(licence_scan.__file__).parent / "licences" / "MIT.txt").read_text()
    rows = [(1, "Copyright (c) 2020 Some One\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence"), None, None), (2, "Text.\n  released under the MIT licence!\nMore", None, None),
            (3, None, None, None), (4, "", None, None), (5, mit + " but changed", None, None), (6, "The MIT License was released under it.", None, None)]
    got = sorted((r.doc_id, r.licence_id, r.line) for r in licence_scan.scan_licences(documents(spark, rows, "line")).collect())
    assert got == [(1, "MIT", None), (2, "MIT", 2)]


def test_full_texts_of_long_licences(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0"]
    folder = licence_scan.Path(licence_scan.__file__).parent / "licences"
    texts = [(folder / f"{name}.txt").read_text() for name in names]
    rows = [(k, text.replace("\n", "\r\n"), None, None) for k, text in enumerate(texts)]
    rows.append((len(names), texts[0].split("APPENDIX")[0], None, None))
    got = {(r.doc_id, r.licence_id) for r in licence_scan.scan_licences(documents(spark, rows)).where("line is null").collect()}
    assert got == set(enumerate([*names, "Apache-2.0"]))
