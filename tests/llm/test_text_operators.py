"""Tokenisers, fingerprints and classifiers against the libraries themselves, brute force and laws."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from dealsmith.llm import bytebpe, fuzzy_hash, language, packing, passages, pieces, simhash, token_counts, toxicity
from dealsmith.llm.common import tokenizer_file

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [
    None, "", " ", "\n", "a", "  two  spaces ", "tabs\tand\nlines\r\n", "a▁b", "<s>not a mark</s>", "\x00\x01",
    "stop<|endoftext|> go", "<|endoftext|>", "日本語のテキスト 😀 ǅ", "it's we'll 1234 %%% ...", "x" * 5000, " " * 3000 + "end",
    "word " * 3000, "été À la ſ İ",
]


def rows_of(spark, texts, **more):
    """Documents made up for the test, with a repeated row, a null id and clashing extra columns."""
    rows = [(i, t, "en", "host", len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, "no id at all", None, None, None), rows[-1]]
    extra = {"ids": 1, "value": "x", "component": 2, "shard": "s", "group": 3, "key": None, "score": 0.5} | more
    return spark.createDataFrame(rows, DOCUMENTS).select("*", *(F.lit(v).alias(k) for k, v in extra.items()))


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = rows_of(spark, ODD_TEXTS)
    got = sorted((r.doc_id or -1, r.ids, r.decoded) for r in pieces.encode_documents(rows, path).collect())
    texts = [(r.doc_id or -1, r.text or "") for r in rows.collect()]
    assert got == sorted((i, library.encode(t), library.decode(library.encode(t))) for i, t in texts)


def test_a_full_piece_table_starts_anew():
    table = pieces.PieceTable(tokenizer_file("piece_bpe_32k.model"), size=5)
    for text in ["one two three four", "five six seven", "one two  three "]:
        assert table.encode(text).tolist() == table.model.encode(text)


def test_byte_bpe_equals_the_library_whole_and_in_parts():
    tokenizer = bytebpe.byte_bpe(tokenizer_file("byte_bpe_50k.json"))
    for text in ODD_TEXTS[1:]:
        ids = tokenizer.library.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(text) == ids
        assert [i for p in bytebpe.safe_parts(text, 7) for i in tokenizer.encode(p)] == ids


def test_token_counts(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = rows_of(spark, ODD_TEXTS)
    library = bytebpe.byte_bpe(path).library
    got = token_counts.count_tokens(rows, path, limit=3)
    expected = []
    for row in rows.collect():
        n = len(library.encode(row.text or "", add_special_tokens=False).ids)
        expected.append((row.doc_id or -1, len((row.text or "").encode()), n, n > 3))
    assert sorted((r[0] or -1, *r[1:]) for r in got.collect()) == sorted(expected)
    assert token_counts.count_tokens(rows.limit(0), path).count() == 0


def near_groups(values: list[int], radius: int) -> dict[int, int]:
    """Brute force: the smallest member of each number's group."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in product(values, values):
            if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


@pytest.mark.parametrize("radius,tree_size", [(2, 4096), (2, 3), (1, 4096), (1, 3)])
def test_near_links_give_the_groups_of_brute_force(spark, radius, tree_size):
    """With a tree size of 3 most shards take the linear route."""
    random.seed(radius)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = random.getrandbits(64)
        for _ in range(8):
            values.add(value)
            value ^= 1 << random.randrange(64) | random.choice([0, 1 << random.randrange(64)])
    signed = {v: v - (v >> 63 << 64) for v in values}
    table = spark.createDataFrame([(s,) for s in signed.values()], "value bigint")
    links = simhash.near_links(table, radius, tree_size)
    from dealsmith.llm.components import connected_components

    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = near_groups(list(values), radius)
    same = lambda groups: {frozenset(v for v in groups if groups[v] == g) for g in set(groups.values())}
    assert same({s: found.get(s, s) for s in signed.values()}) == same({signed[v]: g for v, g in expected.items()})


def test_components_of_chains_and_empty_graphs(spark):
    from dealsmith.llm.components import connected_components

    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 90, 90: 90, 95: 90}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_simhash_documents(spark):
    rows = rows_of(spark, [None, "", "Ä One two", "Ä oNE two", "one two three four five", "other words entirely here"])
    found = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}
    assert found[0].fingerprint == found[1].fingerprint == "0" * 16 and found[1].component_id == 0
    assert found[3].component_id == 2
    assert found[2].fingerprint == f"{xxhash.xxh64_intdigest('Ä one two'.encode(), 42):016x}"
    kept = simhash.one_of_each(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 2, 4, 5]
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_fuzzy_hash_keeps_likeness(spark):
    random.seed(3)
    word = lambda: "".join(random.choices("abcdefghij", k=5))
    text, other = (" ".join(word() for _ in range(800)) for _ in range(2))
    pairs = [(text, text), (text, text[:2000] + "XY" + text[2000:]), (text, text[:2400] + other[:2400]), (text, other), ("", ""), (None, ""), ("", text)]
    table = spark.createDataFrame(pairs, "a string, b string")
    table = fuzzy_hash.fingerprint_documents(fuzzy_hash.fingerprint_documents(table, "a", "a"), "b", "b")
    same, edited, half, apart, *empty, one_empty = (r[0] for r in table.select(fuzzy_hash.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and edited > 0.9 and 0.3 < half < 0.8 and apart == 0 and empty == [1, 1] and one_empty == 0


def test_short_texts_with_a_common_half_are_alike(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    pairs = [(start + text(20), start + text(20)) for start in (text(20) for _ in range(100))]
    rows = spark.createDataFrame([tuple(map(fuzzy_hash.fuzzy_hash, map(str.encode, p))) for p in pairs], "a string, b string")
    assert rows.where(fuzzy_hash.likeness(F.col("a"), F.col("b")) > 0).count() > 70


def test_fuzzy_hash_does_not_depend_on_sections(monkeypatch):
    data = random.Random(1).randbytes(5000) + b"ab" * 4000 + b"a" * 9000
    whole = fuzzy_hash.fuzzy_hash(data)
    monkeypatch.setattr(fuzzy_hash, "SECTION", 777)
    assert fuzzy_hash.fuzzy_hash(data) == whole
    assert len(whole) < 500


def test_segments_equal_brute_force():
    """Maximal segments by definition: the best one, then the same on both sides of it."""

    def slow(scores, shift=0):
        spans = [(sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        best = max(spans, key=lambda s: (s[0], s[1] - s[2]), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        _, i, j = best
        return slow(scores[:i], shift) + [(i + shift, j + shift)] + slow(scores[j:], shift + j)

    rng = np.random.default_rng(5)
    for _ in range(200):
        # Distinct powers rule out ties.
        scores = rng.normal(size=rng.integers(0, 14))
        assert [(a, b) for a, b, _ in toxicity.segments(scores)] == slow(scores.tolist())


def test_toxicity_finds_passages_in_held_out_texts(spark):
    random.seed(8)
    plain = ["".join(random.choices("abcdefghijkl", k=4)) for _ in range(300)]

    def text(bad):
        words = random.choices(plain, k=80)
        words[40:40] = random.sample(["vilewords", "vilenames", "vilecalls", "grunk"], 3) if bad else []
        return " ".join(words)

    rows = [(i, text(i % 5 == 0)) for i in range(600)]
    documents = spark.createDataFrame(rows + [(None, None), (700, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    model = toxicity.train(documents, labels)
    scored = toxicity.with_toxicity(documents, model).collect()
    assert all(0 <= r.toxicity.score <= 1 for r in scored)
    fresh = [r for r in scored if r.doc_id and 400 <= r.doc_id < 600]
    assert sum((r.toxicity.score >= 0.5) == (r.doc_id % 5 == 0) for r in fresh) >= 0.97 * len(fresh)
    found = [r.text[p.start : p.end] for r in fresh for p in r.toxicity.passages]
    assert found and all("vile" in p or "grunk" in p for p in found)
    nothing = toxicity.train(documents, labels.limit(0))
    assert {r.toxicity.score for r in toxicity.with_toxicity(documents, nothing).collect()} == {0.0}


def test_languages_from_all_evidence(spark):
    words = {"en": "the of and with that have this from they would", "de": "der die und mit nicht auch eine werden zwischen noch"}
    random.seed(2)
    rows = []
    for i in range(400):
        lang = "en" if i % 2 else "de"
        host = f"https://www.site{i % 4}.example.{'uk' if i % 2 else 'at'}/page"
        # One declaration in ten is wrong.
        said = lang if i % 10 else "en"
        rows.append((i, " ".join(random.choices(words[lang].split(), k=12)), said, host, 0))
    rows += [(900, "12345 ###", "de", rows[0][3], 0), (901, "", None, rows[1][3], 0), (902, "qzxj vkqx zzqj xkvq jqxz " * 20, "en", None, 0)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    model = language.train(documents.where("doc_id < 900"))
    found = {r.doc_id: r.identified for r in language.with_language(documents, model).collect()}
    assert all(found[i].language == ("en" if i % 2 else "de") for i in range(400))
    assert found[900].language == "de" and found[901].language == "en" and found[902].language == "und"
    empty = language.with_language(documents.limit(0), model)
    assert empty.count() == 0


def test_regional_tags_are_one_language(spark, monkeypatch):
    chance = random.Random(4)
    words = {"en": "the of and with house night over water".split(), "de": "der die und mit haus nacht über wasser".split()}
    draw = lambda lang: " ".join(chance.choice(words[lang]) for _ in range(40))
    # Documents made up for the test, half of them with regional tags and a few with senseless ones.
    plain = [(i, draw("en" if i % 2 else "de"), "en" if i % 2 else "de", "site.org") for i in range(400)]
    regional = [(i, t, (f"{lang}-US", f"{lang}_gb", f" {lang.upper()}", lang)[i // 2 % 4] if i > 20 else f"q{i}", s) for i, t, lang, s in plain]
    monkeypatch.setattr(language, "MOST_LANGUAGES", 5)
    for rows in (plain, regional):
        table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
        model = language.train(table)
        assert {"de", "en", "und"} <= set(model.languages) and len(model.languages) <= 6
        known = language.with_language(table, model)
        assert known.where(language.accepted(F.col("identified"))).count() == len(rows)
        assert all(r.identified.language == ("en" if r.doc_id % 2 else "de") for r in known.where("doc_id > 20").collect())


def test_a_rare_language_is_known(spark):
    # Made-up words in two alphabets; one document in 2,000 is in the second.
    rng = random.Random(5)
    text = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    documents = [(text("abcdeinorst", 60), "en") for _ in range(3998)] + [(text("αβγδειν", 20), "EL") for _ in range(2)]
    model = language.train(spark.createDataFrame([*documents, ("no language", " ")], "text string, lang string"))
    assert model.languages == ["el", "en", "und"]
    scores = model.likelihoods(documents[-1][0])
    assert scores.index(max(scores)) == 0


def test_hilbert_keys_step_to_neighbours():
    levels = 3
    cells = np.array(list(product(range(1 << levels), repeat=3)))
    keys = packing.hilbert_key(cells, levels)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_covers_every_id_once(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = rows_of(spark, ODD_TEXTS)
    pieces_ = packing.pack_documents(rows, path, length=64).collect()
    total = sum(len(bytebpe.byte_bpe(path).encode(r.text or "")) + 1 for r in rows.collect())
    assert sum(p.length for p in pieces_) == total
    sequences = {}
    for p in sorted(pieces_, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64 and sum(n < 64 for n in sequences.values()) == 1
    assert packing.pack_documents(rows.limit(0), path).count() == 0


def test_compact_windows_equal_brute_force():
    rng = np.random.default_rng(4)
    for n, width in product((0, 3, 30, 80), (1, 4, 9)):
        hashes = rng.integers(0, 1 << 63, n).astype(np.uint64)
        expected = []
        for c in range(n):
            start = max((i + 1 for i in range(c) if hashes[i] < hashes[c]), default=0)
            end = min((i for i in range(c, n) if hashes[i] < hashes[c]), default=n)
            if end - start >= width:
                expected.append((c, start, end))
        assert list(zip(*(x.tolist() for x in passages.compact_windows(hashes, width)))) == expected


@pytest.mark.parametrize("section", [1 << 20, 64])
def test_a_common_run_has_one_signature_whatever_surrounds_it(section, monkeypatch):
    monkeypatch.setattr(passages, "SECTION", section)
    rng, run, words = random.Random(9), 21, passages.WordHashes()
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    for vocabulary in (10**9, 4):
        common = [f"c{rng.randrange(vocabulary)}" for _ in range(run + passages.SHINGLE - 1)]
        seen = []
        for before, after in ((0, 0), (7, 90), (64, 3), (200, 200)):
            found = passages.document_windows(" ".join(fresh(before) + common + fresh(after)), words, run)
            inside = [(s, at - before) for s, at, start, end in zip(*(x.tolist() for x in found)) if start <= before and end >= before + run]
            assert inside
            seen.append(set(inside))
        assert set.intersection(*seen)
    assert [len(x) for x in passages.document_windows("too short", words, run)] == [0] * 4


def test_short_texts_are_searched_together_with_the_windows_and_passages_of_each(monkeypatch):
    rng, run, width, calls = random.Random(12), 21, 46, []
    count = lambda name, real: monkeypatch.setattr(passages, name, lambda *a: calls.append(name) or real(*a))
    passage = [f"same{i}" for i in range(60)]
    texts = ["", " ", "one two", "a b c d e", "x " * 90, *(" ".join(rng.choice("abcd") for _ in range(rng.randrange(150))) for _ in range(200))]
    texts += [" ".join([f"w{rng.randrange(10**9)}" for _ in range(rng.randrange(40))] + passage[rng.randrange(9) :]) for _ in range(200)]
    expected = [(i, *row) for i, t in enumerate(texts) for row in zip(*(x.tolist() for x in passages.document_windows(t, passages.WordHashes(), run)))]
    hashes = [passages.opening_hashes(t, passages.WordHashes()).astype("<u4") for t in texts]
    pairs = [(i, rng.randrange(len(texts))) for i in range(len(texts))] + [(i, i - 1) for i in range(206, len(texts))]
    alike = [(i, s, e + passages.SHINGLE - 1, j, x) for i, j in pairs for s, e, x in passages.common_stretches(hashes[i], hashes[j], width, 0.8)]

    count("joint_windows", passages.joint_windows)
    count("places", passages.places)
    batch = pa.RecordBatch.from_pydict({"doc": range(len(texts)), "text": texts})
    found = [tuple(r.values()) for b in passages.windows(iter([batch]), run) for r in b.select(["doc", "signature", "at", "start", "end"]).to_pylist()]
    assert found == expected and len(alike) > 200
    sides = {"hashes": [hashes[i].tobytes() for i, _ in pairs], "other_hashes": [hashes[j].tobytes() for _, j in pairs]}
    batch = pa.RecordBatch.from_pydict({"doc": [i for i, _ in pairs], "other_doc": [j for _, j in pairs], "low": [0] * len(pairs), **sides})
    found = [tuple(r.values())[:5] for b in passages.verify(iter([batch]), width, 0.8) for r in b.to_pylist()]
    assert found == alike
    assert len(calls) < 10


@pytest.mark.parametrize("length", [50, 55, 60, 70, 74, 120])
def test_a_changed_word_hides_no_passage_wherever_it_is(length):
    words, width = passages.WordHashes(), 50 - passages.SHINGLE + 1
    fresh = lambda name, n: [f"{name}{i}" for i in range(n)]
    passage = fresh("same", length)
    other = passages.opening_hashes(" ".join(fresh("before", 30) + passage + fresh("after", 30)), words).astype("<u4")
    for at in range(5, length - 5):
        text = fresh("left", 20) + passage[:at] + ["changed"] + passage[at + 1 :] + fresh("right", 20)
        mine = passages.opening_hashes(" ".join(text), words).astype("<u4")
        found = [(s, e + passages.SHINGLE - 1) for s, e, _ in passages.common_stretches(mine, other, width, 0.8)]
        assert found == [(20, 20 + length)], at


def test_every_short_passage_with_a_changed_word_is_found(spark):
    fresh = lambda name, n: [f"{name}x{i}" for i in range(n)]
    texts = []
    for i in range(400):
        passage, at = fresh(f"same{i}", 50), 5 + i % 40
        changed = [*passage[:at], "changed", *passage[at + 1 :]]
        texts += [fresh(f"a{i}", 20) + passage + fresh(f"b{i}", 20), fresh(f"c{i}", 20) + changed + fresh(f"d{i}", 20)]
    found = passages.document_passages(rows_of(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.other_doc_id, r.start_word, r.end_word) for r in found} == {(2 * i + 1, 2 * i, 20, 70) for i in range(400)}


def test_an_earlier_part_of_a_passage_does_not_hide_later_copies(spark):
    fresh = lambda name, n: [f"{name}x{i}" for i in range(n)]
    texts = []
    for i in range(20):
        passage = fresh(f"same{i}", 60)
        texts += [passage[:45] + fresh(f"a{i}", 40), fresh(f"b{i}", 20) + passage, fresh(f"c{i}", 30) + passage]
    found = passages.document_passages(rows_of(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.other_doc_id, r.start_word, r.end_word) for r in found} == {(3 * i + 2, 3 * i + 1, 30, 90) for i in range(20)}


def test_passages_that_overlap_are_found_in_both_documents(spark):
    fresh = lambda name, n: [f"{name}x{i}" for i in range(n)]
    texts = []
    for i in range(20):
        passage = fresh(f"same{i}", 66)
        texts += [passage[:60] + fresh(f"a{i}", 40), fresh(f"b{i}", 20) + passage[14:] + fresh(f"c{i}", 9), fresh(f"d{i}", 30) + passage + fresh(f"e{i}", 30)]
    rows = rows_of(spark, [" ".join(t) for t in texts])
    found = {(r.doc_id, r.other_doc_id, r.start_word, r.end_word) for r in passages.document_passages(rows).collect()}
    assert found == {x for i in range(20) for x in ((3 * i + 2, 3 * i, 30, 90), (3 * i + 2, 3 * i + 1, 44, 96))}


def test_passages_are_found_where_two_earlier_documents_have_parts(spark):
    fresh = lambda name, n: [f"{name}x{i}" for i in range(n)]
    texts = []
    for i in range(20):
        passage = fresh(f"same{i}", 60)
        parts = [passage[:40] + fresh(f"a{i}", 40), fresh(f"b{i}", 40) + passage[10:50], fresh(f"c{i}", 40) + passage[20:]]
        texts += [*parts, fresh(f"d{i}", 20) + passage, fresh(f"e{i}", 30) + passage]
    found = passages.document_passages(rows_of(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.other_doc_id, r.start_word, r.end_word) for r in found} == {(5 * i + 4, 5 * i + 3, 30, 90) for i in range(20)}


def test_no_number_of_earlier_parts_hides_a_passage(spark):
    fresh = lambda name, n: [f"{name}x{i}" for i in range(n)]
    texts, expected = [], set()
    for i in range(12):
        passage = fresh(f"same{i}", 60)
        # Every 49 words of the passage stand in some earlier document, but no 50 do.
        texts += [fresh(f"a{i}x{k}", 30) + passage[k : k + 49] + fresh(f"b{i}x{k}", 30) for k in random.Random(i).sample(range(12), 12)]
        expected.add((len(texts) + 1, len(texts), 30, 90))
        texts += [fresh(f"d{i}", 20) + passage + fresh(f"f{i}", 20), fresh(f"e{i}", 30) + passage + fresh(f"g{i}", 20)]
    found = passages.document_passages(rows_of(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.other_doc_id, r.start_word, r.end_word) for r in found} == expected


def test_a_phrase_in_all_documents_hides_no_passage_and_ties_no_pairs(spark):
    fresh = lambda name, n: [f"{name}x{i}" for i in range(n)]
    phrase, texts = fresh("phrase", 30), []
    for i in range(150):
        before, after = fresh(f"b{i}", 15), fresh(f"c{i}", 15)
        texts += [fresh(f"{side}{i}", 40) + before + phrase + after + fresh(f"{side}end{i}", 40) for side in "xy"]
    found = passages.document_passages(rows_of(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.other_doc_id, r.start_word, r.end_word) for r in found} == {(2 * i + 1, 2 * i, 40, 100) for i in range(150)}
    # A passage that all documents share is found once or a few times in each, not once for every pair.
    texts = [" ".join(fresh(f"x{i}", 30) + phrase + fresh("more", 40) + fresh(f"y{i}", 30)) for i in range(150)]
    found = passages.document_passages(rows_of(spark, texts)).collect()
    assert {r.doc_id for r in found} == set(range(1, 150)) and len(found) < 10 * 150
    assert {(r.start_word, r.end_word) for r in found} == {(30, 100)}


def test_repeated_passages_are_cut_from_later_documents(spark):
    random.seed(6)
    fresh = lambda n: [f"w{random.randrange(10**9)}" for _ in range(n)]
    passage, short = fresh(60), fresh(30)
    changed = [*passage[:30], "changed", *passage[31:]]
    texts = [fresh(80) + passage + fresh(20), passage + fresh(90), fresh(40) + changed, short + fresh(50), fresh(50) + short, fresh(100)]
    rows = rows_of(spark, [" ".join(t) for t in texts] + [None, ""])
    found = {r.doc_id: (r.start_word, r.end_word, r.other_doc_id) for r in passages.document_passages(rows).collect()}
    assert set(found) == {1, 2} and found[1] == (0, 60, 0)
    cut = {r.doc_id: r for r in passages.without_repeats(rows).collect()}
    assert passages.without_repeats(rows).count() == rows.count()
    assert cut[1].text.split() == texts[1][60:] and cut[1].n_chars == len(cut[1].text)
    assert cut[2].text.split()[:40] == texts[2][:40] and len(cut[2].text.split()) < 50
    assert all(cut[i].text.split() == texts[i] for i in (0, 3, 4, 5)) and cut[6].text is None
    assert passages.document_passages(rows.limit(0)).count() == 0
