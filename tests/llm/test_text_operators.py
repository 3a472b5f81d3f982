"""Text operators against plain versions of themselves on small made-up rows."""

import os
import random
import re
import textwrap
import zlib
from array import array
from collections import Counter, defaultdict

import pytest

from tallyhall.llm import language_id, licenses, mixing, packing, simhash, substring_dedup, tokens
from tallyhall.llm.queries import byte_bpe

WORDS = ["able", "barn", "cold", "dusk", "ember", "fjord", "glow", "héron", "ice", "jade", "kelp", "lime"]


def sentence(seed, words=12):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(words)).capitalize() + ". "


def frame(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


ODD_TEXTS = [None, "", " ", "\n\t", "a", "Ünïcode  spaces\x0b\x85x", "<|endoftext|> inside", "a   b \n c  ", "long " * 3000]


def library_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(byte_bpe()).encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_librarys_ids():
    draw = random.Random(3)
    parts = list("ab ,.'s\n\t  \r\x1c\x85 é²½_—　日​1 ") + ["<|endoftext|>", " the", " I'll"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    found = tokens.id_encoder(byte_bpe()).encode(texts)
    assert all(array("I", library_ids(t)).tobytes() == f for t, f in list(zip(texts, found))[:200])
    assert tokens.count_encoder(byte_bpe()).encode(texts) == [len(f) // 4 for f in found]


def test_new_pieces_are_encoded_together(monkeypatch):
    encoder = tokens.PieceEncoder(byte_bpe(), list, lambda found: sum(found, []))
    library, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "tokenizer", Counting())
    text = " ".join(f"w{i}.\nx" for i in range(500)) + " two  spaces – and \ufdd0 <|endoftext|> Ġ Ġa"
    assert encoder.encode([text]) == [library_ids(text)]
    assert len(given) < 10


def test_stretches_join_to_the_text():
    text = "one two  three\n four" * 50
    parts = list(tokens.stretches(text, 20))
    assert "".join(parts) == text and len(parts) > 10


def test_token_counts_of_odd_texts(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(0, None), (None, "a b")]
    found = {(r["doc_id"], r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in tokens.token_counts(frame(spark, rows), byte_bpe()).collect()}
    want = {(i, len((t or "").encode()), n, n > 512) for i, t in rows for n in [len(library_ids(t))]}
    assert found == want


def test_packing_holds_every_token_once(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS + [sentence(i, i) for i in range(60)])]
    sequences = packing.pack_documents(frame(spark, rows).coalesce(1), byte_bpe(), capacity=64).collect()
    pieces = defaultdict(dict)
    for sequence in sequences:
        ids, at = array("I", bytes(sequence["ids"])), 0
        assert 0 < len(ids) <= 64
        for p in sequence["pieces"]:
            assert p["offset"] == at
            at += p["length"]
            pieces[p["doc_id"]][p["start"]] = list(ids[p["offset"] : at])
        assert at == len(ids)
    for doc, text in rows:
        parts = sorted(pieces[doc].items())
        assert [i for _, part in parts for i in part] == library_ids(text) + [0]
        assert [start for start, _ in parts] == [sum(len(p) for _, p in parts[:k]) for k in range(len(parts))]
    assert sum(len(s["ids"]) // 4 for s in sequences) / len(sequences) > 0.97 * 64


def test_best_fit_takes_the_tightest_window():
    lengths = [random.Random(5).randint(1, 99) for _ in range(400)]
    windows = []
    for length in sorted(lengths, reverse=True):
        fitting = [w for w in windows if sum(w) + length <= 100]
        max(fitting, key=sum).append(length) if fitting else windows.append([length])
    found = packing.best_fit(lengths, 100)
    assert sorted(sum(lengths[i] for i in w) for w in found) == sorted(map(sum, windows))
    assert packing.best_fit([], 100) == []


def plain_fingerprint(text):
    from xxhash import xxh64_intdigest

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [*ODD_TEXTS, "Ab CD\x1cé", "One two THREE four one two three"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("crowded", [1, 32])
def test_near_links_join_what_all_pairs_join(spark, crowded):
    draw = random.Random(9)
    nodes = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(12):
        at = draw.getrandbits(64) - (1 << 63)
        for _ in range(12):
            nodes.add(at)
            at ^= sum({1 << b if b < 63 else -(1 << 63) for b in draw.sample(range(64), draw.choice([1, 2, 3]))})
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2
    links = [tuple(r) for r in simhash.near_links(spark.createDataFrame([(n,) for n in nodes], "fp long"), crowded=crowded).collect()]
    assert all(near(a, b) for a, b in links) or crowded == 1
    both = set(links) | {(b, a) for a, b in links}
    assert components(nodes, lambda a, b: (a, b) in both) == components(nodes, near)


def test_near_duplicate_groups_of_odd_rows(spark):
    page = "".join(sentence(i) for i in range(30))
    rows = [(7, page), (3, page), (5, page + " more"), (9, None), (8, ""), (4, "other words here entirely"), (4, "other words here entirely"), (None, page)]
    found = simhash.near_duplicate_groups(frame(spark, rows)).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter(
        [(7, 3), (3, 3), (5, 3), (9, 8), (8, 8), (4, 4), (4, 4), (None, 3)]
    )
    assert simhash.near_duplicate_groups(frame(spark, [])).collect() == []


def test_repeated_passages_are_cut_and_the_rest_kept(spark):
    passage = "".join(sentence(f"p{i}", 9) for i in range(7))
    long_line = " ".join(sentence(f"l{i}", 9).strip(". ").lower() for i in range(8))
    own = {i: sentence(f"a{i}", 20) + sentence(f"b{i}", 5) for i in range(6)}
    rows = [
        (1, own[1] + passage + own[0]),
        (2, own[2] + "\n" + passage),
        (3, own[3]),
        (4, "Start " + long_line + " end."),
        (5, own[5] + " and " + long_line + " again."),
        (6, None),
        (7, ""),
        (None, own[3]),
    ]
    docs = frame(spark, [(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    found = {r["doc_id"]: (r["text"], r["removed_sentences"]) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert {i: found[i] for i in (1, 3, 4, 6, 7, None)} == {i: (t, 0) for i, t in rows if i not in (2, 5)}
    assert found[2][0].strip() == own[2].strip()
    assert found[5][0].startswith(own[5]) and len(found[5][0]) < len(rows[4][1]) - 0.6 * len(long_line)


def test_repeated_passages_equal_comparing_all_spans(spark):
    draw = random.Random(8)
    pool = [sentence(i, 1 + i % 4) for i in range(12)]
    docs = [(i, "".join(draw.choices(pool, k=draw.randrange(0, 9)))) for i in range(150)] + [(900, " " * 10**6 + pool[0] + "." * 10**6)]
    spans = {}
    for doc, text in docs:
        parts = [" ".join(p.lower().split()) for p in substring_dedup.sentences(text)]
        for place in range(max(len(parts) - 2, min(len(parts), 1))):
            spans.setdefault(tuple(parts[place : place + 3]), []).append((doc, place))
    gone = {(doc, place + k) for span, places in spans.items() for doc, place in places[1:] for k in range(len(span))}
    want = {doc: "".join(p for i, p in enumerate(substring_dedup.sentences(text)) if (doc, i) not in gone) for doc, text in docs}
    found = substring_dedup.remove_repeated_passages(frame(spark, docs), least_bytes=0).collect()
    assert {r["doc_id"]: r["text"] for r in found} == want and any(not t for t in want.values())


def test_repeated_passages_without_spaces_or_with_lost_edges_are_cut(spark):
    # Made-up texts for this test.
    chinese = "".join(f"{a}天我们去{b}边看{a}亮的花。" for a, b in ["今河", "明海", "后山", "昨湖", "前江"])
    inner = "".join(sentence(f"e{i}", 8) for i in range(3))
    edges = f"{' '.join(['start'] * 11)}. {inner}{' '.join(['finish'] * 11)}"
    docs = frame(spark, [(1, chinese), (2, "别的话。" + chinese), (3, f"One {edges} here."), (4, f"Two other {edges} there.")])
    found = {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert found[1] == chinese and found[2] == "别的话。"
    assert inner in found[3] and inner not in found[4]


@pytest.mark.parametrize("text", [t for t in ODD_TEXTS if t is not None] + [sentence(1, 40), "a. b! c?\n\nd。e"])
def test_sentences_join_to_the_text(text):
    assert "".join(substring_dedup.sentences(text)) == text


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        for s in above or free:
            target[s] = 3 * sizes[s] if above else share[s]
            left -= target[s]
        free -= above or free
    return target


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "a", "a", "b", "ç", None, "tiny"] if i % 40 else ["tiny"]), "w " * draw.randint(0, 40)) for i in range(1500)]
    rows = [r for r in rows if r[1] != "tiny" or r[0] % 40 == 0] + [(9999, "empty", None)]
    docs = frame(spark, rows, "doc_id long, source string, text string")
    placed = mixing.placed_documents(docs, words_per_shard=2000).collect()
    size = {i: (t or "").count("w") for i, _, t in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in placed:
        source, words = r["doc"]["source"], size[r["doc"]["doc_id"]]
        sizes[source] += words
        taken[source] += words * len(r["shards"])
        target[source] = r["target"]
        assert len(r["shards"]) <= 3
    assert len(placed) == len(rows)
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 45 for s in target)
    shards = Counter(s for r in placed for s in r["shards"])
    assert len(shards) == 16 and max(shards.values()) < 2 * min(shards.values())
    again = mixing.placed_documents(docs.repartition(3), words_per_shard=2000).collect()
    assert {r["doc"]["doc_id"]: r["shards"] for r in again} == {r["doc"]["doc_id"]: r["shards"] for r in placed}
    mixed = mixing.mixed_documents(docs, words_per_shard=2000)
    assert mixed.columns == docs.columns and mixed.count() == sum(shards.values())
    many = mixing.placed_documents(docs, words_per_shard=20).collect()  # so many shards that the splitting is spread over tasks
    assert {r["doc"]["doc_id"]: len(r["shards"]) for r in many} == {r["doc"]["doc_id"]: len(r["shards"]) for r in placed}
    assert len({s for r in many for s in r["shards"]}) > 500


def test_mix_takes_a_document_that_comes_nearer_to_the_target(spark):
    docs = frame(spark, [(1, "a", "w " * 30), (2, "b", "w " * 10), (3, "b", "w " * 11)], "doc_id long, source string, text string")
    taken = {r["doc"]["doc_id"]: len(r["shards"]) for r in mixing.placed_documents(docs).collect()}
    assert taken == {1: 1, 2: 2, 3: 1} or taken == {1: 1, 2: 1, 3: 2}  # targets: 17 and 34 words
    assert [mixing.block_number(n) for n in (0, 1 << 26, 1 << 34)] == [1024, 2048, 1 << 19]


def test_languages_are_told_apart(spark):
    def text(lang, seed, words=30):
        draw = random.Random(f"{lang}{seed}")
        parts = {"xx": ["lo", "mi", "ran", "de"], "yy": ["köt", "pu", "sza", "ger"], "zz": ["一", "二", "三", "四"]}[lang]
        return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 3))) for _ in range(words))

    docs = frame(spark, [(text(lang, i), lang) for lang in ("xx", "yy", "zz") for i in range(60)] + [(None, "xx"), ("?", None)], "text string, lang string")
    model = language_id.learn_languages(docs)
    assert model.languages == ["xx", "yy", "zz"]
    asked = [(text(lang, i), lang) for lang in model.languages for i in range(100, 140)] + [(t, "und") for t in (None, "", "12 !", "\n")]
    found = frame(spark, asked, "text string, lang string")
    rows = found.select("lang", language_id.predicted_language(found, model).alias("found")).collect()
    assert all(r["found"]["lang"] == r["lang"] and 0 <= r["found"]["score"] <= 1 for r in rows)
    nothing = language_id.learn_languages(frame(spark, [], "text string, lang string"))
    assert nothing.predict("abc") == ("und", 0.0)


def plain_notices(text):
    parts = re.split(r"(?<=[.!?:;])\s+|\s*\n\s*", text or "")
    alike = []
    for at in range(len(parts)):
        for end in range(at + 1, len(parts) + 1):
            own = set(licenses.template_bigrams(" ".join(parts[at:end])))
            likeness = lambda grams: 2 * len(own & set(grams)) / (len(own) + len(grams))
            best = max(likeness(licenses.template_bigrams(t)) for _, t in licenses.TEMPLATES)
            if best >= 0.8:
                alike.append((-best, end - at, at))
            if re.search(r"[.!?]$", parts[end - 1]):
                break
    found = {}
    for unlike, length, at in sorted(alike):
        if all(at + length <= a or a + n <= at for a, (n, _) in found.items()):
            found[at] = (length, round(-unlike, 6))
    return sorted((at, likeness) for at, (_, likeness) in found.items())


def test_license_notices_equal_comparing_all_templates(spark):
    draw = random.Random(4)
    texts = list(ODD_TEXTS)
    for _, notice in licenses.TEMPLATES * 4:
        words = notice.split()
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = draw.choice(["the", "license", "changed", ""])
        texts.append(f"Some words first. {' '.join(words).upper() if draw.random() < 0.2 else ' '.join(words)}\nThen others")
    found = defaultdict(list)
    for r in licenses.license_notices(frame(spark, list(enumerate(texts)))).collect():
        found[r["doc_id"]].append((r["sentence"], round(r["similarity"], 6)))
    assert {i: sorted(found[i]) for i in range(len(texts))} == {i: plain_notices(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("mark", ["", "# ", " * "])
def test_license_notices_are_found_when_wrapped(spark, mark):
    wrapped = lambda text: "\n".join(mark + line for line in textwrap.wrap(text, 78))
    texts = [f"{mark}Some title\n{wrapped(text)}\n{mark}Then others" for _, text in licenses.TEMPLATES]
    texts.append("One\nReleased under the MIT License\nTwo\nLicensed under CC BY 4.0\nThree")
    found = defaultdict(list)
    for r in licenses.license_notices(frame(spark, list(enumerate(texts)))).collect():
        found[r["doc_id"]].append(r["license"])
    assert [sorted(found[i]) for i in range(len(texts))] == [[name] for name, _ in licenses.TEMPLATES] + [["CC-BY-4.0", "MIT"]]


def test_licenses_with_similar_notices_are_told_apart(spark):
    free = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    texts = {
        free.format(";", "General Public License", ";", "2"): "GPL-2.0",
        free.format(":", "General Public License", ",", "2"): "GPL-2.0",
        free.format(":", "General Public License", ",", "3"): "GPL-3.0",
        free.format(";", "Lesser General Public License", ";", "2.1"): "LGPL-2.1",
        free.format(":", "Lesser General Public License", ",", "3"): "LGPL-3.0",
        free.format(":", "Affero General Public License", ",", "3"): "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0",
    }
    rows = licenses.license_notices(frame(spark, list(enumerate(texts)))).collect()
    assert sorted((r["doc_id"], r["license"]) for r in rows) == list(enumerate(texts.values()))
