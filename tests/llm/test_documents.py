"""Operators on documents, checked against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabmeter.llm import line_dedup, lm_scoring, packing, pieces, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint int, component_id string, toxicity int, pieces int, lines_removed int, host int"
EXTRA = (7, "x", 7, 7, 7, 7)  # columns whose names the operators use themselves


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), *EXTRA) for i, t, s in rows], DOCS)


def words(rng, n):
    return " ".join(rng.choice(["ka", "lo", "mi", "ne", "pu"]) + rng.choice("abcdefgh") + rng.choice("rstvwz") for _ in range(n))


def odd_rows():
    """Made-up texts: copies, near copies, empty, null and long ones, and a row without an id."""
    rng = random.Random(3)
    base = words(rng, 300)
    near = [(100 + i, base.replace(base.split()[i * 7], "other", 1), "b") for i in range(12)]
    return [
        (5, base, "a"), (4, base, "a"), (4, base, "a"), (9, None, None), (8, "", "a"), (7, " \n\t", "b"), (None, "one two", "a"), (None, None, "a"),
        (3, "One TWO", "a"), (2, "É é", "a"), (1, words(rng, 20_000), "a"), *near, *((200 + i, words(rng, rng.randrange(1, 400)), "c") for i in range(60)),
    ]


def plain_fingerprint(text):
    """SimHash straight from its definition, one bit at a time."""
    tokens = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    ids = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and ids[i] != ids[j]:
                old, new = max(ids[i], ids[j]), min(ids[i], ids[j])
                ids = [new if x == old else x for x in ids]
    return ids


@pytest.mark.parametrize("tree_size, masks", [(2048, 4), (4, 4), (2048, 10)])
def test_simhash_groups_match_all_pairs(spark, monkeypatch, tree_size, masks):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    bands = simhash.band_masks(3, 10**6 if masks == 4 else 10**9)
    assert len(bands) == masks
    monkeypatch.setattr(simhash, "band_masks", lambda max_bits, fingerprints: bands)
    rows = odd_rows()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    sets = plain_components(prints, 3)
    lowest = {s: min((i for (i, *_), x in zip(rows, sets) if x == s and i is not None), default=None) for s in sets}
    want = sorted((str(i), f"{p:016x}", str(lowest[s])) for (i, *_), p, s in zip(rows, prints, sets))
    got = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want


@pytest.mark.parametrize("fingerprints, masks", [(10**6, 4), (10**9, 10), (10**11, 20)])
def test_close_fingerprints_share_a_band(fingerprints, masks):
    found = simhash.band_masks(3, fingerprints)
    assert len(found) == masks
    rng = np.random.default_rng(1)
    for _ in range(2000):
        apart = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(mask & apart == 0 for mask in found)
    assert simhash.band_masks(0, fingerprints) == [-1]


def test_bk_trees_find_every_link():
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 2**63, 20, np.uint64)
    bits = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 30, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 30, np.uint64)) for c in centre]))
    every = np.ones(len(bits), bool)
    for radius in (0, 1, 3):
        root = simhash.linked_roots(np.zeros(len(bits), np.int64), bits, every, every, radius)
        assert root.tolist() == plain_components([int(b) for b in bits], radius)


def test_empty_tables_give_empty_results(spark):
    empty = documents(spark, [])
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert line_dedup.drop_boilerplate(empty).count() == 0
    assert packing.pack_documents(empty, vocabulary()).count() == 0
    assert toxicity.score_toxicity(empty, toxicity.ToxicityModel()).count() == 0
    assert pieces.encode_sampled(empty, piece_model()).count() == 0
    assert lm_scoring.cross_entropy_scores(empty, empty).count() == 0


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_packing_holds_every_token_once(spark):
    rows = odd_rows() + [(300, "a<|endoftext|>b  \n é", "a")]
    tokenizer = Tokenizer.from_file(vocabulary())
    want = sorted(
        (str(i), np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for i, t, _ in rows
    )
    got = packing.pack_documents(documents(spark, rows), vocabulary(), room=64, group_docs=20).collect()
    sequences, texts = {}, {}
    for p in got:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, bytes(p.ids)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 64
    assert len(sequences) * 64 - sum(p.length for p in got) < 64 * 12  # one sequence for each group, at most
    assert sum(p.length for p in got) == sum(len(x) // 4 for _, x in want)
    once = {(i, n): sorted(p) for (i, n), p in texts.items() if i is not None and i != 4}
    assert sorted((str(i), b"".join(x for _, x in p)) for (i, _), p in once.items()) == [w for w in want if w[0] not in ("None", "4")]


def test_packing_places_whole_pieces_first():
    assert packing.pack_lengths([], 10) == []
    assert packing.pack_lengths([10, 25], 10) == [(0, 0, 10, 0), (1, 0, 10, 1), (1, 10, 10, 2), (1, 20, 5, 3)]
    placed = packing.pack_lengths([7, 6, 4, 3], 10)
    assert {(i, b) for i, _, _, b in placed} == {(0, 0), (3, 0), (1, 1), (2, 1)}
    rng = random.Random(1)
    for _ in range(50):
        lengths = [rng.randrange(0, 30) for _ in range(rng.randrange(1, 40))]
        placed = packing.pack_lengths(lengths, 10)
        assert len({b for *_, b in placed}) == -(-sum(lengths) // 10)
        cover = sorted((i, s + k) for i, s, n, _ in placed for k in range(n))
        assert cover == [(i, k) for i, n in enumerate(lengths) for k in range(n)]


def test_line_dedup_uses_each_hosts_own_ratio(spark):
    rows = [(i, f"own line {i}\n  Shared notice \n\nlast", "a") for i in range(20)]
    rows += [(100 + i, f"other {i}\nShared notice" if i < 2 else f"other {i}", "b") for i in range(20)]
    rows += [(200, None, None), (201, "", None), (202, "Shared notice", "small"), (203, "x\r\ny", "small")]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(documents(spark, rows), max_ratio=0.5, min_pages=5).collect()}
    assert len(got) == len(rows)
    assert got[3].text == "own line 3\n" and got[3].lines_removed_ == 2 and got[3].n_chars == 11 and got[3].lines_removed == 7
    for i, text, _ in rows[20:]:
        assert got[i].text == text and got[i].lines_removed_ == 0



def test_line_dedup_counts_copies_once(spark):
    rng = random.Random(5)
    base = [words(rng, 12) for _ in range(3)]
    rows = [(i, "\n".join(base), "a") for i in range(40)]
    for i in range(40):  # near copies with one other word each
        lines = [x.split() for x in base]
        lines[i % 3][i % 12] = f"other{i}"
        rows.append((100 + i, "\n".join(map(" ".join, lines)), "a"))
    rows += [(200 + i, f"Site name\n{words(rng, 12)}\n{words(rng, 12)}", "a") for i in range(40)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(spark, rows), max_ratio=0.1, min_pages=10).collect()}
    assert all(got[i] == text for i, text, _ in rows[:80])
    assert all(got[i] == text.removeprefix("Site name\n") for i, text, _ in rows[80:])


def test_line_dedup_finds_rare_headers_and_footers(spark):
    rng = random.Random(6)
    rows, clean = [], {}
    for i in range(600):
        lines = [words(rng, 8) for _ in range(12)]
        if i % 40 == 1:
            lines[rng.randrange(3, 9)] = "Indeed."
        clean[i] = "\n".join(lines)
        top, bottom = ["Daily news"] * (i % 50 == 0), ["Contact us", "All rights reserved"] * (i % 60 == 1)
        rows.append((i, "\n".join([*top, *lines, *bottom]), "a"))
    for i in range(600, 605):
        clean[i] = "\n".join(words(rng, 8) for _ in range(5))
        rows.append((i, f"Small site\n{clean[i]}", "small"))
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(spark, rows)).collect()}
    assert got == clean


def test_line_dedup_keeps_sentences_that_short_pages_share(spark):
    rng = random.Random(8)
    rows = [(i, f"{words(rng, 8)}\n{'A sentence that three pages share.' if i < 3 else words(rng, 8)}\n{words(rng, 8)}", "a") for i in range(300)]
    got = line_dedup.drop_boilerplate(documents(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == {i: t for i, t, _ in rows}


def test_line_dedup_equals_a_plain_count(spark):
    rng = random.Random(10)
    shared = [words(rng, 6) for _ in range(30)]
    rows = []
    for i in range(240):
        lines = [words(rng, 6) for _ in range(rng.randrange(3, 12))]
        if rng.random() < 0.6:
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(shared[: 1 + i % 29]))
        top = [shared[29]] * (rng.random() < 0.05)
        rows.append((i, "\n".join([*top, *lines]), "abc"[i % 3]))
    count, placed, edge, pages = Counter(), Counter(), Counter(), Counter(h for *_, h in rows)
    for _, text, host in rows:
        lines = text.split("\n")
        for line in set(lines):
            count[host, line] += 1
            placed[host, line] += len(lines) > 4
            edge[host, line] += len(lines) > 4 and line in lines[:2] + lines[-2:]

    def dropped(host, line):
        n, k = count[host, line], placed[host, line]
        return n >= 10 and n > 0.1 * pages[host] or k >= 3 and k > 0.002 * pages[host] and edge[host, line] >= 0.8 * k

    want = {i: "\n".join(x for x in t.split("\n") if not dropped(h, x)) for i, t, h in rows}
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(spark, rows)).collect()} == want
    assert 20 < sum(want[i] != t for i, t, _ in rows) < 240


def plain_maximal(scores, offset=0):
    """All maximal segments by the recursive definition: the best one, then the same on either side of it."""
    best = max(
        ((round(sum(scores[a : b + 1]), 9), -(b - a), -a) for a in range(len(scores)) for b in range(a, len(scores))), default=(0, 0, 0)
    )
    if best[0] <= 0:
        return []
    a, b = -best[2], -best[2] - best[1]
    return [*plain_maximal(scores[:a], offset), (a + offset, b + offset), *plain_maximal(scores[b + 1 :], offset + b + 1)]


def test_maximal_segments_match_the_definition():
    rng = random.Random(5)
    for _ in range(200):
        scores = [rng.choice([rng.uniform(0.1, 3), -0.5, -0.5, rng.uniform(-2, -0.1)]) for _ in range(rng.randrange(0, 14))]
        got = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s != -0.5], -0.5)
        assert [(a, b) for a, b, _ in got] == plain_maximal(scores)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        text = words(rng, 120)
        if toxic := i % 5 == 0:  # a made-up insult
            text = text.replace(" ", " zorgface ", 2)
        rows.append((i, text, "a"))
        labels.append((i, int(toxic) if i % 7 else None))
    rows += [(1000, None, "a"), (1001, "", "a"), (None, "zorgface zorgface", "a"), (1002, "!!", "a")]
    docs, labels = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, F.col("doc_id") < 400)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == len(rows)
    assert all((got[i].toxicity_ >= 0.3) == (i % 5 == 0) for i in range(400, 600))
    assert got[1000].toxicity_ == got[1001].toxicity_ == got[1002].toxicity_ < 0.3 < got[None].toxicity_
    span = got[500].toxic_passages[0]
    assert rows[500][1][span.start : span.end].count("zorgface") == 2
    none = toxicity.learn_toxicity(docs, labels.where("toxic = 0"), F.lit(True))
    assert toxicity.score_toxicity(docs, none).where("toxicity_ >= 0.3").count() == 0


def test_repeated_insults_are_all_toxic_passages(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, 120) + " zorgface" * (i % 5 == 0), "a") for i in range(400)]  # a made-up insult
    docs, labels = documents(spark, rows), spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, F.lit(True))
    text = " ".join(f"{words(rng, 200)} zorgface zorgface" for _ in range(12))
    passages = toxicity.score_toxicity(documents(spark, [(1, text, "a")]), model).first().toxic_passages
    assert [text[p.start : p.end] for p in passages] == ["zorgface zorgface"] * 12


def test_sampled_pieces_decode_and_repeat(spark):
    rows = odd_rows() + [(400, "  two  spaces ▁ \n\n 漢字 \U0001f600 end ", "a"), (401, "\0", "a")]
    docs = documents(spark, rows)
    encoded = pieces.encode_sampled(docs, piece_model())
    decoded = pieces.decode_pieces(encoded, piece_model(), pieces="pieces_")
    got = decoded.collect()
    assert len(got) == len(rows) and all(r.text == r.decoded for r in got)
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    assert all(model.decode(list(r.pieces_)) == r.text for r in got if r.text and "▁" not in r.text)
    again = {(r.doc_id, r.text): r.pieces_ for r in pieces.encode_sampled(docs.repartition(5), piece_model()).collect()}
    assert again == {(r.doc_id, r.text): r.pieces_ for r in got}
    other = {(r.doc_id, r.text): r.pieces_ for r in pieces.encode_sampled(docs, piece_model(), seed=1).collect()}
    assert other != again


@pytest.mark.parametrize("word, parts", [(" then", 1), (" the7Qon", 4)])
def test_segmentations_come_up_with_their_chances(word, parts):
    vocabulary = pieces.PieceVocabulary(piece_model())
    assert pieces.filter_words([word], vocabulary)[0].tolist() == [parts]
    spelling = {t.decode(): w for t, w in zip(vocabulary.text, vocabulary.log_weight) if t and t.isascii() and t.decode() in word}

    def ways(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in spelling:
                for tail, weight in ways(rest[n:]):
                    yield (rest[:n], *tail), weight + spelling[rest[:n]]

    chances = {way: np.exp(w) for way, w in ways(word)}
    total, draws = sum(chances.values()), 20_000
    ids, counts = pieces.sample_pieces([word[1:]] * draws, np.arange(draws), vocabulary)
    seen = {}
    for part in np.split(ids, np.cumsum(counts)[:-1]):
        way = tuple(vocabulary.text[i].decode() for i in part)
        seen[way] = seen.get(way, 0) + 1
    assert set(seen) <= set(chances)
    assert all(abs(seen.get(w, 0) / draws - c / total) < 0.015 for w, c in chances.items())


def test_a_long_encoded_word_is_read_in_short_parts():
    blob = base64.b64encode(random.Random(3).randbytes(300_000)).decode()  # made-up data
    vocabulary = pieces.PieceVocabulary(piece_model())
    parts, _, sizes, *_ = pieces.filter_words([" " + blob], vocabulary)
    assert parts.sum() == len(sizes) and sizes.sum() == len(blob) + 1 and sizes.max() < 200
    ids, counts = pieces.sample_pieces([blob, "", blob], np.array([1, 2, 1]), vocabulary)
    assert counts[1] == 0 and b"".join(vocabulary.text[i] for i in ids) == 2 * f" {blob}".encode()
    assert np.array_equal(ids[: counts[0]], ids[counts[0] :])


def test_cross_entropy_difference_separates_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 80) if i % 2 else words(rng, 80).upper(), "a") for i in range(200)] + [(900, None, "a"), (901, "", "a"), (None, "ab", "a")]
    docs = documents(spark, rows)
    target = docs.where("doc_id < 100 and doc_id % 2 = 1").select("doc_id")
    got = {r.doc_id: r for r in lm_scoring.cross_entropy_scores(docs, target).collect()}
    assert max(got[i].difference for i in range(101, 200, 2)) < min(got[i].difference for i in range(100, 200, 2))
    assert got[900].difference is None and got[901].symbols == 0 and got[None].symbols == 2


def test_cross_entropy_difference_knows_rare_characters(spark):
    rng = random.Random(9)
    rows = [(i, "".join(map(chr, range(33, 300))) * 20, "a") for i in range(20)]  # made-up texts
    rows += [(100 + i, "".join(rng.choice("山川水火" if i % 2 else "犬猫鳥魚") for _ in range(50)), "a") for i in range(40)]
    docs = documents(spark, rows)
    got = {r.doc_id: r.difference for r in lm_scoring.cross_entropy_scores(docs, docs.where("doc_id in (101, 103, 105, 107)")).collect()}
    assert max(got[i] for i in range(109, 140, 2)) < min(got[i] for i in range(100, 140, 2)) - 0.5


@pytest.mark.parametrize("held, alphabet", [(1_000_000, 7000), (40, 7000), (1_000_000, 6)])
def test_losses_match_a_plain_count(spark, monkeypatch, held, alphabet):
    monkeypatch.setattr(lm_scoring, "HELD", held)
    monkeypatch.setattr(lm_scoring, "ALPHABET", alphabet)
    texts = ["the cat sat", "the cat sat", "the hat", "ñandú 山川 😀", "", None, "a", "cat\0hat", "tha that the"]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(1, texts[1], "a"), (None, "the", "a")]
    target = {0, 3}
    padded = [(i, "\0" * 4 + (t or "")) for i, t, _ in rows]
    runs = [(i, t[k - 4 : k + 1]) for i, t in padded for k in range(4, len(t)) if t[k] != "\0"]
    counts = [Counter(r for i, r in runs if i in target), Counter(r for _, r in runs)]
    kinds, size = len({r[-1] for _, r in runs}), [sum(c.values()) for c in counts]

    def loss(run, model):
        """Loss of a run's last character, with counts summed anew for every length."""
        scale, chance = size[0] / size[model], 1 / kinds
        for length in (1, 3, 5):
            n = sum(c for r, c in counts[model].items() if r.endswith(run[-length:]))
            before = sum(c for r, c in counts[model].items() if r[5 - length : 4] == run[5 - length : 4])
            chance = (n * scale + 5 * chance) / (before * scale + 5)
        return -np.log(chance)

    want = []
    for i, t in padded:
        own = [t[k - 4 : k + 1] for k in range(4, len(t)) if t[k] != "\0"]
        want.append((str(i), len(own), *([round(float(np.mean([loss(r, m) for r in own])), 9) for m in (0, 1)] if own else (None, None))))
    ids = spark.createDataFrame([(i,) for i in target], "doc_id long")
    got = lm_scoring.cross_entropy_scores(documents(spark, rows), ids).collect()
    assert sorted(map(str, want)) == sorted(
        str((str(r.doc_id), r.symbols, *(None if x is None else round(x, 9) for x in (r.target_loss, r.background_loss)))) for r in got
    )


def test_checksum_of_pieces_is_plain_crc32(spark):
    got = packing.pack_documents(documents(spark, [(1, "some text", "a")]), vocabulary()).select("ids", F.crc32("ids").alias("c")).first()
    assert got.c == zlib.crc32(bytes(got.ids))
