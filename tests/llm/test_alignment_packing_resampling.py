"""Token alignment, harmonic packing and importance resampling against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import alignment, harmonic, resampling
from fleetlens.llm.tokens import BYTE_LEVEL_FILE, BytePairTokenizer, ByteLevelTokenizer, PieceTokenizer

SCHEMA = "doc_id long, text string, key string, ids string, rank string"


def words(seed: int, count: int) -> str:
    """Invented text of random syllables."""
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(["ka", "lo", "mi", "tu", "re"], 3)) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return [
        None, "", " ", "one", words(1, 300), words(1, 300), words(2, 25), f"  {words(3, 40)}\n\n\t!!  Ünï çödé 漢字仮名 🐟🐟 don't",
        "a ▁ mark", "<|endoftext|> in a text </s>", "aaaaaaaaa" * 400, " \u0085nbsp", words(4, 5000), "KALOMI kalomi; lotu",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def left():
    return ByteLevelTokenizer.from_file()


@pytest.fixture(scope="module")
def right():
    return PieceTokenizer.from_file()


def ends(ids, names) -> list[int]:
    return list(itertools.accumulate(len(names[i]) for i in ids))


def aligned_by_hand(text: str | None, left, right) -> list[tuple[list[int], list[int]]]:
    """Groups of both sides' ids, by comparing ends."""
    if not text:
        return []
    sides = [left.encode(f" {text}").tolist(), right.encode(text).tolist()]
    names = [left.token_bytes, right.token_bytes]
    if any(b"".join(n[i] for i in ids) != f" {text}".encode() for ids, n in zip(sides, names)):
        return []
    borders = sorted(set(ends(sides[0], names[0])) & set(ends(sides[1], names[1])))
    groups, done = [], [0, 0]
    for border in borders:
        group = []
        for k in (0, 1):
            upto = ends(sides[k], names[k]).index(border) + 1
            group.append(sides[k][done[k] : upto])
            done[k] = upto
        groups.append(tuple(group))
    return groups


@pytest.mark.parametrize("written_out, most_broadcast", [(4096, 500_000), (1, 3)])
def test_alignment_equals_comparing_ends(docs, texts, left, right, monkeypatch, written_out, most_broadcast):
    monkeypatch.setattr(alignment, "LINKS_WRITTEN_OUT", written_out)
    short = [t if t is None or len(t) < 20_000 else t[:3000] for t in texts]
    docs = docs.sparkSession.createDataFrame([(i, t, "a") for i, t in enumerate(short)], "doc_id long, text string, groups string")
    groups = [aligned_by_hand(t, left, right) for t in short]
    links = [[(a, b) for g in of for a in g[0] for b in g[1]] for of in groups]
    held = Counter(pair for of in links for pair in set(of))
    most: dict[int, int] = {}
    for (a, _), count in held.items():
        most[a] = max(most.get(a, 0), count)
    aligned = alignment.align_tokens(docs, left, right)
    got = {r.key: r for r in aligned.collect()}
    scored = {r.key: r for r in alignment.with_link_scores(aligned, most_broadcast).collect()}
    assert len(got) == len(scored) == len(texts)
    for i, of in enumerate(groups):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in of)
        assert got[i].groups == text
        assert {(x.left, x.right): x.times for x in got[i].links} == Counter(links[i])
        n = (sum(len(a) for a, _ in of), sum(len(b) for _, b in of), len(of), len(links[i]))
        assert (got[i].n_left, got[i].n_right, got[i].n_groups, got[i].n_links) == n
        assert scored[i].count_sum == sum(held[p] for p in links[i])
        assert scored[i].n_best == sum(held[p] == most[p[0]] for p in links[i])
    assert got[0].groups == got[1].groups == got[8].groups == "" and got[7].n_groups > 40


def test_overlaps_are_those_of_byte_ranges(docs, texts, left, right):
    got = {r.key: r.n_overlaps for r in alignment.align_tokens(docs, left, right).select("key", "n_overlaps").collect()}
    for i in (3, 6, 7, 13):
        sides = [ends(left.encode(f" {texts[i]}").tolist(), left.token_bytes), ends(right.encode(texts[i]).tolist(), right.token_bytes)]
        spans = [list(zip([0, *e], e)) for e in sides]
        assert got[i] == sum(a < d and c < b for a, b in spans[0] for c, d in spans[1])


def test_ids_are_those_of_the_library_and_long_texts_pass(left, right, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE))
    special = ByteLevelTokenizer.from_file(special_as_text=False)
    blanks, letters = " " * 1_000_000, "x" * 1_000_000
    for text in [*filter(None, texts), blanks, f"a{blanks}b", letters]:
        assert special.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert b"".join(left.token_bytes[i] for i in left.encode(text)) == text.encode()
    assert 50256 in special.encode(texts[9]) and 50256 not in left.encode(texts[9])
    plain = BytePairTokenizer.from_file()
    for text in (blanks, f"a{blanks}b {blanks}", letters, "\n" * 100_000):
        assert plain.decode(plain.encode(text)) == text
    assert len(right.encode(letters)) > 1000


@pytest.mark.parametrize("capacity", [64, 2048])
def test_harmonic_sequences_hold_every_id_once(docs, texts, left, capacity):
    rows = harmonic.pack_harmonic(docs, left, capacity).collect()
    by_doc: dict[int, list] = {}
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_doc.setdefault(r.key, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert r.length * 4 == len(r.ids) > 0
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1]
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4")
        assert ids.tolist() == [*left.encode(text or ""), 1] and all(r.doc_tokens == len(ids) for r in pieces)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        lengths = [0, *itertools.accumulate(r.length for r in pieces)]
        assert [r.offset for r in pieces] == lengths[:-1] and lengths[-1] <= capacity


def test_little_padding_and_few_cuts():
    random = np.random.default_rng(2)
    sizes = random.lognormal(5.5, 1.3, 20_000).astype(int) + 1
    documents = ((n, np.zeros(size, "<u4")) for n, size in enumerate(sizes))
    sequences = list(harmonic._sequences(documents, 2048, harmonic.MOST_PADDING))
    assert sizes.sum() / (2048 * len(sequences)) > 0.98
    assert sum(map(len, sequences)) < 4 * len(sizes)
    assert all(sum(pieces) == rest for rest, pieces in enumerate(harmonic.rest_pieces(2048)))


def drawn_by_hand(texts, target, buckets, run_words, least_words, percent):
    def runs(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(found), [
            zlib.crc32(" ".join(found[i : i + n]).encode()) % buckets for n in range(1, run_words + 1) for i in range(len(found) - n + 1)
        ]

    corpus, wanted = (Counter(b for t in side for b in runs(t)[1]) for side in (texts, target))
    all_s, all_t = sum(corpus.values()), sum(wanted.values())
    rows = {}
    for i, text in enumerate(texts):
        count, found = runs(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (all_s + buckets) / ((corpus[b] + 1) * (all_t + buckets)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [count, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    best = sorted((i for i in rows if rows[i][0] >= least_words), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(best[: percent * len(best) // 100], 1):
        rows[i][4] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("run_words, percent", [(1, 10), (3, 60)])
def test_resampling_equals_brute_force(spark, texts, run_words, percent):
    many = [*texts, *[words(i % 90, 5 + i % 50) for i in range(200)]]
    target = [words(2, 500), None, "KALO!kalomi-lotu", ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(many)], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resampling.resampling_scores(docs, wanted, buckets=997, run_words=run_words, percent=percent).collect()
    expected = drawn_by_hand(many, target, 997, run_words, 20, percent)
    assert {r.key: tuple(r)[1:] for r in rows} == expected and len(rows) == len(many)
    drawn = resampling.draw_documents(docs, wanted, buckets=997, run_words=run_words, percent=percent)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {i for i, r in expected.items() if r[4]}


def test_empty_tables_and_repeated_rows(docs, left, right):
    none = docs.limit(0)
    assert alignment.with_link_scores(alignment.align_tokens(none, left, right)).count() == 0
    assert harmonic.pack_harmonic(none, left).count() == 0
    assert resampling.resampling_scores(none, none).count() == 0
    twice = docs.union(docs)
    assert alignment.with_link_scores(alignment.align_tokens(twice, left, right)).count() == twice.count()
    ranks = [r.rank for r in resampling.resampling_scores(twice, docs, percent=100).collect() if r.rank]
    assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) > 5
