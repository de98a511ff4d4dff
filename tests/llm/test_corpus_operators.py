"""Corpus operators against brute force, on small made-up texts with NULLs, empty texts, repeats and clashing columns."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import (
    decontamination, language, mixing, neighbours, packing, preferences, quality, repeats, simhash,
)
from fleetlens.llm.tokens import BytePairTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, score string, found string, row string"


def words(seed: int, count: int) -> str:
    """Invented text of random syllables."""
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(["ka", "lo", "mi", "tu", "re"], 3)) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    passage = words(99, 90)
    return [
        words(1, 200), words(1, 200), f"{words(2, 80)} {passage} {words(3, 60)}", f"{words(4, 70)}\n{passage}", None, "", " ",
        "one", words(5, 3000), f"{words(1, 199)} other", "!!! ???", "Ünï çödé " * 120,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.from_file()


def test_repeated_bytes_equal_brute_force(docs, texts):
    seen: dict[bytes, int] = {}
    encoded = [(t or "").encode() for t in texts]
    for text in encoded:
        for i in range(len(text) - 399):
            seen[text[i : i + 400]] = seen.get(text[i : i + 400], 0) + 1
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    for number, text in enumerate(encoded):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            gone[i : i + 400] |= seen[text[i : i + 400]] > 1
        assert got[number] == bytes(b for b, g in zip(text, gone) if not g)


def test_repeated_starts_of_a_sequence():
    symbols = np.array([*b"abracadabra", 300, *b"cadabra", 301])
    text = symbols.tolist()
    expected = [i for i in range(len(text) - 4) if sum(text[j : j + 5] == text[i : i + 5] for j in range(len(text))) > 1]
    assert repeats.repeated_starts(symbols, 5).tolist() == expected


@pytest.mark.parametrize("pairs_up_to", [64, 1])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_fingerprint_groups_equal_all_pairs(spark, pairs_up_to, max_bits):
    random = np.random.default_rng(3)
    centres = random.integers(-(2**63), 2**63 - 1, 6)
    prints = {int(c) for c in centres} | {0, -1}
    for centre in centres:
        for _ in range(15):
            bits = random.choice(64, random.integers(1, 4), replace=False).tolist()
            changed = int(centre) % 2**64 ^ sum(1 << b for b in bits)
            prints.add(changed - 2**64 if changed >= 2**63 else changed)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.fingerprint: r.component for r in simhash.fingerprint_groups(table, max_bits, pairs_up_to).collect()}
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((a ^ b) % 2**64).bit_count() <= max_bits:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[p]] == root[p] for p in prints):
            break
    linked = {p for p in prints if any(a != p and root[a] == root[p] for a in prints)}
    assert got == {p: root[p] for p in linked}


def test_one_document_of_each_group_stays(docs):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_documents(docs).collect()}
    assert found[1] == found[0] == 0 and found[6] == found[5] == found[4] == 4
    kept = simhash.keep_one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_benchmark_text_equals_direct_comparison(spark, docs, texts):
    short, long = "one", " ".join(texts[8].split()[100:130]).upper()
    items = spark.createDataFrame([(7, short), (11, long), (11, long), (3, None), (4, " "), (None, "nowhere")], "item_id long, text string")
    for table_chars in (10**6, 100):
        got = {r.doc_id: r.found for r in decontamination.find_benchmark_text(docs, items, table_chars=table_chars).collect()}
        assert got[8].n_hit == 30 and got[8].items == ["11"] and not got[8].contaminated and got[8].n_words == 3000
        assert got[7].items == ["7"] and got[7].contaminated
        assert all(got[i].n_hit == 0 for i in (0, 2, 4, 5, 6, 10))
    assert decontamination.drop_contaminated(docs, items).count() == docs.count() - 1


def test_mix_comes_near_its_targets(spark):
    rows = [(i, words(i, 1 + i % 40), "abcd"[min(i % 9, 3)] if i % 11 else None) for i in range(600)]
    docs = spark.createDataFrame(rows + [(1000, None, "a"), (1001, "", "z")], "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs).toPandas()
    sources = {i: s for i, _, s in rows} | {1000: "a", 1001: "z"}
    plan["source"] = plan["key"].map(sources).fillna("none")
    by_source = plan.assign(taken=plan["size"] * plan["copies"]).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 20).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["source_size"].sum())
    assert (by_source["target"] <= 2 * by_source["source_size"]).all() and plan["copies"].max() <= 2
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan["copies"].sum()


def test_packed_ids_give_back_every_text(docs, texts, tokenizer):
    rows = packing.pack_tokens(docs, tokenizer, sequence_tokens=256, buffer_tokens=2000).collect()
    pieces: dict[int, dict[int, list[int]]] = {}
    for row in rows:
        ids, positions = np.frombuffer(row.token_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 256
        borders = row.cumulative_lengths
        for key, start, a, b in zip(row["keys"], row.starts, borders, borders[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces.setdefault(key, {})[start] = ids[a:b].tolist()
    for number, text in enumerate(texts):
        ids = [i for start in sorted(pieces.get(number, {})) for i in pieces[number][start]]
        assert tokenizer.decode(ids[:-1]) == (text or "") and ids[-1:] == [tokenizer.end_of_text] * bool(text)


def test_best_fit_takes_the_tightest_bin():
    assert packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


def test_quality_and_language_learn_from_few_rows(spark):
    good = [(i, words(i, 30 + i).capitalize() + ".", "lo") for i in range(60)]
    bad = [(100 + i, (words(i, 20) + " !!").upper() * 3, "hi") for i in range(60)]
    docs = spark.createDataFrame(good + bad + [(500, None, None), (501, "", "lo"), (502, "12", "hi")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, *_ in good + bad if i % 3] + [(501, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_discriminant(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i < 100) for i, *_ in good + bad) and 0 <= scores[500] == scores[501] <= 1
    assert quality.keep_good_quality(docs, labels.limit(0)).columns == docs.columns
    other = docs.withColumn("text", F.when(F.col("lang") == "hi", F.translate(F.lower("text"), "klmtr", "bgdps")).otherwise(F.col("text")))
    found = {r.doc_id: r for r in language.identify_languages(other, language.fit_language_model(other)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in good + bad)
    assert [found[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3


def test_neighbours_equal_brute_force_and_skip_odd_vectors(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.standard_normal(8).tolist()) for i in range(300)] + [(300 + i, [1.0] * 8) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    matrix = np.array([v for _, v in rows])
    for query in range(0, 330, 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(330), -scores)) if i != query][:5]
        assert [r.vec_id for r in got if r.query_id == query] == best
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_preferences_share_one_prompt(spark, tokenizer):
    # Chat turns made up for the test.
    ask, yes, no = ("user", "Is it late?"), ("assistant", "Yes."), ("assistant", "No.")
    pairs = spark.createDataFrame(
        [(1, [ask, yes], [ask, no]), (2, [ask, yes], [ask, yes]), (3, None, [no]), (4, [ask, (None, None)], [ask])],
        "pair_id long, chosen array<struct<role string, text string>>, rejected array<struct<role string, text string>>",
    )
    got = {r.pair_id: r for r in preferences.format_preferences(pairs, tokenizer).collect()}
    assert tokenizer.decode(got[1].prompt_ids) == got[1].prompt == "<|user|>\nIs it late?<|end|>\n"
    counted = [i for i, m in zip(got[1].chosen_ids, got[1].chosen_mask) if m]
    assert tokenizer.decode(counted) == "Yes.<|end|>\n" and got[2].chosen_ids == got[2].rejected_ids == []
    assert got[3].prompt_turns == 0 and got[4].rejected_ids == [] and sum(got[4].chosen_mask) == 0
