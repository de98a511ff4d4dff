"""Repeated keys and rows, recall of learned partitions, fingerprints and benchmark search against brute force, and the pipeline."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from fleetlens.llm import decontamination, mixing, neighbours, simhash


def words(seed: int, count: int) -> str:
    """Invented text of random syllables."""
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(["ka", "lo", "mi", "tu", "re"], 3)) for _ in range(count))


def test_learned_partitions_find_the_nearest(spark):
    random = np.random.default_rng(9)
    centres = random.standard_normal((200, 24))
    table = centres[random.integers(0, 200, 20_000)] + 0.5 * random.standard_normal((20_000, 24))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    assert neighbours.fit_router(table[:8192], len(table), 10).weights.shape[1] >= 8
    got: dict[int, list] = {}
    asked = range(0, 20_000, 100)
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    products = table[list(asked)] @ table.T
    products[np.arange(len(asked)), list(asked)] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :10]
    recall = np.mean([len(set(got[q]) & set(near)) / 10 for q, near in zip(asked, nearest.tolist())])
    assert recall >= 0.9 and all(len(set(v)) == 10 for v in got.values())


def test_repeated_vectors_take_one_place(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.standard_normal(4).tolist()) for i in range(40)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    twice = once.union(once).union(once.where("vec_id = 0"))
    expected = neighbours.nearest_neighbours(once, once.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    assert neighbours.nearest_neighbours(twice, twice.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect() == expected


def test_equal_documents_of_two_sources_are_taken_as_each_is_planned(spark):
    same = words(70, 30)
    rows = [(1, same, "a"), (1, same, "b")] + [(i, words(i, 30), "b") for i in range(2, 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {("a" if r.source_size == 30 else "b", r.key): r.copies for r in mixing.mix_plan(docs, budget=1.0).collect()}
    taken = Counter((r.source, r.doc_id) for r in mixing.mix_documents(docs, budget=1.0).collect())
    assert taken == Counter(plan) and taken["a", 1] == 2
    assert sorted(n for (source, _), n in plan.items() if source == "b") == [0] + [1] * 10


def test_the_queue_ends_at_the_budget_with_many_equal_rows(spark):
    rows = [(i, words(i, 1 + i % 50), "abc"[i % 3], i) for i in range(300)] + [(9, words(7, 40), "a", None)] * 400 + [(8, None, "c", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times long")
    plan = mixing.mix_plan(docs).toPandas()
    assert len(plan) == len(rows) and (plan["copies"] <= 2).all() and (plan["copies"][plan["size"] == 0] == 1).all()
    assert abs((plan["size"] * plan["copies"]).sum() - 1.5 * plan["size"].sum()) <= 25
    by_source = plan.assign(taken=plan["size"] * plan["copies"]).groupby(plan["key"] % 3).agg({"taken": "sum", "target": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 50).all()
    last = max(t for times, size in zip(plan["times"], plan["size"]) if size for t in times)
    assert last == pytest.approx(1, abs=0.02)
    mixed = mixing.mix_documents(docs).collect()
    taken = Counter(r.doc_id for r in mixed)
    assert taken == Counter(plan.groupby("key")["copies"].sum().to_dict())
    half = Counter()
    for r in mixed[: len(mixed) // 2]:
        half[r.source] += len((r.text or "").split())
    targets = dict(zip("abc", (plan[plan["key"] == k]["target"].iloc[0] for k in (0, 1, 2))))
    assert max(half[s] / targets[s] for s in "abc") - min(half[s] / targets[s] for s in "abc") < 0.05


def fingerprint(text: str | None) -> str:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_fingerprints_equal_counting_bits(spark, tmp_path):
    texts = [None, "", " \t", "One", "one two", words(1, 200), words(1, 200) + " x", "Ünï A B\x0bC ünï a b c " * 9, "z " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.fingerprint for r in simhash.near_duplicates_job(spark, str(tmp_path)).collect()}
    assert got == {i: fingerprint(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("table_chars", [10**6, 700])
def test_benchmark_words_equal_comparing_all_windows(spark, table_chars):
    items = [(i, words(100 + i, 5 + 4 * i)) for i in range(12)] + [(50, None), (51, "!"), (3, words(103, 17))]
    random = np.random.default_rng(1)
    texts = []
    for i in range(60):
        parts = [words(1000 + i, 20)]
        for n in random.integers(0, 12, i % 4):
            cut = items[n][1].split()[: random.integers(3, 60)]
            parts += ["--".join(cut).upper(), words(2000 + i, int(random.integers(1, 90)))]
        texts.append(" ".join(parts))
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.found for r in decontamination.find_benchmark_text(docs, benchmark, table_chars=table_chars).collect()}
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    for i, text in enumerate(texts):
        own, hit, names = find(text.lower()), set(), set()
        for item, passage in items:
            other = find((passage or "").lower())
            size = min(13, len(other))
            windows = {tuple(other[k : k + size]) for k in range(len(other) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(own), len(hit), sorted(names))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert got[99].n_words == 0 and not got[99].contaminated


def test_pipeline_stages_take_effect(spark, tmp_path):
    good = [(i, words(i, 60 + i).capitalize() + ".", "xx", f"s{i % 2}", 1) for i in range(60)]
    bad = [(100 + i, (words(i, 20) + " !!").upper() * 3, "xx", "s1", 1) for i in range(60)]
    item = words(900, 40)
    more = [(300, good[5][1], "xx", "s0", 1), (301, f"{item.capitalize()}. {words(901, 60).capitalize()}.", "xx", "s0", 1), (302, None, None, None, None)]
    spark.createDataFrame(good + bad + more, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i, *_ in good + bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append(Counter(r.doc_id for r in docs.collect()))
    quality, unlike, clean, mixed = kept
    assert not set(quality) & set(range(100, 160)) and set(range(60)) <= set(quality)
    assert set(unlike) == set(quality) - {300} and set(clean) == set(unlike) - {301} and set(mixed) <= set(clean)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {k for r in rows for k in r["keys"]} <= set(mixed) and all(len(r.token_ids) == 2 * 2048 for r in rows)
