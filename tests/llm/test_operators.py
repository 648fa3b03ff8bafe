"""The corpus operators against brute force, on small rows made up for these tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import decontamination, language, mixing, near_duplicates, nearest_vectors, personal_data, quality, repeated_passages, secrets, spans, toxicity
from orderflow.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int, size: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}x" for _ in range(n)]


def documents(spark, texts, **extra):
    rows = [(k, t, None, None, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# Made-up personal data and secrets; the card number is a common test number.
PERSONAL = [
    "write to ann@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111",
    "é 10.0.0.1 and 300.1.1.1, a@b.c_d@e.f, 4111111111111112",
    "",
    None,
    "a@b.co" * 3,
]


def test_personal_data_holds_all_base_spans(spark):
    found = personal_data.find_personal_data(documents(spark, PERSONAL)).collect()
    by_id = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["personal_spans"] if s["base"]] for r in found}
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for k, text in enumerate(PERSONAL):
        for kind, pattern in patterns.items():
            assert [s for s in by_id[k] if s[0] == kind] == [(kind, *m.span()) for m in re.finditer(pattern, text or "")]
    assert ("card", 57, 76) in by_id[0] and ("ip", 2, 10) in by_id[1]
    assert not [s for s in by_id[1] if s[0] == "card"]


def test_reliable_labelers_outweigh_a_silent_one():
    truth = personal_data.estimate_reliabilities({"110": 80, "000": 100, "010": 5})
    assert truth["110"] > 0.9 > 0.5 > truth["000"]


def test_secrets_match_a_scan_of_every_text(spark):
    texts = ["API_KEY = 'abcdef123'", "secret:token :abcdefgh", "x" + "0af3" * 8, "AKIA" + "Q" * 16, "token = abc", "tok en", None, ""]
    found = secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["secret_spans"]] for r in found]
    assert spans == [[("assign", 0, 20)], [], [("hex", 1, 33)], [("access", 0, 20)], [], [], [], []]


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z]+") == [{"aki"}, {"kia"}]
    assert secrets.trigram_query("(token|secret)x") == [{"tok", "sec"}]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_masking_merges_overlapping_spans(spark):
    row = spark.sql("select 'abcdefgh' t, array(named_struct('start', 1, 'end', 4), named_struct('start', 2, 'end', 5)) s")
    assert row.select(secrets.mask_spans(F.col("t"), F.col("s"), "*")).first()[0] == "a*fgh"


def test_spans_and_masks_of_many_matches(spark):
    # Made-up addresses; each text has matches for several chunks, and the longest would take minutes if each match copied all before.
    texts = [" é".join(f"a{k}@b.c{k % 7}" for k in range(n)) for n in (1, 199, 200, 201, 999, 40_000)]
    docs = documents(spark, texts).withColumn("spans", spans.find_spans(F.col("text"), r"a\d+@b\.c", F.col("text").isNotNull()))
    for row in docs.withColumn("masked", secrets.mask_spans(F.col("text"), F.col("spans"), "*")).collect():
        expected = [m.span() for m in re.finditer(r"a\d+@b\.c", row["text"])]
        assert [(s["start"], s["end"]) for s in row["spans"]] == expected
        assert row["masked"] == re.sub(r"a\d+@b\.c", "*", row["text"])


def test_mix_meets_capped_targets(spark):
    rows = [(k, "abc"[k % 3] if k % 7 else None, 1 + k % 50) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), (None, 20)], "source string, weight long")
    mixed = mixing.mix_sources(docs, weights).toPandas()
    by = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(by["size"].sum())
    assert (by["target"] <= 3 * by["size"] + 1e-6).all() and ((by["taken"] - by["target"]).abs() <= 5).all()
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


@pytest.mark.parametrize("bucket_rows", [repeated_passages.BUCKET_ROWS, 3, 0])
def test_repeated_passages_match_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(repeated_passages, "BUCKET_ROWS", bucket_rows)
    shared = words(30, 1)
    texts = [" ".join(words(k % 40, k) + (shared if k % 2 else []) + words(15, -k)) for k in range(40)] + [None, "", "one"]
    window, first = 12, {}
    split = [(t or "").split() for t in texts]
    for k, w in enumerate(split):
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i : i + window]), k)
    expected = {}
    for k, w in enumerate(split):
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i : i + window])] < k for j in range(i, i + window)}
        expected[k] = " ".join(x for i, x in enumerate(w) if i not in gone)
    found = repeated_passages.remove_repeats(documents(spark, texts), window=window).select("doc_id", "unique_text.kept").collect()
    assert {r["doc_id"]: r["kept"] for r in found} == expected


def test_no_bucket_holds_all_windows_around_a_common_phrase(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_ROWS", 20)
    sizes = spark.sparkContext.accumulator(0)
    repeats = repeated_passages._repeats

    def counting(window):
        def find(batches):
            def counted():
                for batch in batches:
                    sizes.add(int((batch["minimiser"].value_counts() > 20).sum()))
                    yield batch

            return repeats(window)(counted())

        return find

    monkeypatch.setattr(repeated_passages, "_repeats", counting)
    phrase = "one phrase for all".split()
    texts = [" ".join(words(8, k, 10**6) + phrase + words(8, 1000 + k, 10**6)) for k in range(200)]
    found = repeated_passages.remove_repeats(documents(spark, [*texts, texts[7]]), window=5).select("doc_id", "unique_text.n_removed").collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {k: 0 for k in range(200)} | {200: 20}
    assert sizes.value == 0


def test_near_duplicates_match_brute_force(spark):
    texts = [None, "", "two words", "Two words"]
    for k in range(25):
        base = words(60 + k, k)
        for edits in range(4):
            copy = list(base)
            copy[edits * 7 : edits * 7 + edits] = ["changed"] * edits
            texts.append(" ".join(copy))
    found = near_duplicates.link_sets(documents(spark, texts), "doc_id", "text").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == linked_by_pairs(texts)


def linked_by_pairs(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    """Size of each text's set of five-word shingles, and the first text that it reaches by links."""
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root, before = list(range(len(texts))), None
    while root != before:
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {k: (len(s), root[k]) for k, s in enumerate(sets)}


def edited(base: list[str], edits: int, seed: int) -> str:
    """``base`` with other words at some places."""
    copy = list(base)
    for k in random.Random(seed).sample(range(len(base)), edits):
        copy[k] = f"edit{seed}.{k}"
    return " ".join(copy)


def test_links_among_many_copies_around_the_threshold(spark):
    # Sets this large fill the bitmaps, so that most pairs below 0.8 pass them and only an exact test tells.
    texts = [edited(words(1000, 5, 10**6), 12 + k % 3, k) for k in range(120)]
    expected = linked_by_pairs(texts)
    assert 10 < len({root for _, root in expected.values()}) < 110
    found = near_duplicates.link_sets(documents(spark, texts), "doc_id", "text").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected


def test_no_set_of_a_tile_is_listed_with_all_others():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 3000, 1000)) for _ in range(80)]  # alike for full bitmaps, but for no exact test
    sizes, full = np.array([900] * 80), np.full((80, 32), 2**64 - 1, dtype=np.uint64)
    assert len(list(near_duplicates.tile_pairs(sizes, full, np.arange(80), 80))) == 79
    assert not list(near_duplicates.tile_pairs(sizes, full, np.arange(80), 80, sets))
    assert len(list(near_duplicates.tile_pairs(sizes, full, np.arange(80), 80, sets[:1] * 80))) == 79


def test_a_row_without_an_id_joins_others(spark):
    base = words(300, 8, 10**6)
    texts = {1: edited(base, 3, 1), 2: edited(base, 3, 2), None: edited(base, 0, 0), 4: "something else entirely"}
    rows = spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.link_sets(rows, "doc_id", "text").collect()}
    assert found == {1: 1, 2: 1, None: 1, 4: 4}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 110)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {k: 0 if k < 50 else 100 for k in [*range(21), *range(100, 110)]}


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 20])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items = [" ".join(words(n, 900 + n)) for n in (25, 12, 4, 0)]
    texts = [" ".join(words(20, k) + items[k % 4].upper().split()[: 5 + k] + words(9, -k)) for k in range(24)] + [None, ""]
    windows = {tuple(w[i : i + 10]): k for k, t in enumerate(items) if (w := t.split()) for i in range(max(1, len(w) - 9))}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_passages(documents(spark, texts), benchmark).select("doc_id", "passages.*").collect()
    for r in found:
        w = (texts[r["doc_id"]] or "").lower().split()
        hits = [(i, len(x), k) for x, k in windows.items() for i in range(len(w)) if tuple(w[i : i + len(x)]) == x]
        assert r["n_hit"] == len({j for i, n, _ in hits for j in range(i, i + n)})
        assert r["items"] == sorted({str(k) for *_, k in hits})


def test_toxicity_of_held_out_texts(spark):
    def text(k: int, bad: bool) -> str:
        return " ".join(words(40, k) + (["grumbleton", "snarkface", "grumbling"] if bad else []))

    # made-up insults
    labelled = spark.createDataFrame([(k, text(k, k % 4 == 0), int(k % 4 == 0)) for k in range(200)], "id long, text string, label int")
    tests = [text(1000 + k, k % 2 == 0) for k in range(20)] + [None, ""]
    scores = [r[0] for r in toxicity.score_toxicity(documents(spark, tests), labelled, labelled).orderBy("doc_id").select("toxicity.score").collect()]
    assert min(scores[:20:2]) >= 0.7 and max(scores[1:20:2]) < 0.5
    assert scores[20] == scores[21] == pytest.approx(0.25)


def test_blocks_are_skipped_without_changing_the_nearest():
    import pandas as pd

    rng = np.random.default_rng(1)
    texts = [" ".join([f"{'abcdefgh'[rng.integers(8)] * 4}" for _ in range(6)] + ["zzzz"]) if k % 2 else f"clean{k}" for k in range(600)]
    index = toxicity.build_index(pd.DataFrame({"id": range(600), "text": texts, "label": [k % 2 for k in range(600)]}), {0: 300, 1: 300})
    terms, weights = index.vector({0: 2, 1: 1, len(index.terms) - 1: 1})
    cosines = np.zeros(len(index.ids))
    for t, w in zip(terms, weights):
        low, high = index.starts[t * index.blocks], index.starts[(t + 1) * index.blocks]
        np.add.at(cosines, index.example[low:high], w * index.weight[low:high])
    near, found = index.nearest(terms, weights)
    assert found == pytest.approx(np.sort(cosines)[::-1][: len(near)])


def test_languages_of_held_out_texts(spark):
    letters = {"xx": "abcde", "yy": "vwxyz"}  # two made-up languages

    def text(k: int, lang: str) -> str:
        rng = random.Random(k)
        return " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(60))

    labelled = spark.createDataFrame([(k, text(k, x), x) for k in range(40) for x in letters], "id long, text string, language string")
    tests = [text(500, "xx"), text(501, "yy") * 40, None, "", "123 !"]
    found = language.identify_languages(documents(spark, tests), labelled).orderBy("doc_id").select("language.language").collect()
    assert [r[0] for r in found] == ["xx", "yy", "und", "und", "und"]


def test_nearest_vectors_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 8)).astype(np.float32)
    points[300:340] = points[0]
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, got in found.groupby("query_id"):
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), distance)) if i != query][:10]
        hits += len(set(best) & set(got["vec_id"]))
        assert got.sort_values("rank")["score"].is_monotonic_increasing and query not in set(got["vec_id"])
    assert hits >= 0.95 * 10 * 12 and found["vec_id"].max() < 600


def test_quality_of_held_out_texts(spark):
    def text(k: int) -> str:
        return " ".join(words(80, k)) if k % 3 else " ".join("#$%&!" for _ in range(80))

    docs = documents(spark, [text(k) for k in range(300)])
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scored = quality.score_quality(docs, labels).where("doc_id >= 150").select("doc_id", "quality_score").collect()
    assert all((r["quality_score"] > 0.5) == (r["doc_id"] % 3 > 0) for r in scored)


def test_quality_learns_from_a_rare_kind(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 100)
    docs = documents(spark, [" ".join(words(80, k) if k % 100 else ["#$%&!"] * 80) for k in range(3000)])
    labels = docs.where("doc_id < 2500").select("doc_id", (F.col("doc_id") % 100 > 0).cast("int").alias("quality"))
    scored = quality.score_quality(docs, labels).where("doc_id >= 2500").select("doc_id", "quality_score").collect()
    assert all((r["quality_score"] > 0.5) == (r["doc_id"] % 100 > 0) for r in scored)


@pytest.mark.parametrize(("kind", "size"), [("float", 1e20), ("float", 1e-25), ("double", 1e200), ("double", 1e-200)])
def test_nearest_vectors_of_any_size(spark, kind, size):
    rng = np.random.default_rng(4)
    numbers = rng.normal(0, size, (300, 8)).astype(np.float32 if kind == "float" else np.float64).astype(np.float64)
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(numbers)], f"vec_id long, embedding array<{kind}>")
    found = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    gaps = np.linalg.norm((numbers[::20, None] - numbers[None]) / size, axis=2)
    best = {(20 * q, i) for q, row in enumerate(gaps) for i in np.argsort(row)[1:11]}
    assert len(found) == 150 and len(best & set(zip(found["query_id"], found["vec_id"]))) >= 140
    assert found["score"].to_numpy() / size == pytest.approx([gaps[q // 20, i] for q, i in zip(found["query_id"], found["vec_id"])])


def test_one_huge_vector_and_many_neighbours(spark):
    rng = np.random.default_rng(6)
    rows = [(k, v) for k, v in enumerate(rng.normal(0, 1, (300, 8)).tolist())] + [(300, [1e20] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=100).toPandas()
    assert set(found.groupby("query_id").size()) == {100} and found["query_id"].nunique() == 7


def test_operators_accept_empty_tables(spark):
    none = documents(spark, [])
    assert repeated_passages.remove_repeats(none).count() == 0
    assert near_duplicates.keep_one_of_each(none, "doc_id", "text").count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    labelled = spark.createDataFrame([], "id long, text string, label int")
    assert toxicity.score_toxicity(documents(spark, ["a"]), labelled, labelled).count() == 1
