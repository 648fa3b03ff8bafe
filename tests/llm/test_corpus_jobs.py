"""The jobs over whole tables against plain Python, and the pipeline's rows on made-up documents."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm import decontamination, language, mixing, near_duplicates, nearest_vectors, personal_data, quality, repeated_passages, secrets, toxicity
from orderflow.session import load

WORD = r"[^\x20\x09-\x0D]+"


def table(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return data_dir, load(spark, data_dir, name).collect()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def passes_luhn(digits):
    doubled = [2 * int(d) if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_of_documents(spark):
    data_dir, docs = table(spark, "documents")
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, digits: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, digits: 13 <= len(digits) <= 19 and passes_luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, digits: 9 <= len(digits) <= 15),
    }
    expected = Counter()
    for doc in docs:
        spans = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, doc["text"] or "") if fits(m[0], re.sub("[^0-9]", "", m[0]))] for kind, (pattern, fits) in kinds.items()]
        expected[(doc["doc_id"], *map(len, spans), digest(",".join(s for own in spans for s in own)))] += 1
    found = personal_data.document_personal_data(spark, data_dir)
    assert Counter(map(tuple, found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256").collect())) == expected


def test_secrets_of_documents(spark):
    data_dir, docs = table(spark, "documents")
    assign = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    kinds = [(assign, lambda m: len(m[2]) >= 6), (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    expected = Counter()
    for doc in docs:
        spans = sorted((m.start(), k, m.end()) for k, (pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, doc["text"] or "") if fits(m))
        names = ("assign", "access", "hex")
        expected[(doc["doc_id"], *(sum(k == n for _, k, _ in spans) for n in range(3)), digest(",".join(f"{names[k]}:{s}:{e}" for s, k, e in spans)))] += 1
    found = secrets.document_secrets(spark, data_dir)
    assert Counter(map(tuple, found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect())) == expected


def test_repeated_passages_of_documents(spark):
    data_dir, docs = table(spark, "documents")
    split = [(d["doc_id"], re.findall(WORD, d["text"] or "")) for d in docs]
    first = {}
    for doc_id, words in split:
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    expected = Counter()
    for doc_id, words in split:
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < doc_id for j in range(i, i + 50)}
        expected[(doc_id, len(words), len(gone), digest(" ".join(w for i, w in enumerate(words) if i not in gone)))] += 1
    assert Counter(map(tuple, repeated_passages.documents_without_repeats(spark, data_dir).collect())) == expected


def test_benchmark_passages_of_documents(spark):
    data_dir, docs = table(spark, "documents")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {}
    for item in load(spark, data_dir, "benchmark").collect():
        own = words(item["text"])
        for i in range(max(1, len(own) - 9) if own else 0):
            items.setdefault(tuple(own[i : i + 10]), set()).add(str(item["item_id"]))
    lengths, expected = sorted({len(w) for w in items}), Counter()
    for doc in docs:
        own = words(doc["text"])
        hits = [(i, n) for n in lengths for i in range(len(own) - n + 1) if tuple(own[i : i + n]) in items]
        found = sorted({k for i, n in hits for k in items[tuple(own[i : i + n])]})
        n_hit = len({j for i, n in hits for j in range(i, i + n)})
        expected[(doc["doc_id"], len(own), n_hit, len(found), digest(",".join(found)), n_hit > 0)] += 1
    assert Counter(map(tuple, decontamination.benchmark_passages(spark, data_dir).collect())) == expected


def test_a_passage_of_many_items_is_searched_once():
    shared = " ".join(f"w{k}" for k in range(12))
    wanted = decontamination.passages([(str(k), shared) for k in range(3000)])
    assert len(wanted.length) == 3
    assert all(len(a) == 300 for a in decontamination.search_shard([shared] * 100, wanted)[1:])


def test_predictions_of_documents(spark):
    data_dir, docs = table(spark, "documents")
    kept_out = lambda doc_id, n, rest: doc_id is not None and zlib.crc32(str(doc_id).encode()) % n == rest
    languages = language.document_languages(spark, data_dir).collect()
    toxic = toxicity.document_toxicity(spark, data_dir).collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in languages) == Counter((d["doc_id"], kept_out(d["doc_id"], 4, 2)) for d in docs)
    assert Counter((r["doc_id"], r["held_out"]) for r in toxic) == Counter((d["doc_id"], kept_out(d["doc_id"], 3, 1)) for d in docs)
    assert all(r["predicted"] == (r["score"] >= 0.7) and 0 <= r["score"] <= 1 for r in toxic)
    truth = {d["doc_id"]: d["lang"] for d in docs if d["lang"]}
    judged = [r["lang_pred"] == truth[r["doc_id"]] for r in languages if r["held_out"] and r["doc_id"] in truth and r["lang_pred"] != "und"]
    assert sum(judged) > 0.9 * len(judged)


def test_mix_of_documents(spark):
    data_dir, docs = table(spark, "documents")
    mixed = mixing.document_mix(spark, data_dir).toPandas()
    sizes = Counter((d["doc_id"], len(re.findall(WORD, d["text"] or ""))) for d in docs)
    assert Counter(zip(mixed["doc_id"], mixed["size"])) == sizes
    assert mixed["taken"].sum() == pytest.approx(mixed["size"].sum(), rel=0.01) and (mixed["taken"] <= 3 * mixed["size"]).all()


# Made-up documents, insults and credentials.
def corpus():
    rng = random.Random(1)
    text = lambda k, n=60: " ".join(f"{rng.choice('bdfglm')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(n))
    texts = {k: text(k) + (" grumbleton snarkface" if k % 5 == 0 else "") for k in range(300)}
    texts |= {400: texts[1] + " end", 401: texts[1], 402: "so " + BENCHMARK.upper(), 403: text(0) + " password = hunter2hunter2", 404: None, 405: ""}
    return texts


BENCHMARK = "which of these twelve plain words comes last in the sorted list"


def test_pipeline_rows(spark, tmp_path):
    texts = corpus()
    clashing = "struct(doc_id as id) toxicity, 'p' passages, doc_id secret_spans, 'r' _row, doc_id as _slot, 1.5D as target"
    docs = spark.createDataFrame([(k, t, "xx", "web" if k % 3 else None, len(t or "")) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.selectExpr("*", *re.split(r", (?!doc_id as id)", clashing)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = load(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), docs.schema)
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    clean = {k for k in texts if k % 5 or k >= 400}
    assert set(kept["toxicity"]) == clean
    assert set(kept["near duplicates"]) == clean - {400, 401}
    assert set(kept["benchmark decontamination"]) == clean - {400, 401, 402}
    last = kept["secrets"]
    assert set(last) == clean - {400, 401, 402} and "hunter2" not in last[403]["text"] and "[SECRET]" in last[403]["text"]
    assert last[403]["n_chars"] == len(last[403]["text"]) and last[7]["text"] == texts[7]
    assert (last[7]["secret_spans"], last[7]["passages"], last[7]["toxicity"]["id"], last[7]["_row"]) == (7, "p", 7, "r")
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in mixed} <= set(last) - {404, 405} and all(r["taken"] > 0 for r in mixed)


def test_pipeline_of_empty_tables(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for name in ("documents", "labels", "benchmark", "embeddings"):
        load(spark, data_dir, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs = [corpus_pipeline.run, language.document_languages, decontamination.benchmark_passages, quality.document_quality, nearest_vectors.similar_embeddings, near_duplicates.near_duplicate_documents]
    assert [job(spark, str(tmp_path)).count() for job in jobs] == [0] * len(jobs)
