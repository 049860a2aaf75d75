"""Search, mixing and URL rules against brute force, and the whole pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import mixing, url_rules, vector_search


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_top_k_equals_brute_force(spark, spread):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(5, 8))
    vectors = centres[draw.integers(5, size=400)] + draw.normal(scale=0.1, size=(400, 8))
    vectors = np.rint(100 * vectors * np.exp(spread * draw.normal(size=(400, 1)))).astype(int)
    vectors[50:90] = vectors[50]  # ties
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [])]
    table = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    got = {tuple(r) for r in vector_search.top_k(table.where("id % 20 = 0 or id = 7"), table, 5).collect()}
    padded = {i: np.array((v + [0] * 8)[:8]) for i, v in rows if v is not None}
    want = set()
    for q in (i for i in padded if i % 20 == 0 or i == 7):
        best = sorted((-int(padded[q] @ v), i) for i, v in padded.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_bad_components_leave_a_vector_out(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(vector_search.quantised(F.col("v"))).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None, []]


def test_targets_reshare_what_capped_sources_cannot_take():
    sizes = {"a": 10, "b": 100, None: 100}
    got = mixing.weighted_targets(sizes, {"a": 5, "b": 2, None: 1}, 1.0, 2)
    assert got == {"a": 20.0, "b": pytest.approx(190 * 2 / 3), None: pytest.approx(190 / 3)}


def test_mix_reaches_targets_of_overlapping_sources(spark):
    rows = [(i, i % 9, (["a"], ["a", "b"], ["b", None])[i % 3]) for i in range(3000)]
    sized = spark.createDataFrame(rows, "id bigint, size bigint, sources array<string>").persist()
    targets = {"a": 5000.0, "b": 3000.0, None: 1000.0}
    plan = mixing.plan_mix(sized, targets, copies=2, seed=3)
    out = mixing.with_copies(sized, plan, "id", F.col("sources")).toPandas()
    assert len(out) == 3000 and out._copies.between(0, 2).all()
    assert abs((out["size"] * out._copies).sum() - 9000) <= 3
    assert mixing.plan_mix(sized, targets, copies=2, seed=3) == plan
    assert mixing.plan_mix(sized.limit(0), {}).shares == []


@pytest.mark.parametrize("rows_at_once", [7, 10_000])
def test_mix_goes_on_after_a_document_that_does_not_fit(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(mixing, "FILLING_ROWS", rows_at_once)
    rows = [(i, 300_000 if i == 0 else 300 if i < 60 else 20_000, ["a"]) for i in range(70)]
    sized = spark.createDataFrame(rows, "id bigint, size bigint, sources array<string>").persist()
    for seed in range(3):
        plan = mixing.plan_mix(sized, {"a": 217_000.0}, copies=1, seed=seed)
        out = mixing.with_copies(sized, plan, "id", F.col("sources")).toPandas()
        left = 217_000 - (out["size"] * out._copies).sum()
        assert len(out) == 70 and 0 <= left < out[out._copies == 0]["size"].min()


def test_url_rules_equal_every_rule_tried(spark):
    rules = [("net", "/", "block"), ("b.net", "/en/", "allow"), ("a.b.net", "/", "block"), ("com", "/x", "block"), ("com", "/x/y", "allow"), (None, "/", "block")]
    rules += [("b.net", "", "block"), ("co", "", "block"), ("q.com", "", "allow")]
    urls = [f"http://{h}{p}" for h in ("net", "B.net", "a.b.net", "xb.net", "bad.net", "q.com", "com", "") for p in ("", "/", "/en/", "/en/1?x#y", "/x", "/x/yz", "#/x")]
    urls += [None, "no scheme", "http://", "://b.net/en/?", urls[9], urls[9]]
    table = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "id int, url string, key string")
    got = url_rules.judge(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and r.host and (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow")), r
    assert url_rules.judge(table.limit(0), table.selectExpr("url host", "url path", "url verdict").limit(0)).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    columns = docs.columns
    before = docs.count()
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001").persist()
        assert docs.columns == columns and docs.count() > before / 2
    packed = pipeline.STAGES[-1][1](spark, docs, f"{data_root}/sf0.001")
    assert packed.where("piece = 0").count() == docs.count()
    assert packed.where("size(ids) = length").count() == packed.count()
    assert all(stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0 for _, stage in pipeline.STAGES)
