"""The pipeline's stages on a small folder of made-up documents."""

import struct

import corpus_pipeline


def write_tables(spark, folder: str, rows: list, labels: list) -> str:
    # The extra columns have the names of scores that the stages compute.
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, class_id string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = " ".join(f"question{i}" for i in range(40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return item


def test_each_stage_drops_its_own_and_keeps_all_columns(spark, scratch_dir):
    good = [" ".join(f"calm{(i * 7 + j) % 97} river{j}" for j in range(30)) for i in range(60)]
    junk = [" ".join(["buy now !!! $$$"] * 12 + [f"x{i}"]) for i in range(60)]
    # Made-up insults, to test the filter.
    rude = [" ".join(["you stupid idiot"] * 12 + [f"calm{i} river{i}"]) for i in range(60)]
    labels = [(i, int(not 60 <= i < 120), int(i >= 120)) for i in range(180)]
    rows = [(i, t, 7.0, "own") for i, t in enumerate(good + junk + rude)]
    plain = "entirely different words about calm3 river4 and a quiet afternoon by the lake with friends and tea"
    item = " ".join(f"question{i}" for i in range(40))
    extra = [(1000, plain), (1001, plain), (1002, "calm1 river2 " + item + " calm3 river4"), (1003, None), (1003, None), (None, plain)]
    folder = f"{scratch_dir}/corpus"
    assert write_tables(spark, folder, rows + [(i, t, None, "own") for i, t in extra], labels) == item
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.dtypes == docs.dtypes, name
        kept[name] = [r["doc_id"] for r in left.collect()]
        assert set(left.select("score").distinct().toPandas()["score"].dropna()) <= {7.0}
    assert set(range(60)) <= set(kept["quality"]) and not set(range(60, 120)) & set(kept["quality"])
    assert set(range(60)) <= set(kept["toxicity"]) and not set(range(120, 180)) & set(kept["toxicity"])
    assert 1000 in kept["near_duplicates"] and 1001 not in kept["near_duplicates"] and None in kept["near_duplicates"]
    assert 1002 not in kept["benchmark_leaks"] and kept["benchmark_leaks"].count(1003) == 2 and None in kept["benchmark_leaks"]


def test_whole_run_without_labels_or_documents(spark, scratch_dir):
    folder = f"{scratch_dir}/corpus"
    write_tables(spark, folder, [(1, "some words", 1.0, ""), (2, None, 2.0, "")], [])
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {1, 2} and rows[2]["n_tokens"] == 0
    assert len(struct.unpack(f"<{rows[1]['n_tokens']}I", rows[1]["token_ids"])) == 2
    empty = f"{scratch_dir}/empty"
    write_tables(spark, empty, [], [])
    assert corpus_pipeline.run(spark, empty).count() == 0
