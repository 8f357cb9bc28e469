"""The stages from raw documents to training blocks, one after another, on made-up
documents with null, empty and repeated texts."""

import random

import corpus_pipeline

SYLLABLES = ["ba", "ko", "mi", "ru", "te", "so", "né", "la", "ren", "st"]


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(4)

    def prose(n):
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(n))

    clean = {i: prose(60) for i in range(40)}
    item = prose(30)
    texts = clean | {100: None, 101: "", 102: "too short", 103: clean[3], 104: clean[3].replace("b", "B"), 105: f"{prose(40)} {item} {prose(5)}",
                     106: f"{prose(40)} write to made.up@mail.example now"}
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs.write.parquet(f"{scratch}/stage-{k}")
        docs = spark.read.parquet(f"{scratch}/stage-{k}")
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == set(texts) - {100, 101, 102}
    assert set(kept[1]) == set(kept[0]) - {103, 104}
    assert set(kept[2]) == set(kept[1]) - {105}
    assert set(kept[3]) == set(kept[2]) and kept[3][106].endswith("write to <email> now")
    assert all(kept[3][i] == t for i, t in clean.items())
    blocks = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert blocks.count() > 0
