"""The corpus pipeline keeps clean documents and drops what it should."""

from __future__ import annotations

import random

import corpus_pipeline as P


def test_stages(spark, tmp_path):
    """Documents made up for the test, one kind for each stage."""
    draw = random.Random(8)

    def prose(n):
        return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))

    clean = {i: prose(80) for i in range(60)}
    shared, leak = prose(60), prose(12)
    docs = clean | {100: "too short", 101: clean[7] + " end", 102: clean[8], 103: f"{prose(90)} {shared}",
                    104: f"{prose(90)}\n{shared} {prose(90)}", 105: f"{prose(100)} {leak} {prose(20)}", 106: None}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in clean], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    out = {r.doc_id: r for r in P.run(spark, str(tmp_path)).collect()}
    assert sorted(out) == [*clean, 103, 104]
    assert out[103].n_chars == len(docs[103]) and out[104].n_chars < len(docs[104]) - len(shared)
    assert all(out[i].token_ids for i in out)


def test_clashing_columns_repeated_rows_and_empty_tables(spark, tmp_path):
    """Columns named like the stages' own results keep their values; odd tables pass all stages."""
    draw = random.Random(3)
    texts = {i: " ".join(f"w{draw.randrange(10**6)}" for _ in range(80)) for i in range(30)}
    rows = [(i, t, "en", "s", len(t), i + 1000, f"k{i}", i) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words long, kept string, n_removed int"
    docs = spark.createDataFrame([*rows, rows[5], rows[5]], schema)
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        folder = tmp_path / name
        table.write.parquet(str(folder / "documents.parquet"))
        spark.createDataFrame([], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
        spark.createDataFrame([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int") \
            .write.parquet(str(folder / "labels.parquet"))
    out = P.run(spark, str(tmp_path / "full")).collect()
    assert {(r.doc_id, r.n_words, r.kept, r.n_removed) for r in out} == {(r[0], *r[5:]) for r in rows}
    assert P.run(spark, str(tmp_path / "empty")).count() == 0
