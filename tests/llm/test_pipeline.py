"""Test the corpus pipeline stage by stage and end to end."""

import corpus_pipeline
from riskframe.llm.runtime import save
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    question = generate_text(70, 30)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    labels = spark.createDataFrame(
        [(0, 1, 0), (1, 1, None), (None, None, 1)],
        "doc_id long, quality int, toxic int",
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(i, f"{generate_text(i, 200)}\nAll rights reserved") for i in range(12)]
    rows += [
        (20, "spam " * 99),
        (21, apply_random_edits(generate_text(3, 200), 0, 2)),
        (22, f"{generate_text(22, 100)} {question}"),
        *make_edge_case_rows(),
    ]
    docs = make_documents(spark, rows).selectExpr("*", "length(text) AS n_chars")

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.columns[-1] == "n_chars"
            and docs.columns[:-1] == make_documents(spark, []).columns
        )
        docs = save(stage(spark, docs, str(tmp_path)))
        outputs[name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted(
            -1 if row.doc_id is None else row.doc_id for row in outputs[stage_name]
        )

    assert (
        get_doc_ids("quality_rules")
        == get_doc_ids("line_dedup")
        == [-1, *range(12), 21, 22, 9005, 9007, 9007, 9008, 9008]
    )
    assert all(
        "rights" not in row.text and row.n_chars == len(row.text)
        for row in outputs["line_dedup"]
    )
    assert get_doc_ids("jaccard_join") == [*range(12), 22, 9005, 9007, 9008, 9008]
    assert get_doc_ids("decontamination") == [*range(12), 9005, 9007, 9008, 9008]
    assert set(get_doc_ids("packing")) == set(get_doc_ids("decontamination"))


def test_empty_input_returns_no_rows(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
