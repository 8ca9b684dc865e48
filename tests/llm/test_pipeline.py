import random

import corpus_pipeline
from evenkeel.llm import jobs
from evenkeel.storage.scratch import materialize
from tests.llm.support import (
    jaccard_components,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import records, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    input_rows = rows(
        run_sql(
            medium_dir, "SELECT documents.* FROM documents JOIN labels USING (doc_id)"
        )
    )
    quality_labels = dict(
        rows(run_sql(medium_dir, "SELECT doc_id, quality FROM labels"))
    )
    high_quality_rows = [
        row
        for row in input_rows
        if quality_labels[row[0]] and len(row[1].split()) > 200
    ]
    words = " ".join(row[1] for row in high_quality_rows).split(" ")
    input_rows += [
        (10_001, high_quality_rows[0][1].encode().lower().decode(), None, None, None),
        (10_002, high_quality_rows[1][1] + " Fin.", *high_quality_rows[1][2:]),
        high_quality_rows[2],
        (None, " ".join(random.Random(0).choices(words, k=100_000)), "en", None, None),
        (10_003, None, None, None, None),
        (10_004, "", "en", "new", 0),
    ]
    docs_df = input_df = with_conflicting_columns(table(spark, input_rows, SCHEMA))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(rows(docs_df.select("doc_id", "text")))
    accepted, exact_deduped, near_deduped, mixed = stage_outputs

    accepted_ids = {doc_id for doc_id, _ in accepted}
    assert sum(
        (doc_id in accepted_ids) != label for doc_id, label in quality_labels.items()
    ) <= 0.03 * len(quality_labels)
    lowercased = [
        [(text or "").encode().lower() for _, text in output]
        for output in (accepted, exact_deduped)
    ]
    assert (
        sorted(set(lowercased[0])) == sorted(lowercased[1])
        and high_quality_rows[0][:2] not in exact_deduped
    )
    assert {
        component_id for _, _, component_id in jaccard_components(exact_deduped, 5, 0.8)
    } == {doc_id for doc_id, _ in near_deduped}
    assert 10_002 in dict(exact_deduped) and 10_002 not in dict(near_deduped)
    assert set(mixed) < set(near_deduped) and len(mixed) > len(set(mixed))

    encoded_df = corpus_pipeline.encode(spark, docs_df, medium_dir)
    assert rows(encoded_df.select("doc_id", "round_trip")) == rows(
        [(doc_id, True) for doc_id, _ in mixed]
    )


def test_pipeline_encodes_mixed_corpus(spark, small_dir):
    encoded_rows = records(corpus_pipeline.run(spark, small_dir))
    assert encoded_rows and all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"])
        for row in encoded_rows
    )


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
