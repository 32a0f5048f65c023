import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import documents, reference_token_ids, random_text
from tests.support import collect_sorted


def write_tables(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [(n, random_text(n, 200), "ab"[n % 2]) for n in range(60)]
    # Synthetic spam.
    spam = [
        (n, random_text(n, 200).upper().replace(" ", "!! "), "a") for n in range(60, 80)
    ]
    duplicates = [
        (80, random_text(0, 200), "a"),
        (81, random_text(1, 200) + "and a little more", "b"),
    ]
    labels = [(n, int(n < 60)) for n in range(10, 75)]
    folder = write_tables(spark, tmp_path, clean + spam + duplicates, labels)

    docs_df, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, folder)
        assert result_df.columns == docs_df.columns or name == "packing"
        result_df.write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        ids_by_stage[name] = sorted(
            doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")
        )

    assert ids_by_stage["quality_classifier"] == [*range(60), 80, 81]
    assert ids_by_stage["exact_dedup"] == [*range(1, 60), 80, 81]
    assert ids_by_stage["near_dedup"] == [*range(1, 60), 80]
    assert (
        sum(n % 2 == 0 for n in ids_by_stage["source_mix"]) == 20
        and len(ids_by_stage["source_mix"]) == 60
    )
    mixed_texts = pq.read_table(f"{folder}/source_mix")["text"].to_pylist()
    lengths = [length for (length,) in collect_sorted(docs_df, "length")]
    assert sum(lengths) == sum(
        len(reference_token_ids(text)) + 1 for text in mixed_texts
    )


def test_pipeline_handles_edge_case_rows(spark, rows, tmp_path):
    sequences = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [])
    ).toPandas()
    assert sorted(sequences.sequence_id) == list(range(len(sequences)))
    assert (
        sequences.ids.map(len) == 4 * sequences.length
    ).all() and sequences.empty == (not rows)
