"""End-to-end pipeline tests on a corpus with one injected case per stage. The credential is fake."""

import random

import corpus_pipeline
from tests.builders import make_dataframe
from tests.llm.corpus import (
    documents,
    labels,
    generate_prose,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import collect_rows


def write_tables(spark, data_dir, docs_df, label_pairs, benchmark_items):
    benchmark_df = make_dataframe(
        spark,
        [{"item_id": 1, "text": item} for item in benchmark_items],
        "item_id long, text string",
    )
    for name, df in {
        "documents": docs_df,
        "labels": labels(spark, label_pairs),
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean, low_quality = [generate_prose(rng, 12) for _ in range(40)], [
        generate_prose(rng, 12).replace(" ", "### ") for _ in range(20)
    ]
    benchmark_item = generate_prose(rng, 3)
    text_with_secret = f"{generate_prose(rng, 12)} password = made-up-for-this-test"
    texts = [
        *clean,
        *low_quality,
        clean[0],
        clean[1] + " The end.",
        f"{generate_prose(rng, 9)} {benchmark_item}",
        text_with_secret,
        clean[2],
    ]
    raw_df = documents(
        spark, texts, doc_id=[*range(64), 2], source=[None, "a", "b", "b", "b"] * 13
    )
    docs_df = with_conflicting_columns(raw_df, "score row copies size")
    data_dir = write_tables(
        spark,
        tmp_path,
        docs_df,
        [(doc_id, int(doc_id < 40)) for doc_id in range(10, 55)],
        [benchmark_item],
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        assert (
            spark.read.parquet(f"{data_dir}/{name}").drop("copy").dtypes
            == docs_df.dtypes
        )
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(
            sorted((row["doc_id"], row["text"]) for row in collect_rows(docs_df))
        )

    classified, deduplicated, decontaminated, masked, mixed = stage_outputs
    assert [doc_id for doc_id, _ in classified] == sorted(
        [2, *range(40), 60, 61, 62, 63]
    )
    assert [doc_id for doc_id, _ in deduplicated] == [*range(40), 62, 63]
    assert decontaminated == [*enumerate(clean), (63, text_with_secret)]
    assert masked == [
        *enumerate(clean),
        (63, text_with_secret.replace("password = made-up-for-this-test", "[SECRET]")),
    ]
    assert set(mixed) < set(masked) and len(set(mixed)) < len(mixed)
    assert (
        abs(
            sum(len(split_into_words(text)) for _, text in mixed)
            - sum(len(split_into_words(text)) for _, text in masked)
        )
        < 3 * 55
    )


def test_empty_or_blank_corpus_produces_empty_output(spark, tmp_path):
    for name, texts in {"no-rows": [], "no-words": [None, "", " "]}.items():
        data_dir = write_tables(
            spark, tmp_path / name, documents(spark, texts, doc_id=[None, 1, 1]), [], []
        )
        assert corpus_pipeline.run(spark, data_dir).isEmpty()
