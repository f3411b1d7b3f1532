"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib

import pytest
from pyspark.sql.functions import col, sha2

import corpus_pipeline
from factorloom.llm.corpus import Corpus
from factorloom.sources.scratch import materialize
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import frame


def write_corpus(
    spark,
    folder,
    texts: list[str | None],
    toxicity_labels: dict[int, int],
    benchmark_items: list[str],
):
    tables = {
        "documents": documents(spark, texts),
        "labels": frame(spark, list(toxicity_labels.items()), "doc_id long, toxic int"),
        "benchmark": frame(
            spark, list(enumerate(benchmark_items)), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet((folder / f"{name}.parquet").path)
    return Corpus(spark, folder.path)


def test_each_stage_removes_exactly_the_expected_documents(spark, folder):
    clean_texts = [generate_text(seed, 600) for seed in range(60)]
    benchmark_item = generate_text("item", 40)
    # "grobnik" is a made-up toxic term.
    texts = [
        *clean_texts,
        None,
        *(f"{generate_text(-seed, 50)} grobnik" for seed in range(100, 115)),
    ]
    texts += [
        clean_texts[0].replace(" ", "\n"),
        "",
        f"{clean_texts[1].title().replace('Ñ', 'ñ')} ba",
    ]
    texts += [f"{generate_text('leak', 200)} {benchmark_item}"]
    labels = {doc_id: int(doc_id > 60) for doc_id in range(76)} | {None: 1, 76: None}
    docs = source_docs = write_corpus(
        spark, folder, texts, labels, [benchmark_item, None]
    ).documents()

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input = docs
        docs = materialize(stage(spark, docs, folder.path))
        assert docs.columns == source_docs.columns and set(docs.collect()) <= set(
            stage_input.collect()
        )
        removed_ids.append(
            sorted(
                {*collect_by_id(stage_input, "doc_id")}
                - {*collect_by_id(docs, "doc_id")}
            )
        )
    assert removed_ids == [list(range(61, 76)), [76, 77], [78], [79]]
    assert collect_by_id(corpus_pipeline.run(spark, folder.path), "doc_id") == list(
        range(61)
    )


def test_decontamination_detects_short_and_unsegmented_benchmark_items(spark, folder):
    benchmark_items = [
        "Who wrote Middlemarch? George Eliot",
        "世界上最高的山峰是哪一座？答案是珠穆朗玛峰。",
    ]
    texts = [
        f"Quiz: {benchmark_items[0]}.",
        f"前言{benchmark_items[1]}后记",
        "Who wrote it? Not George Eliot",
        "最高的山",
    ]
    docs = write_corpus(spark, folder, texts, {}, benchmark_items).documents()
    assert collect_by_id(
        corpus_pipeline.remove_contaminated(spark, docs, folder.path), "doc_id"
    ) == [2, 3]


def test_every_stage_processes_long_texts_without_truncation(spark, folder):
    first, second, third = (generate_text(f"long {n}", 300_000) for n in range(3))
    benchmark_item = generate_text("item", 40)
    # "grobnik" is a made-up toxic term.
    texts = [
        first,
        first.replace(" ", "\t"),
        f"{first} ba",
        f"{second} grobnik",
        f"{third} {benchmark_item}",
    ]
    texts += [f"{seed} grobnik" for seed in range(15)] + [
        f"plain {seed}" for seed in range(60)
    ]
    labels = {doc_id: int(doc_id < 20) for doc_id in range(5, 80)}
    encoded = corpus_pipeline.run(
        spark, write_corpus(spark, folder, texts, labels, [benchmark_item]).folder
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (first, *texts[20:])
    ]
    assert collect_by_id(encoded, "decoded_sha256") == digests


def test_retained_sample_documents_decode_to_original_text(spark, corpus):
    encoded = corpus_pipeline.run(spark, corpus.folder).join(
        corpus.documents(), "doc_id"
    )
    assert encoded.filter(col("decoded_sha256") != sha2("text", 256)).isEmpty()
    assert encoded.count() / corpus.documents().count() == pytest.approx(0.75, abs=0.15)


def test_invalid_utf8_decodes_to_replacement_character(spark, folder):
    write_corpus(spark, folder, [], {}, [generate_text("item", 40)])
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder.path))
    assert collect_by_id(docs, "decoded_sha256") == [
        hashlib.sha256("a\ufffdb".encode()).hexdigest()
    ]


def test_empty_tables_pass_through_every_stage(spark, folder):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, folder, [], {}, []).folder
    ).isEmpty()
