"""End-to-end pipeline test on synthetic documents that include records for each filter stage to drop."""

import numpy as np

import corpus_pipeline
from tests.builders import make_df, values
from tests.llm.texts import make_prose, make_words


def test_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path, plain_ids):
    clean_texts = [
        make_prose(3000, 0),
        *(make_prose(100 + 9 * seed, seed) for seed in range(1, 60)),
    ]
    benchmark_text = make_prose(30, 99)
    rejects_by_stage = {
        "quality_rules": [None, make_prose(20, 1), "\n".join([make_prose(12, 2)] * 30)],
        "quality_classifier": [
            "$$$ ".join(make_words(150, seed)) for seed in range(100, 120)
        ],
        "near_dedup": [
            clean_texts[5],
            clean_texts[6].replace("\n", " "),
            f"{clean_texts[0]} more",
        ],
        "decontamination": [
            f"{make_prose(200, 200)} {benchmark_text} {make_prose(50, 201)}"
        ],
    }
    categories = ["clean"] * len(clean_texts) + [
        name for name, rejects in rejects_by_stage.items() for _ in rejects
    ]
    texts = [
        *clean_texts,
        *(text for rejects in rejects_by_stage.values() for text in rejects),
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(category != "quality_classifier"))
        for doc_id, category in enumerate(categories)
    ][::2]
    tables = {
        "documents": make_df(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        ),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(0, benchmark_text)]),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")

    docs_df = tables["documents"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = spark.createDataFrame(
            stage(spark, docs_df, str(tmp_path)).toArrow()
        )
        assert [
            categories[doc_id]
            for doc_id in values(docs_df.exceptAll(filtered_df), "doc_id")
        ] == [name] * len(rejects_by_stage[name])
        docs_df = filtered_df

    pieces = values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids")
    assert np.frombuffer(b"".join(ids for *_, ids in pieces), "<u4").tolist() == sum(
        map(plain_ids, clean_texts), []
    )
