"""End-to-end tests that run the corpus jobs and the pipeline against a data directory."""

import hashlib
import random
import re
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from dockcast import cli
from dockcast.llm import inputs, quality, queries, queries_sql
from dockcast.llm.frames import checkpoint
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.similar_document_groups, queries_sql.SIMILAR_DOCUMENT_GROUPS),
        (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL),
    ],
    ids=["groups", "passages"],
)
def test_job_matches_reference_sql(spark, small_dir, tmp_path, job, sql):
    assert_same_rows(job(spark, small_dir), run_sql(small_dir, sql))
    assert job(spark, write_corpus(tmp_path, [])).collect() == []


def get_held_out_rows(result_df, data_dir, table, fold, n_folds):
    pdf = result_df.toPandas()
    assert sorted(pdf.doc_id) == sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet").doc_id
    )
    assert pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in pdf.doc_id
    ]
    return pdf[pdf.held_out].merge(pd.read_parquet(f"{data_dir}/{table}.parquet"))


def test_class_based_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, tiny_dir
):
    pdf = get_held_out_rows(
        queries.language_model_scores(spark, tiny_dir), tiny_dir, "documents", 2, 7
    )
    assert (
        pdf.base_score.sum() < pdf.score.sum() < 0
        and pdf.n_known.sum() < pdf.n_tokens.sum()
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, small_dir
):
    pdf = get_held_out_rows(
        queries.toxicity_scores(spark, small_dir), small_dir, "labels", 0, 5
    )
    assert (
        pdf.predicted[pdf.toxic == 1].mean() > 0.5
        and pdf.predicted[pdf.toxic == 0].mean() < 0.02
    )


def test_language_accuracy_on_held_out_documents(spark, small_dir):
    pdf = get_held_out_rows(
        queries.predicted_languages(spark, small_dir), small_dir, "documents", 2, 4
    )
    assert (pdf.lang_pred == pdf.lang).mean() > 0.98


def test_quality_filter_generalizes_beyond_trusted_sample(spark, small_dir):
    docs_df = inputs.read_documents(spark, small_dir)
    labels_df = inputs.read_labels(spark, small_dir)
    trusted_df = quality.sample_trusted_documents(
        docs_df, labels_df.where("quality = 1 AND doc_id % 2 = 0")
    )
    held_out_df = docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    pdf = (
        quality.score_quality(held_out_df, quality.fit_log_ratios(trusted_df, docs_df))
        .where("NOT base_failed")
        .toPandas()
    )
    assert (
        pdf.kept[pdf.quality == 1].mean() > 0.98
        and pdf.kept[pdf.quality == 0].mean() < 0.1
    )


def test_fingerprints_match_only_for_duplicates(spark, tmp_path):
    text, other_text = (generate_text(random.Random(seed), 400) for seed in (1, 2))
    data_dir = write_corpus(
        tmp_path, [(1, text), (2, text.upper()), (3, other_text), (4, None)]
    )
    sketches = dict(queries.document_fingerprints(spark, data_dir).collect())
    assert (
        sketches[1] == sketches[2] != sketches[3]
        and sketches[3].hashes
        and not sketches[4].hashes
    )


@pytest.mark.parametrize("job", [queries.source_mix, queries.quality_verdicts])
def test_mixing_and_quality_plans_have_no_python_udfs(spark, tiny_dir, capsys, job):
    result_df = job(spark, tiny_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert len(result_df.collect()) == inputs.read_documents(spark, tiny_dir).count()


def test_secret_findings_are_sorted_by_start_then_kind(spark, tmp_path):
    # Fake credential for the test.
    (row,) = queries.secret_findings(
        spark, write_corpus(tmp_path, [(1, "token=" + "a1" * 16)])
    ).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:0:38,hex:6:38",
    )


def test_secret_finding_counts_and_digests_match_regex_reference(spark, tmp_path):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]

    def compute_expected(text):
        matches = [
            (kind, m)
            for kind, pattern, group, min_length in rules
            for m in re.finditer(pattern, text)
            if len(m[group]) >= min_length
        ]
        spans = ",".join(
            f"{kind}:{m.start()}:{m.end()}"
            for kind, m in sorted(matches, key=lambda f: f[1].start())
        )
        return (
            *[spans.count(kind) for kind, *_ in rules],
            hashlib.sha256(spans.encode()).hexdigest(),
        )

    # Fake credential fragments for the test.
    fragments = [
        "PassWord=",
        "api_key' : '",
        "token",
        "\u017fecret=",
        "AKIA",
        "ZZ12" * 3,
        "0f" * 8,
        "abc",
    ]
    fragments += '=: "\t\r\n\0\ufeff\U0001f6b2'
    rng = random.Random(4)
    texts = [
        None,
        "",
        *["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)],
    ]
    findings_df = queries.secret_findings(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    )
    assert_same_rows(
        findings_df.drop("spans"),
        [(doc_id, *compute_expected(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_cli_lists_jobs():
    assert (
        "similar_document_groups" in cli.build_parser([queries]).format_help()
        and len(cli.discover_jobs([queries])) == 10
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (100 + i, generate_text(rng, 120), "en", "ab"[i % 2]) for i in range(100)
    ]
    # The insult and the credential are made up for the test.
    toxic_rows = [
        (300 + i, generate_text(rng, 120) + " grub" * 4, "en", "a") for i in range(30)
    ]
    injected_rows = [
        (400, replace_random_words(rng, clean_rows[0][1], 1), "en", "a"),
        (401, f"{generate_text(rng, 80)} secret=abc12345", "en", "b"),
    ]
    rows = [*make_edge_case_rows(), *clean_rows, *toxic_rows, *injected_rows]
    data_dir = write_corpus(
        tmp_path,
        rows,
        [
            (row[0], 1, int(row in toxic_rows))
            for row in clean_rows[:80] + toxic_rows[:20]
        ],
    )
    docs_df = input_df = make_documents_df(spark, rows)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint(stage(spark, docs_df, data_dir))
        outputs[name] = docs_df.toPandas()
        assert name == "packing" or (
            docs_df.dtypes == input_df.dtypes and preserves_extra_columns(docs_df)
        )

    def get_doc_ids(stage_name):
        return set(outputs[stage_name].doc_id[outputs[stage_name].doc_id >= 100])

    assert len(outputs["toxicity"]) == len(rows) - len(toxic_rows) and get_doc_ids(
        "toxicity"
    ) == {*range(100, 200), 400, 401}
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("secrets")
        == {*range(100, 200), 401}
    )
    redacted = outputs["secrets"].set_index("doc_id").loc[401]
    assert redacted.text.endswith("secret=[SECRET]") and redacted.n_chars == len(
        redacted.text
    )
    assert (outputs["mixing"].doc_id == 401).sum() == 3
    assert (outputs["packing"].start == 0).sum() == len(outputs["mixing"])


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
