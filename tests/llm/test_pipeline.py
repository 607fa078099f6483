"""The insults and PII in this module are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from debtdrift.llm import queries
from debtdrift.llm.inputs import read_table
from debtdrift.llm.tokens import Tokenizer
from debtdrift.sources.scratch import materialize_parquet
from tests.llm.corpus import make_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (n, text, None, f"s{n % 2}" if n else None, len(text or "") or None)
        for n, text in texts
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [(n, make_text(60, n)) for n in range(1, 61)]
    toxic = [(n, f"{make_text(40, n)} dolts and nitwits") for n in range(100, 120)]
    duplicates = [(200, make_text(60, 1)), (201, make_text(59, 2)), clean[2]]
    edge_cases = [
        (301, "write to pat@mail.example"),
        (302, None),
        (303, ""),
        (None, "without an id"),
    ]
    labels = [(n, int(n >= 100)) for n, _ in clean[:40] + toxic[:15]]
    data_dir = write_corpus(
        spark, tmp_path, clean + toxic + duplicates + edge_cases, labels
    )

    docs_df = input_df = read_table(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs[name] = Counter(
            map(tuple, docs_df.select("doc_id", "text").collect())
        )
    masked = (301, "write to [EMAIL]")
    assert stage_outputs["toxicity"] == Counter(clean + duplicates + edge_cases)
    assert stage_outputs["near_duplicates"] == Counter(
        [*clean, edge_cases[0], edge_cases[1], edge_cases[3]]
    )
    assert stage_outputs["personal_data"] == Counter(
        [*clean, masked, edge_cases[1], edge_cases[3]]
    )
    assert (
        masked in stage_outputs["mixing"].keys() < stage_outputs["personal_data"].keys()
    )
    assert max(stage_outputs["mixing"].values()) == 3

    tokenizer, unpacked = Tokenizer(), Counter()
    for row in corpus_pipeline.run(spark, data_dir).collect():
        tokens = iter(row.tokens)
        for doc_id in row.doc_ids:
            doc_tokens = list(iter(tokens.__next__, tokenizer.end_of_text))
            unpacked[doc_id, tokenizer.encoding.decode(doc_tokens)] += 1
    assert unpacked == stage_outputs["mixing"]


def test_main_prints_stage_output_paths(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    text = f"far{' ' * 1_100_000}apart"
    data_dir = write_corpus(spark, tmp_path, [(1, text)], [])
    corpus_pipeline.main([data_dir, str(tmp_path / "output")], spark)
    stage, *_, output_path = capsys.readouterr().out.split()
    sequences = spark.read.parquet(output_path).orderBy("piece_starts").collect()
    tokens = [token for row in sequences for token in row.tokens]
    assert stage == "packing" and Tokenizer().encoding.decode(tokens[:-1]) == text


def test_all_stages_handle_invalid_utf8(spark, data_root):
    # The text is corrupted on purpose: its second byte is not valid UTF-8.
    docs_df = spark.sql(
        "select 1L as doc_id, string(x'61ff2062') as text, 'web' as source"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_parquet(stage(spark, docs_df, str(data_root / "sf0.001")))
    assert Tokenizer().encoding.decode(docs_df.first().tokens[:-1]) == "a\ufffd b"


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.personal_data,
        queries.source_mix,
        queries.toxicity_scores,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path, [], [])).collect() == []
