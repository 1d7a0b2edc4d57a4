"""End-to-end tests for the corpus subcommands, chained as a user would run them."""

import pytest

from railhouse import cli
from railhouse.llm import plans
from railhouse.llm.cli import COMMANDS


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Return a CLI runner that substitutes this test's paths for {data}, {out} and {bpe}."""
    tokenizer_path = plans.get_tokenizer_path(plans.BYTE_TOKENIZER)
    paths = {"data": sample_dir, "out": tmp_path, "bpe": tokenizer_path}
    parser = cli.build_parser("corpus", "", COMMANDS)
    return lambda line: cli.run(
        spark, [arg.format(**paths) for arg in line.split()], parser
    )


def test_packed_sequences_decode_to_cleaned_documents(run):
    filtered_df = run(
        "drop-toxic {data}/documents.parquet {out}/a --labels {data}/labels.parquet"
    )
    deduplicated_df = run("drop-near-duplicates {out}/a {out}/b")
    assert 0 < deduplicated_df.count() < filtered_df.count()
    run("remove-repeats {out}/b {out}/c")
    texts = [row.text for row in run("redact {out}/c {out}/d").collect()]
    run("encode {out}/d {out}/e --tokenizer {bpe}")
    run("pack {out}/e {out}/f --end-id 50256 --pad-id 50256 --length 1000000")

    decoded = run("decode {out}/f {out}/g --tokenizer {bpe}").first().text
    assert sorted(filter(None, decoded.split("<|endoftext|>"))) == sorted(
        filter(None, texts)
    )


def test_pages_are_archived_and_extracted(run):
    num_records = sum(
        f.records for f in run("archive-pages {data}/pages.parquet {out}/a").collect()
    )
    assert (
        run("extract-pages {out}/a {out}/b").filter("length(payload) > 0").count()
        == num_records
        > 0
    )


@pytest.mark.parametrize(
    "line",
    [
        "format-chats {data}/conversations.parquet {out} --tokenizer {bpe} --train-on-end",
        "fingerprint {data}/documents.parquet {out}",
        "group-embeddings {data}/embeddings.parquet {out} --min-cosine 0.9",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_parquet_output(run, tmp_path, line):
    assert not run(line).isEmpty()
    assert any(tmp_path.glob("*.parquet"))
