"""Tests for the CLI commands that write texts and tokens. All texts and chat turns are synthetic."""

import pytest

from docketlake.llm.bpe import with_decoded
from docketlake.llm.cli import main
from docketlake.llm.queries import load_production_vocabulary
from docketlake.operators.frames import constant_table
from tests.llm.support import make_corpus
from tests.support import pairs

PASSAGE = " ".join("abcdefghijklm")


@pytest.fixture
def run(spark, tmp_path):
    make_corpus(spark, [PASSAGE, f"{PASSAGE} The end", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run_command(name):
        main([name, str(tmp_path), f"{tmp_path}/result"])
        return spark.read.parquet(f"{tmp_path}/result")

    return run_command


def test_cut_repeats_writes_deduplicated_text(run):
    assert pairs(run("cut-repeats"), "doc_id", "text") == {
        0: PASSAGE,
        1: "The end",
        2: None,
    }


def test_token_ids_are_written_and_never_overwritten(run):
    tokens_df = run("tokenize")
    with pytest.raises(SystemExit, match="exists already"):
        run("cut-repeats")
    decoded = pairs(
        with_decoded(tokens_df, load_production_vocabulary()), "doc_id", "decoded"
    )
    assert decoded[2] == "" and "end" in decoded[1] and "end" not in decoded[0]


def test_format_chats_writes_formatted_conversations(spark, tmp_path, run):
    turns = [(1, 1, "assistant", "Yes."), (1, 0, "user", "Ready?")]
    conversations_df = constant_table(
        spark, turns, "conv_id long, turn int, role string, text string"
    )
    conversations_df.write.parquet(f"{tmp_path}/conversations.parquet")
    assert (
        run("format-chats").first().text
        == "### user:\nReady?</turn>\n### assistant:\nYes.</turn>\n"
    )
