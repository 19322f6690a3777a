"""The operators run from the CLI and on executors without this package installed."""

import runpy
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from balancete.llm.byte_bpe import ByteBpeTokenizer
from balancete.llm.queries import BYTE_RANKS_FILE
from balancete.llm.tables import read_corpus_table, resolve_tokenizer_path
from balancete.sources.tables import SourceError


def test_cli_writes_query_output(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        ["llm", "token_counts", "--input", small_dir, "--output", str(tmp_path)],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("balancete.llm", run_name="__main__")
    output_df = spark.read.parquet(str(tmp_path / "token_counts"))
    assert output_df.count() == read_corpus_table(spark, small_dir, "documents").count()


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        ByteBpeTokenizer(resolve_tokenizer_path(BYTE_RANKS_FILE))._encoder
    )
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer)()(pyarrow.array(['Hello'])))"
    worker = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
    )
    assert b"15496" in worker.stdout, worker.stderr


def test_missing_column_or_tokenizer_dir_raises_source_error(
    spark, tmp_path, monkeypatch
):
    spark.range(1).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(SourceError, match="lacks the column.* text"):
        read_corpus_table(spark, tmp_path, "documents")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SourceError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(BYTE_RANKS_FILE)
