"""Test the command-line interface for the corpus queries."""

import pytest

from starloom.llm.__main__ import main
from starloom.llm.queries import page_texts
from tests.support import assert_same_rows


def test_query_writes_result_as_parquet(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "texts")
    main(["page_texts", data_dir, output_path])
    assert_same_rows(spark.read.parquet(output_path), page_texts(spark, data_dir))


def test_help_describes_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        "near_duplicate_documents" in help_text
        and "80%" in help_text
        and "read_corpus_table" not in help_text
    )
