"""Tests for the text reports CLI."""

import pytest

from factorloom.llm.__main__ import REPORTS, main


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(REPORTS) < set(capsys.readouterr().out.split())


def test_writes_report_to_new_folder(spark, corpus, tmp_path):
    output = str(tmp_path / "pages")
    main(["page-texts", "--data", corpus.folder, "--output", output])
    assert spark.read.parquet(output).count() == corpus.pages().count()
