"""Tests for running corpus jobs from the command line."""

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from starmart.llm.cli import main
from tests.support import bag, write_tables


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        {"documents": pa.table({"doc_id": [1, 2], "text": ["two words", None]})},
    )
    arguments = ["encode-and-decode", input_dir, str(tmp_path / "encoded")]
    main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    assert bag(spark.read.parquet(arguments[-1]), "doc_id", "n_tokens") == {
        (1, 2): 1,
        (2, 0): 1,
    }


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["no-such-job", ".", "."])
    assert "invalid choice" in capsys.readouterr().err
