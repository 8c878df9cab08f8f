import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from flightbook.llm.cli import JOBS, main
from tests.llm.corpora import make_edge_case_rows, table


def test_job_writes_output_and_fails_if_it_already_exists(spark, tmp_path):
    pq.write_table(table(make_edge_case_rows()), tmp_path / "documents.parquet")
    args = ["shard_manifest", str(tmp_path), str(tmp_path / "manifest")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert len(pq.read_table(tmp_path / "manifest")) == len(make_edge_case_rows())


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
