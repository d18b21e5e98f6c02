"""Test the command-line interface for the corpus jobs."""

from ampyard.llm.__main__ import main
from tests.llm.corpus import documents
from tests.support import assert_rows_equal


def test_job_saves_full_result(spark, tmp_path):
    rows = [(1, "Released under the MIT License."), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        main(
            [
                "licence_scan",
                "--source",
                str(tmp_path),
                "--save",
                f"{tmp_path}/scan",
                "--show",
                "0",
            ]
        )
        == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/scan")
    assert_rows_equal(saved_df.select("doc_id", "licences"), [(1, ["MIT"]), (2, [])])
