from tendertrace.llm.__main__ import main
from tests.llm.corpus import collect_multiset, make_df


def test_cli_writes_full_job_output(spark, tmp_path):
    files = [
        (1, "app/LICENSE", "Released under the MIT License."),
        (2, "app/main.py", "pass"),
    ]
    make_df(spark, files, "doc_id long, path string, text string").write.parquet(
        str(tmp_path / "files.parquet")
    )
    main(["file_licenses", str(tmp_path), str(tmp_path / "out")])
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "license")
    ) == {(1, "MIT"): 1, (2, "MIT"): 1}
