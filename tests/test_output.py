import pytest
from pyspark.sql.functions import col

from propensity import runtime
from propensity.__main__ import main
from propensity.sources.output import OutputFolder
from tests.support import collect_sorted_rows


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.publish("numbers", spark.range(3))

    def write_then_fail(folder):
        spark.range(100).write.parquet(folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        output.save("numbers", write_then_fail)
    assert output.read("numbers").count() == 3
    output.publish("numbers", output.read("numbers").withColumn("id", col("id") + 1))
    assert collect_sorted_rows(output.read("numbers")) == [(1,), (2,), (3,)]


def test_existing_output_is_reused_only_when_resuming(spark, tmp_path):
    OutputFolder(spark, str(tmp_path)).publish("numbers", spark.range(1))
    resumed = OutputFolder(spark, str(tmp_path), resume=True)
    assert resumed.publish("numbers", spark.range(2)).count() == 1
    assert (
        OutputFolder(spark, str(tmp_path)).publish("numbers", spark.range(2)).count()
        == 2
    )
    with pytest.raises(FileNotFoundError):
        resumed.read("letters")


def patch_checkpoint_dir(spark, monkeypatch, folder):
    """Patch ``spark.conf.get``, since the checkpoint setting cannot change in a running session."""
    overrides = {runtime.CHECKPOINT_DIR_SETTING: folder}
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: overrides.get(key, original_get(key, *default)),
    )


def test_scratch_tables_are_written_to_configured_checkpoint_dir(
    spark, monkeypatch, tmp_path
):
    patch_checkpoint_dir(spark, monkeypatch, str(tmp_path))
    materialized_df = runtime.materialize(spark.range(5))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert OutputFolder(spark).path.startswith(str(tmp_path))


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    patch_checkpoint_dir(spark, monkeypatch, None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_SETTING):
        runtime.shared_folder(spark)


def test_cli_runs_job_and_publishes_result(spark, odd_dir, tmp_path, capsys):
    statement = "SELECT min(balance) >= 0 AS all_valid FROM data"
    main(["adhoc_sql", odd_dir, "--statement", statement, "--output", str(tmp_path)])
    assert "all_valid" in capsys.readouterr().out
    assert collect_sorted_rows(
        OutputFolder(spark, str(tmp_path)).read("adhoc_sql")
    ) == [(True,)]
