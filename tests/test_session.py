"""Test cleanup of intermediate results in the shared checkpoint directory."""

from tests.comparing import to_tuples
from timepoint.session import run_checkpointed_steps


def test_checkpointed_steps_delete_only_intermediate_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: f"file://{tmp_path}"
    )
    spark.range(3).write.parquet(input_path := str(tmp_path / "given"))
    steps = [lambda df: df.selectExpr("id * 2 AS id")] * 3
    assert sorted(
        to_tuples(run_checkpointed_steps(spark.read.parquet(input_path), *steps))
    ) == [(0,), (8,), (16,)]
    assert sorted(folder.name.partition("-")[0] for folder in tmp_path.iterdir()) == [
        "given",
        "step",
    ]
