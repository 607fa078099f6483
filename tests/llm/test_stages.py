import pytest

from debtdrift.llm.stages import run_stages


def test_run_resumes_after_failure_and_restarts_when_input_changes(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(1).write.parquet(str(tmp_path / "labels.parquet"))
    applied_filters = []

    def make_filter_stage(condition: str):
        def stage(spark, docs, data_dir):
            applied_filters.append(condition)
            return docs.where(condition)

        return stage

    def run(condition: str):
        applied_filters.clear()
        stages = [
            ("even", make_filter_stage("id % 2 = 0")),
            ("small", make_filter_stage(condition)),
        ]
        output_dir = str(tmp_path / "output")
        return run_stages(
            spark, stages, str(tmp_path), output_dir, other_inputs=["labels"]
        )

    with pytest.raises(Exception, match="stopped"):
        run("if(id < 8, true, raise_error('stopped'))")
    resumed = run("id < 5")
    assert applied_filters == ["id < 5"]
    assert [(result.stage, result.rows) for result in resumed] == [
        ("even", 5),
        ("small", 3),
    ]
    assert run("id < 5") == resumed and applied_filters == []

    spark.range(1).write.mode("append").parquet(str(tmp_path / "labels.parquet"))
    assert run("id < 1")[-1].rows == 1 and applied_filters == ["id % 2 = 0", "id < 1"]
    assert sorted(spark.read.parquet(resumed[-1].folder).collect()) == [
        (0,),
        (2,),
        (4,),
    ]
