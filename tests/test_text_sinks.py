from graphloom.sinks.text import write_scores


def test_scores_are_written_as_lines(spark, tmp_path):
    rows = [(7, 1.0, 0.25, 0.5, 0.0), (-3, 0.00001, None, 1.0, 1.0)]
    scores = spark.createDataFrame(
        rows, "id bigint, authority double, hub double, last_authority double, last_hub double"
    )
    out = str(tmp_path / "scores")
    write_scores(scores, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == [
        "-3\t(1.0E-5,null,1.0,1.0)",
        "7\t(1.0,0.25,0.5,0.0)",
    ]
