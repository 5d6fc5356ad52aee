"""Round trips through fresh folders: file readers, writers and saved models."""

import tempfile


from servicelens.operators import risk
from servicelens.operators.history import change_history
from servicelens.sources import files
from servicelens.sources.tables import read_table


def test_csv_and_tsv_readers(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="exports-")
    lines = read_table(spark, small_dir, "change_export_lines").orderBy("line_no").select("line")
    lines.coalesce(1).write.text(f"{folder}/changes")
    csv = files.read_change_csv(spark, f"{folder}/changes")
    assert "count_day_90" in csv.columns
    tsv_lines = read_table(spark, small_dir, "incident_export_lines").select("line")
    tsv_lines.coalesce(1).write.text(f"{folder}/incidents")
    tsv = files.read_incident_tsv(spark, f"{folder}/incidents")
    assert tsv.columns[-1] == "label" and tsv.count() == tsv_lines.count()
    numbered = files.read_lines(spark, f"{folder}/incidents")
    assert numbered.select("line_no").distinct().count() == tsv_lines.count()


def test_labelled_csv(spark):
    path = tempfile.mkdtemp(prefix="labelled-") + "/lines"
    lines = ["NUMBER,DESCRIPTION,count_day_90", 'C1,say "hi,2', "C2,007,0", "C3,null,0.5", "C4,,x", "C5,a b,null", "C6,c,NaN"]
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.text(path)
    got = files.read_labelled_csv(spark, path, "DESCRIPTION", "count_day_90")
    assert got.columns == ["text", "label"]
    assert [tuple(r) for r in got.collect()] == [('say "hi', 1.0), ("007", 0.0), (None, 1.0), (None, 0.0), ("a b", 0.0), ("c", 0.0)]
