"""Parsing delimited lines: quotes, ragged rows, NA spellings, binding by header name."""

from featurecast.plans.export_jobs import draft_spec_from_export, scan_inferred

RAGGED = ["a,b,c", "1,x,p", "2,y", "3,z,q,extra", '4,"u,v",r', "5,NA,", '6,"say ""hi""",s', "7,w,t,", ""]
EXPECTED = {(1, "1", "x", "p"), (2, "2", "y", None), (4, "4", "u,v", "r"), (5, "5", None, None),
            (6, "6", 'say "hi"', "s")}


def _lines(spark, name, rows):
    return spark.createDataFrame([(i + 1, name, i, l) for i, l in enumerate(rows)],
                                 "line_id long, file_name string, line_no long, line string")


def test_columns_of_header_only_files_are_reported(spark, tmp_path):
    lines = _lines(spark, "full.csv", ["a,quantity", "1,2", "3,"]).unionByName(_lines(spark, "bare.csv", ["a,b,quantity"]))
    lines.write.parquet(str(tmp_path / "export_lines.parquet"))
    found = {tuple(r) for r in scan_inferred(spark, str(tmp_path)).collect()}
    assert found == {("full.csv", "a", "integer", 2, 0), ("full.csv", "quantity", "float", 2, 1),
                     ("bare.csv", "a", "float", 0, 0), ("bare.csv", "b", "float", 0, 0),
                     ("bare.csv", "quantity", "float", 0, 0)}
    draft = {(r["file_name"], r["position"], r["column_name"]): r["encoder_type"]
             for r in draft_spec_from_export(spark, str(tmp_path)).collect()}
    assert draft == {("full.csv", 1, "a"): "as_label", ("bare.csv", 1, "a"): "label_encoder",
                     ("bare.csv", 2, "b"): "label_encoder"}
