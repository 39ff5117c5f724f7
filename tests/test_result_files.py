"""Folders of result CSV files whose columns differ from file to file."""

from __future__ import annotations

from loglens.plans import reports
from loglens.sources import results

COMPARISON = "model,f1,precision,false_positives\n"


def _archive(root, files):
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text if isinstance(text, bytes) else text.encode())
    return str(root)


def test_columns_are_matched_by_each_files_own_header(spark, tmp_path):
    folder = _archive(
        tmp_path,
        {
            "a/one.csv": "model,precision,recall,f1\nlof,0.1,0.2,0.3\n",
            "a/two.csv": "\ufeffmodel,f1,precision\nocsvm,0.9,0.8\n",
            "b/three.csv": 'extra,f1, model \n"x, y",nan,"odd ""name""\r\nin two lines"\n,"1e-1",""\n7\n',
            "b/four.csv": "f1,precision\n0.5,0.5\n",
            "b/five.csv": "",
        },
    )
    rows = results.read_comparison_csv(spark, folder).collect()
    found = {(r.model, r.precision, r.recall, r.f1) for r in rows}
    assert found == {("lof", 0.1, 0.2, 0.3), ("ocsvm", 0.8, None, 0.9), ('odd "name"\r\nin two lines', None, None, None), ("", None, None, 0.1), (None,) * 4}
    assert {r.true_negatives for r in rows} == {None}


def test_odd_headers(spark, tmp_path):
    wide = ",".join(f"x{i}" for i in range(62))
    folder = _archive(
        tmp_path,
        {
            "windows.csv": "\r\n\r\nf1,model\r\n1,a\r\n\r\n2,b\r\n",
            "old_mac.csv": "f1,model\r3,c\r4\r",
            "lines.csv": '"two\nlines, one ""name""",model,"f1"\nx,d,5\n',
            "one.csv": "model\ne\n",
            "quoted.csv": '"model,f1"\nlost,6\n',
            "twice.csv": "model,model,f1\nf,lost,7\n",
            "widest.csv": f"{wide},model,f1,recall\n{wide},g,8,9\nshort,row\n",
            "header_only.csv": "model,f1\n",
        },
    )
    rows = results.read_csv_by_name(spark, folder, ["model", "f1", "recall"]).collect()
    cells = [("a", "1"), ("b", "2"), ("c", "3"), (None, "4"), ("d", "5"), ("e", None), ("f", "7"), (None, None)]
    assert sorted((tuple(r)[1:] for r in rows), key=str) == sorted([*((*c, None) for c in cells), ("g", "8", None)], key=str)


def test_only_cells_up_to_the_last_wanted_column_are_read(spark, tmp_path):
    folder = _archive(tmp_path, {"a.csv": "model,f1,recall,extra\nlof,1,2,3\n", "b.csv": "f1,model\n4,svm\n"})
    rows = results.read_csv_by_name(spark, folder, ["model", "recall"])
    assert sorted(tuple(r)[1:] for r in rows.collect()) == [("lof", "2"), ("svm", None)]
    scan = next(line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan csv" in line)
    assert "c2:string" in scan and "c3:string" not in scan


def test_archive_of_run_files(spark, tmp_path):
    folder = _archive(
        tmp_path / "in",
        {
            "slow+brute force/run_7_model_comparison.csv": COMPARISON + "lof,0.5,1,3.0\nocsvm,err,,N/A\n",
            "slow+brute force/run_7_roc_curve_data.csv": "point_index,tpr,fpr,model,roc_auc\n0,0,0,lof,0.75\n1,,0.5,lof,0.75\n2,1,1,lof,0.75\n",
            "burst/run_12_pr_curve_data.csv": "model,point_index,recall,precision,pr_auc\nlof,0,1,0.25,0.5\n",
            "burst/run_12_model_comparison.csv": "f1,precision\n0.5,0.5\n",
            "burst/run_13_model_comparison.csv": b"\xff\xfe\x00\x01garbage",
            "burst/notes.csv": "model,f1\nlof,0.1\n",
        },
    )
    out = str(tmp_path / "out")
    found = {tuple(r) for r in reports.load_result_files(spark, folder, out).collect()}
    assert found == {
        ("slow+brute force", 7, "lof", 0.5, None, None, None, 3, 3, 0),
        ("slow+brute force", 7, "ocsvm", None, None, None, None, None, 0, 0),
        ("burst", 12, "lof", None, None, None, None, None, 0, 1),
    }
    points = spark.read.parquet(f"{out}/roc").orderBy("point_index").collect()
    assert [(p.scenario, p.run, p.x, p.y, p.area) for p in points] == [("slow+brute force", 7, x, y, 0.75) for x, y in ((0, 0), (0.5, None), (1, 1))]
    assert spark.read.parquet(f"{out}/all_runs").count() == 2


def test_rows_of_files_are_not_copied_to_every_task(spark, tmp_path):
    (tmp_path / "run_1_roc_curve_data.csv").write_text("model,fpr\nlof,0.5\n")
    rows = results.read_csv_by_name(spark, str(tmp_path), ["fpr", "model"])
    assert [(r.fpr, r.model) for r in rows.collect()] == [("0.5", "lof")]
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
