"""CSV sources: declared schemas, quoted commas, doubled quotes, and FAILFAST on bad rows."""

import pytest
from learnmart.sources import files
from tests.builders import log_rows


def test_user_logs_round_trip(spark, tmp_path):
    raw = log_rows(spark, [(1, 6, 3, "5", "12"), (2, 7, None, None, " 12"), (3, 8, 0, "", "")], s_all_avg="1,5",
                   name_vatt='free text, with "quotes"')
    path = str(tmp_path / "logs_csv")
    files.write_csv(raw, path)
    back = files.load_user_logs_csv(spark, path)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_skills_tables_with_quoted_commas(spark, tmp_path):
    folder = tmp_path / "skills"
    folder.mkdir()
    (folder / "knowledge.csv").write_text('knowledge_id,knowledge_name\n1,"SQL, basics"\n2,Python\n')
    (folder / "competencies.csv").write_text("competency_id,competency_name\n1,Data\n")
    (folder / "positions.csv").write_text("position_id,position_name\n1,Analyst\n")
    (folder / "competency_knowledge.csv").write_text("competency_id,knowledge_id\n1,1\n1,2\n")
    (folder / "position_competency.csv").write_text("position_id,competency_id\n1,1\n")
    (folder / "employees.csv").write_text("employee_id,full_name,knowledge_id\n1,Ann,1\n1,Ann,2\n")
    t = files.load_competency_tables_csv(spark, str(folder))
    assert t["knowledge"].where("knowledge_id = 1").first()["knowledge_name"] == "SQL, basics"
    assert t["employees"].count() == 2


def test_bad_row_stops_the_load(spark, tmp_path):
    p = tmp_path / "depts.csv"
    p.write_text("id,name\n1,D1\nx,D2\n")
    with pytest.raises(Exception):
        files.load_departments_csv(spark, str(p)).collect()


@pytest.mark.parametrize("header", ["id,title", "name,id"])
def test_unexpected_header_stops_the_load(spark, tmp_path, header):
    p = tmp_path / "depts.csv"
    p.write_text(f"{header}\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        files.load_departments_csv(spark, str(p)).collect()


def test_ingest_clean_and_latest_jobs(spark, tmp_path):
    from learnmart.plans import ingest
    from learnmart.operators import cleaning
    from tests.builders import T0, T1
    # Made-up export with one malformed grade and one correction delivered later.
    raw = log_rows(spark, [(1, 6, 3, "5", "12"), (2, 6, 1, "н/я", "1"), (1, 6, 4, "5", "12")],
                   s_all_avg="1,5").unionByName(log_rows(spark, [(1, 6, 9, "4", "12")], exported_at=T1))
    csv = str(tmp_path / "export")
    files.write_csv(raw, csv)
    tables = tmp_path / "tables"
    assert ingest.ingest_user_logs_job(files.load_user_logs_csv(spark, csv), str(tables / "user_logs.parquet")) == 4
    loaded = spark.read.parquet(str(tables / "user_logs.parquet"))
    counts = ingest.clean_user_logs_job(spark, loaded, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert counts == {"loaded": 4, "clean": 3, "quarantined": 1}
    n = ingest.latest_log_export_job(cleaning.clean_user_logs(loaded), str(tmp_path / "latest"))
    assert n == 1
    assert spark.read.parquet(str(tmp_path / "latest")).first()["s_all"] == 9
    assert T0 < T1
