"""Extracts found in a folder tree, and the data dictionary that is refreshed table by table."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest

from grantlens import jobs
from grantlens.sources.extracts import read_claim_events
from grantlens.sources.schemas import SCHEMAS


def test_extracts_of_both_agencies_give_one_table(spark, tmp_path):
    files = {
        "a/b/one.csv": 'N_Proj,N_Doc,N_Linha,Evt_Data,Evt_Tipo,Registado_Em\n1,2,3," 01-02-2020, ""x""\nnext ",Ab,2020-01-02 03:04:05.123456\n1,2,4,"",,2020-01-02 00:00:00\n',
        "a/two.csv": 'Registado_Em,Evt_Tipo,N_Doc_A,N_Linha,N_Proj,Evt_Data\n2021-01-01 00:00:00, c ,7,1,9,x\n2021-01-01 00:00:00, c ,7,1,9,x\n',
        "c/header_only.csv": "N_Proj,N_Doc,N_Linha,Evt_Data,Evt_Tipo,Registado_Em\n", "c/other.csv": "N_Proj,N_Linha\n5,5\n", "c/empty.csv": "", "c/note.txt": "N_Proj\n"}
    for name, text in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, newline="")
    events, skipped = read_claim_events(spark, str(tmp_path))
    assert events.columns == ["agencia", *SCHEMAS["claim_events"].names]
    found = sorted(tuple(r[c] for c in ("agencia", "n_proj", "n_doc", "n_linha", "evt_data", "evt_tipo", "registado_em")) for r in events.collect())
    assert found == [("aicep", 9, 7, 1, "x", " c ", dt.datetime(2021, 1, 1))] * 2 + [
        ("iapmei", 1, 2, 3, ' 01-02-2020, "x"\nnext ', "Ab", dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
        ("iapmei", 1, 2, 4, "", None, dt.datetime(2020, 1, 2))]
    assert [(os.path.basename(r["path"]), r["header"]) for r in skipped.collect()] == [("other.csv", "N_Proj,N_Linha")]
    assert jobs.claim_extracts_ingest(spark, str(tmp_path)).count() == 4


def test_one_table_of_the_dictionary_is_refreshed_alone(spark, tmp_path):
    root = f"{tmp_path}/tables"
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    first = jobs.source_data_dictionary(spark, root)
    files = lambda: {f for f in spark.read.parquet(*{os.path.dirname(os.path.dirname(f)) for f in first.inputFiles()}).inputFiles()}
    before = files()
    assert {r["non_null"] for r in first.collect()} == {0}
    spark.createDataFrame([(7, 1, "x")], SCHEMAS["activity_groups"]).write.mode("overwrite").parquet(f"{root}/activity_groups.parquet")
    again = jobs.source_data_dictionary(spark, root, ["activity_groups"])
    assert {(r["table_name"], r["non_null"]) for r in again.collect()} == {(name, int(name == "activity_groups")) for name in SCHEMAS}
    assert {f for f in before ^ files() if "table_name=activity_groups" not in f} == set()
