"""One run over all jobs gives what the jobs give one by one."""

import os

from tidemark.jobs import pairs as P
from tidemark.jobs import readings as R
from tidemark.jobs import scenarios as SC
from tidemark.jobs import tokens as T
from tidemark.jobs import words as W

JOBS = {
    "wordcount": (W.word_count_rolling, W.word_count_final),
    "partitioning": (T.partition_placement, T.partition_placement),
    "tumbling": (R.tumbling_windows, R.tumbling_windows_batch),
    "sliding": (R.sliding_windows, R.sliding_windows_batch),
    "session": (R.session_windows, R.session_windows_batch),
    "late-data": (R.late_data_windows, R.tumbling_windows_batch),
    "keyed-state": (P.keyed_running_average, P.keyed_running_average),
    "side-outputs": (T.side_output_routing, T.side_output_routing),
}


def test_all_jobs_in_both_modes(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r["job"], r["mode"]): r["result_rows"] for r in SC.run_all_jobs(spark, folder, scratch_dir).collect()}
    assert set(got) == {(job, mode) for job in JOBS for mode in SC.MODES}
    for job, functions in JOBS.items():
        for mode, function in zip(SC.MODES, functions, strict=True):
            own, table = function(spark, folder), spark.read.parquet(f"{scratch_dir}/{job}-{mode.lower()}")
            assert table.count() == got[job, mode] == own.count() > 0
            assert spark.read.parquet(f"{scratch_dir}/{job}-{mode.lower()}-preview").count() == min(1000, got[job, mode])
            if job != "partitioning":  # round-robin places depend on how the input is split
                own = own.select(*table.columns)
                assert own.exceptAll(table).isEmpty()
