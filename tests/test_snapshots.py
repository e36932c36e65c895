import duckdb

from ebbtide.plans.snapshots import snapshot_training_set
from ebbtide.plans.sql import load_query
from tests.support import collect_column, data_files, day


def test_rerun_overwrites_only_its_snapshot_partition(
    spark, tiny_dir, empty_dir, out_dir
):
    snapshot_training_set(spark, tiny_dir, out_dir, days=[day("09-02"), day("10-02")])
    september_files = data_files(f"{out_dir}/snapshots/snapshot_dt=2019-09-02")
    snapshots_df = snapshot_training_set(spark, empty_dir, out_dir, days=[day("10-02")])
    assert set(collect_column(snapshots_df, "snapshot_dt")) == {
        day("09-02")
    } and september_files < data_files(out_dir)
