"""Tests for how many rows are ranked when splitting train and test sets by input order."""

from tests.measuring import capture_stage_metrics
from tests.tables import collect_sorted_tuples, write_files
from touchline.operators.splits import split_chronological
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table


def test_ranks_only_part_file_containing_split_boundary(spark, tmp_path):
    lines = [f"H,{i}\n" for i in range(1100)]
    part_files = {
        f"part-{n:02}.csv": "FTR,AvgH\n" + "".join(lines[100 * n : 100 * n + 100])
        for n in range(11)
    }
    input_dir = write_files(tmp_path / "history.csv", part_files)
    df = materialize(read_table(spark, input_dir, positioned=True))
    with capture_stage_metrics(spark) as stage_metrics:
        split = split_chronological(df)
    assert collect_sorted_tuples(split.test, "avgh") == [(i,) for i in range(880, 1100)]
    assert stage_metrics.largest_shuffle <= 100
