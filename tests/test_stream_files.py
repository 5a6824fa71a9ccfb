"""Tests for the output file layout of streaming jobs."""

from tests.tables import (
    ODDS_MODEL,
    match,
    collect_sorted_tuples,
    update,
    create_updates_df,
)
from touchline.models.outcome_model import save_model
from touchline.sources.scratch import write_scratch_table
from touchline.streaming.feeds import read_update_stream
from touchline.streaming.model_monitor import read_model_monitor, start_model_monitor


def test_small_batch_writes_one_file_per_week_regardless_of_state_partitions(
    spark, tmp_path
):
    results = [match("10/8/24", f"Home {n}", f"Away {n}", 1, 0, "H") for n in range(60)]
    landing_path = write_scratch_table(
        create_updates_df(
            spark, [update(n, "2024-08-11", row) for n, row in enumerate(results)]
        )
    )
    model_path = str(tmp_path / "model")
    output_path = tmp_path / "output"
    save_model(spark, ODDS_MODEL, model_path)
    start_model_monitor(
        read_update_stream(spark, landing_path), model_path, str(output_path)
    ).awaitTermination()
    assert collect_sorted_tuples(
        read_model_monitor(spark, str(output_path)), "n_settled"
    ) == [(60,)]
    assert len(list((output_path / "matches").rglob("*.parquet"))) == 1
