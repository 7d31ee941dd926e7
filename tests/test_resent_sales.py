"""Tests that sales deduplication keeps per-task memory flat as input grows and avoids skew from heavy duplication."""

from datetime import datetime

from starmart.quality.duplicates import distinct_sales, drop_resent_sales
from starmart.runtime import materialize, settings
from starmart.sources.schemas import SALES, SCHEMAS
from tests.support import bag, recorded_stages, sale


def sales(spark, row_count: int, order_number_expr: str = "id"):
    """Generate sales in two partitions, recorded one second apart. Rows with the same order number are duplicates."""
    df = spark.range(row_count, numPartitions=2).selectExpr(
        f"string({order_number_expr}) AS order_number",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2022-01-01') AS recorded_at",
    )
    return materialize(df.to(SCHEMAS[SALES]))


def get_peak_task_memory(spark, stage) -> int:
    """Return the highest peak execution memory (hash tables and sorts) of any task in the stage."""
    tasks = (
        spark.sparkContext._jsc.sc()
        .statusStore()
        .taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
    )
    return max(
        (
            tasks.apply(i).taskMetrics().get().peakExecutionMemory()
            for i in range(tasks.size())
        ),
        default=0,
    )


def test_peak_task_memory_stays_flat_when_input_quadruples(
    spark, warehouse, as_if_large
):
    memory_peaks = []
    for row_count in (300_000, 1_200_000):
        sales_df = sales(spark, row_count)
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": "1m"}
        ), recorded_stages(spark) as stages:
            deduplicated_df = drop_resent_sales(sales_df, warehouse)
        assert deduplicated_df.count() == row_count
        memory_peaks.append(max(get_peak_task_memory(spark, stage) for stage in stages))
    assert memory_peaks[1] < 1.25 * memory_peaks[0], memory_peaks


def test_skewed_duplicates_are_aggregated_before_shuffle(spark, as_if_large):
    sales_df = sales(spark, 100_000, "least(id DIV 2, 500)")
    with recorded_stages(spark) as stages:
        actual = {
            row.order_number: (row.copies, row.first_recorded_at)
            for row in distinct_sales(sales_df).collect()
        }
    assert actual == {
        str(number): (
            2 if number < 500 else 99_000,
            datetime(2022, 1, 1, 0, *divmod(2 * number, 60)),
        )
        for number in range(501)
    }
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2_000


def test_counts_duplicates_when_input_size_is_unknown(spark):
    sales_df = spark.createDataFrame([sale("A"), sale("A"), sale("a")], SCHEMAS[SALES])
    assert bag(distinct_sales(sales_df), "order_number", "copies") == {
        ("A", 2): 1,
        ("a", 1): 1,
    }
