import os
import time

from pyspark.sql import functions as F

from faresight.llm.ngram_join import near_duplicates
from faresight.llm.storage import stored, temporary
from faresight.sources.tables import state_root


def shuffle_files(spark) -> int:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return blocks.mkString(" ").count("shuffle_")


def test_stored_tables_leave_no_shuffle_files(spark):
    counted = lambda: spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, files = spark.conf.get(setting, None), shuffle_files(spark)
    table = stored(counted(), "counts")
    for _ in range(50):  # files are removed in the background
        if shuffle_files(spark) <= files:
            break
        time.sleep(0.1)
    assert shuffle_files(spark) <= files
    assert spark.conf.get(setting, None) == before
    assert sorted(table.collect()) == sorted(counted().collect())


def test_temporary_tables_go_with_their_block(spark):
    with temporary(spark.range(10), "numbers") as table:
        path = table.inputFiles()[0].removeprefix("file:")
        assert table.count() == 10 and os.path.exists(path)
    assert not os.path.exists(os.path.dirname(path))


def test_near_duplicates_leave_no_tables_of_texts(spark, odd_docs):
    folder = f"{state_root(spark).removeprefix('file:')}/llm"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = near_duplicates(odd_docs)
    left = {name.rpartition("-")[0] for name in set(os.listdir(folder)) - before}
    assert left == {"groups", "links"}
    assert found.count() == odd_docs.count()
