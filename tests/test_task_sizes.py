"""How much a task reads in jobs on narrow tables."""

from stockroom.session import TASK_SIZES
from stockroom.sources.tables import load_db


def test_smaller_than_by_default_unless_set(spark, odd_dir):
    before = {name: spark.conf.get(name) for name in TASK_SIZES}
    files, shuffled = TASK_SIZES
    spark.conf.unset(files)
    spark.conf.set(shuffled, "5m")
    try:
        assert spark.conf.get(files) == TASK_SIZES[files][0]
        load_db(spark, odd_dir, ["room"])
        assert (spark.conf.get(files), spark.conf.get(shuffled)) == ("32m", "5m")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
